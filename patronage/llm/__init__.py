"""Operators that turn raw text into a training corpus.

Each module holds one operator with a general interface and a thin query
over the corpus tables of a folder. Nothing else in the library imports
this package.
"""
