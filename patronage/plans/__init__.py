"""Named jobs: each reads a folder of input tables, runs the operators and
returns its result as a DataFrame, writing the tables it owns on the way.

Every job takes ``(spark, data_dir)``; outputs go to the workspace folder of
that input (see :mod:`patronage.plans.layout`).
"""
