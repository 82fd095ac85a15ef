"""Small made-up corpora for the tests, with copies, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)]


def corpus(seed: int = 1) -> list[tuple]:
    """Documents with shared passages; the column ``ids`` clashes with a result's name."""
    rng = random.Random(seed)
    passage = " ".join(words(rng, 90))
    texts: list[str | None] = []
    for _ in range(25):
        lines = [" ".join(words(rng, rng.randint(1, 60))) for _ in range(rng.randint(1, 6))]
        if rng.random() < 0.4:
            lines.insert(rng.randint(0, len(lines)), passage)
        texts.append("\n".join(lines))
    for text in texts[:8]:
        near = text.split(" ")
        near[rng.randrange(len(near))] = "edited"
        texts += [text, " ".join(near)]
    texts += [None, "", " \n\t", "one", "one two", "ONE two", "é" * 300, "word " * 400,
              "<|endoftext|> a<|endoftext|>", " ".join(words(rng, 5000))]
    rows = [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["src0", "src1", None]),
             None if t is None else len(t), "other") for i, t in enumerate(texts)]
    return rows
