"""Small invented documents for the text operators, odd rows included, and plain-Python words."""

from __future__ import annotations

import random
import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alnum(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n)]


def corpus(seed: int = 3) -> list[tuple]:
    """``(doc_id, text, n_words)``: copies, near copies, shared passages, repeats and odd texts.

    The last column's name clashes with one that operators return.
    """
    rng = random.Random(seed)
    rows: list[str | None] = [None, "", " \t\n", "one", "One", "é É\x00x", "The The The " * 60, "a b c d " * 40]
    passage = prose(rng, 70)
    for _ in range(25):
        base = prose(rng, rng.randint(5, 160))
        rows += [" ".join(base), "  ".join(base) + "\n"]
        for edits in (1, 2, 9):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = f"Edit{rng.random()}"
            rows.append(" ".join(near))
        rows.append(" ".join(base[:20] + passage[rng.randint(0, 15):] + base[20:]))
    rows.append(" ".join(prose(rng, 30_000)))
    rng.shuffle(rows)
    documents = [(i, text, -1) for i, text in enumerate(rows)]
    return documents + documents[:3]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long").repartition(3)
