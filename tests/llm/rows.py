"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, n int, score double, start long, marks string"


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """A table of ``texts`` that also has columns named like things the operators compute."""
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", 1, 0.5, 7, "x") for i, t in zip(ids, texts)], SCHEMA)


def invented_texts(seed: int, count: int, words: int = 120) -> list[str | None]:
    """Made-up texts that share passages: some copied whole, some spliced or repeated, with odd ones among them."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéñß", k=pick.randint(1, 7))) for _ in range(400)]
    passages = [" ".join(pick.choices(vocabulary, k=pick.randint(20, 60))) for _ in range(6)]
    texts: list[str | None] = [None, "", " ", "a", "a", "ab " * 90, "\t\n \x0b", "x" * 350, "x" * 350]
    while len(texts) < count:
        parts = [" ".join(pick.choices(vocabulary, k=pick.randint(1, words)))]
        parts += pick.sample(passages, pick.randint(0, 2))
        pick.shuffle(parts)
        texts.append(pick.choice([" ", "\n", "  "]).join(parts))
        if pick.random() < 0.2:
            texts.append(pick.choice(texts[9:]))
    return texts
