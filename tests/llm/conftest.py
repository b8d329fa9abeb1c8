"""Small document tables built by the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def documents(spark):
    """Make a documents table of (doc_id, text, lang, source) rows, with a column whose name operators use inside."""

    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), 1) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, size int")

    return make


@pytest.fixture()
def prose():
    """Random texts over a small vocabulary, made up for the tests."""

    def make(n_words: int, seed: int, vocabulary: int = 50) -> str:
        dice = random.Random(seed)
        return " ".join(f"w{dice.randrange(vocabulary)}" for _ in range(n_words))

    return make
