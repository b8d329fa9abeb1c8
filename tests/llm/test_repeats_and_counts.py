from __future__ import annotations

import os

import pytest

from tidemark.llm import repeats, token_counts

ODD_TEXTS = ["", " \n\t ", "it's  two   spaces\n\n\nlines", "naïve 日本語 🙂 ½", "x<|endoftext|>y", "a" * 3000, "1234567 !!?", " " * 1_100_000 + "x"]


def removed_by_brute_force(rows, window):
    """Kept words of each document, comparing every run of words with all earlier ones."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        covered = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                covered[i : i + window] = [True] * window
            seen.add(run)
        kept[doc_id] = " ".join(w for w, c in zip(words, covered) if not c)
    return kept


@pytest.mark.parametrize("window", [3, 5, 20])
def test_repeats_equal_brute_force(documents, prose, window):
    passage = prose(40, 1)
    rows = [(i, f"{prose(30, i + 10, 1000)} {passage if i % 3 else ''} {prose(8, i % 4)}") for i in range(30)]
    rows += [(100, rows[4][1]), (101, passage + " " + passage), (102, None), (103, ""), (104, "one two")]
    found = {r.doc_id: r.text for r in repeats.remove_repeats(documents(rows), window).collect()}
    assert found == removed_by_brute_force(rows, window)


def test_repeats_with_shared_and_null_ids(documents, prose):
    text = prose(30, 3, 1000)
    rows = [(None, text), (None, text), (1, text), (1, text)]
    found = [(r.doc_id, r.n_words, r.text) for r in repeats.remove_repeats(documents(rows), 20).collect()]
    assert sorted(found, key=str) == sorted([(None, 30, text), (None, 30, ""), (1, 30, ""), (1, 30, "")], key=str)
    assert repeats.remove_repeats(documents([]), 20).count() == 0


def test_different_texts_under_one_id_all_stay(documents, prose):
    passage = prose(25, 9, 1000)
    rows = [(i, prose(30, 20 + n, 1000)) for n, i in enumerate([None, None, None, 5, 5, 6])] + [(7, passage), (7, f"{passage} end"), (8, passage)]
    found = [(r.doc_id, r.text) for r in repeats.remove_repeats(documents(rows), 20).collect()]
    assert len(found) == len(rows) and set(rows[:6]) <= set(found)
    assert (8, "") in found and sum(passage in text for _, text in found) == 1


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(tokenizers_dir, prose, name):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, name)
    texts = [*ODD_TEXTS, prose(200, 1)]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    with open(path, "rb") as file:
        assert token_counts.token_counter(".json", file.read())(texts) == expected


def test_token_cache_is_reused_and_extended(spark, documents, tokenizers_dir, scratch_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    cache = os.path.join(scratch_dir, "cache")
    first = token_counts.count_tokens(documents([(1, "a b c"), (2, "a b c"), (3, None), (None, "a b c")]), path, cache)
    assert sorted((r.n_bytes, r.n_tokens) for r in first.collect()) == [(0, 0), (5, 3), (5, 3), (5, 3)]
    assert spark.read.parquet(cache).count() == 2
    second = token_counts.count_tokens(documents([(7, "a b c"), (8, "new text")]), path, cache)
    assert {r.document.doc_id: r.n_tokens for r in second.collect()} == {7: 3, 8: 2}
    assert spark.read.parquet(cache).count() == 3
    assert token_counts.count_tokens(documents([]), path, cache).count() == 0
