from __future__ import annotations

import datetime
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import interpolation, language, nearest, pseudonyms

SYLLABLES = {"aa": "ka to mi ru sa ne".split(), "bb": "schi ber gen tz ung lo".split(), "cc": "ção lhe nho que ar és".split()}


def invented(lang: str, words: int, seed: int) -> str:
    """Text in an invented language, made up for the tests."""
    dice = random.Random(f"{lang}{seed}")
    return " ".join("".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 3))) for _ in range(words))


def test_languages_are_found_in_held_out_and_mixed_texts(documents):
    learned = documents([(i, invented(lang, 60, i), lang) for lang in SYLLABLES for i in range(20)] + [(99, None, "aa"), (98, "x", None)])
    model = language.learn_languages(learned)
    assert model.languages == ["aa", "bb", "cc"]
    rows = [(i, invented(lang, 1 + i, 1000 + i), lang) for lang in SYLLABLES for i in range(3, 40)]
    found = language.identify_languages(documents(rows), model, ["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) >= 0.98
    mixed = invented("aa", 100, 1) + " " + invented("bb", 200, 2)
    odd = [(1, mixed), (2, None), (3, ""), (4, "12 :) 3"), (5, invented("cc", 20_000, 3))]
    found = {r.doc_id: r for r in language.identify_languages(documents(odd), model, ["doc_id"]).collect()}
    assert found[1].languages == ["bb", "aa"] and 0.5 < found[1].score < 0.9
    assert [found[i].lang_pred for i in (2, 3, 4, 5)] == ["und", "und", "und", "cc"]
    nothing = language.learn_languages(documents([]))
    assert language.identify_languages(documents(odd), nothing, ["doc_id"]).first().lang_pred == "und"


def test_scores_equal_the_definition(documents, prose):
    rows = [(i, f"{prose(30 + i, i, 3000)} The END") for i in range(60)] + [(70, None), (71, "never seen words")]
    fold = F.col("doc_id") % 5
    found = {r.document.doc_id: r for r in interpolation.score_texts(documents(rows), fold != 1, fold == 0).collect()}
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
    assert interpolation.score_texts(documents([]), fold != 1, fold == 0).count() == 0


def plain_scores(rows):
    """The same model with dictionaries: pair, word and uniform estimates mixed by the magnitude of the context's count."""
    fold = {i: zlib.crc32(str(i).encode()) % 5 for i, _ in rows}
    texts = {i: [*(t or "").lower().split(), "\n"] for i, t in rows}
    pairs = {i: list(zip(["\n", *words[:-1]], words)) for i, words in texts.items()}

    def model(folds):
        words = Counter(w for i, own in texts.items() if fold[i] in folds for w in own)
        return words, Counter(p for i, own in pairs.items() if fold[i] in folds for p in own)

    distinct = len(model({0, 2, 3, 4})[0])

    def estimates(counts, a, b):
        words, both = counts
        alone = (words[b] + 0.5) / (words.total() + 0.5 * (distinct + 1))
        return [both[a, b] / words[a] if words[a] else alone, alone, 1 / (distinct + 1)], int(math.log2(words[a] + 1))

    kept, cases = model({2, 3, 4}), Counter(p for i, own in pairs.items() if fold[i] == 0 for p in own)
    weights = defaultdict(lambda: [1 / 3] * 3)
    for _ in range(3000):
        sums = defaultdict(lambda: [0.0] * 3)
        for (a, b), n in cases.items():
            own, bucket = estimates(kept, a, b)
            shares = [w * e for w, e in zip(weights[bucket], own)]
            sums[bucket] = [s + n * x / sum(shares) for s, x in zip(sums[bucket], shares)]
        weights = {bucket: [x / sum(s) for x in s] for bucket, s in sums.items()}
    everything, found = model({0, 2, 3, 4}), {}
    for i, own in pairs.items():
        found[i] = 0.0
        for a, b in own:
            parts, bucket = estimates(everything, a, b)
            nearest = min(weights, key=lambda known: (abs(known - bucket), known))
            found[i] += math.log10(sum(w * e for w, e in zip(weights[nearest], parts)))
    return found


def test_scores_equal_a_plain_version(documents, prose):
    rows = [(i, prose(30, i, 8 + i % 20)) for i in range(60)] + [(90, None), (91, "never seen")]
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    expected = plain_scores(rows)
    for row in interpolation.score_texts(documents(rows), fold != 1, fold == 0).collect():
        assert row.score == pytest.approx(expected[row.document.doc_id], rel=2e-3)


def test_repeated_rows_are_all_scored(documents, monkeypatch):
    monkeypatch.setattr(interpolation, "BATCH_BYTES", 8)
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b")]
    always = F.lit(True)
    found = interpolation.score_texts(documents(rows), always, always).collect()
    assert sorted((r.n_tokens, r.n_known) for r in found) == [(3, 3), (5, 5), (5, 5), (5, 5)]
    assert len({round(r.score, 9) for r in found if r.n_tokens == 5}) == 1


def test_scores_do_not_depend_on_batches_and_blocks(documents, prose, monkeypatch):
    rows = [(i, prose(40, i, 300)) for i in range(50)]
    fold = F.col("doc_id") % 5

    def scores():
        return {r.document.doc_id: (r.n_known, r.base_score, r.score) for r in interpolation.score_texts(documents(rows), fold != 1, fold == 0).collect()}

    together = scores()
    monkeypatch.setattr(interpolation, "BATCH_BYTES", 300)
    monkeypatch.setattr(interpolation, "BLOCK_CHARACTERS", 1000)
    for i, spread in scores().items():
        assert spread == pytest.approx(together[i], rel=1e-4)


def test_word_pairs_improve_held_out_scores(documents):
    dice = random.Random(1)
    pairs = {f"a{i}": f"b{i}" for i in range(30)}
    rows = [(i, " ".join(f"{a} {pairs[a]}" for a in dice.choices(list(pairs), k=50))) for i in range(50)]
    fold = F.col("doc_id") % 5
    held_out = [r for r in interpolation.score_texts(documents(rows), fold != 1, fold == 0).collect() if r.document.doc_id % 5 == 1]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_pairs_of_rare_words_count(documents):
    dice = random.Random(2)
    rows = [(i, " ".join(f"a{n} b{n}" for n in dice.choices(range(4000), k=400))) for i in range(100)]
    fold = F.col("doc_id") % 5
    held_out = [r for r in interpolation.score_texts(documents(rows), fold != 1, fold == 0).collect() if r.document.doc_id % 5 == 1]
    # Every second word follows from the one before.
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_mixed_estimates_are_a_distribution():
    dice = np.random.default_rng(0)
    counts = dice.integers(0, 5, (50, 50))
    counts[7] = 0
    word = counts.sum(axis=0)
    weights = np.array([0.5, 0.3, 0.2])
    for own in counts:
        # The last word stands for all unknown ones.
        parts = interpolation.estimates(np.full(51, own.sum()), np.append(own, 0), np.append(word, 0), word.sum(), 50)
        assert (weights @ parts).sum() == pytest.approx(1)


def test_nearest_vectors_against_brute_force(spark):
    dice = np.random.default_rng(3)
    vectors = dice.normal(size=(2000, 16)) * dice.uniform(0.5, 2, (2000, 1))
    vectors[1000:1400] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [None] + [1.0] * 15), (3003, [float("nan")] * 16), (3020, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).collect()
    by_query = {q: sorted((r for r in found if r.query_id == q), key=lambda r: r.rank) for q in range(0, 2000, 20)}
    assert len(found) == 100 * 20
    hits = 0
    for q, own in by_query.items():
        score = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(2000), -score)) if i != q][:20]
        hits += len({r.vec_id for r in own} & set(order))
        assert [r.rank for r in own] == list(range(1, 21))
        assert [(r.score, -r.vec_id) for r in own] == sorted(((r.score, -r.vec_id) for r in own), reverse=True)
        assert all(r.score == pytest.approx(score[r.vec_id], abs=1e-12) for r in own)
    assert hits >= 0.9 * 2000
    # All copies of a vector are equally near: the smallest ids win.
    assert [r.vec_id for r in by_query[40]] == list(range(1000, 1020))
    assert nearest.nearest_vectors(table.limit(0), table, 20).count() == 0
    few = table.where("vec_id < 21")
    assert nearest.nearest_vectors(few, few.where("vec_id % 20 = 0"), 20).count() == 40


# Made-up values: card numbers from the public test ranges, reserved addresses and fictional phone numbers.
VALUES = "4111 1111 1111 1111, +1 (017) 555-7713; 192.0.2.55 born 1999-02-28 or 28.02.1999 123-45-6789 jo.doe7@example.com"


def test_pseudonyms_keep_format_link_values_and_can_be_undone():
    key = b"test key"
    text, kinds = pseudonyms.pseudonymise(VALUES, key)
    assert kinds == ["card", "phone", "ip", "date", "date", "insurance", "email"]
    shapes = [re.sub(r"\d", "0", t.split(";")[0]) for t in (text, VALUES)]
    assert shapes[0] == shapes[1]
    assert pseudonyms.pseudonymise(text, key, undo=True)[0] == VALUES
    card = text.split(",")[0].replace(" ", "")
    assert pseudonyms.check_digit(card[:-1]) == card[-1] and card != "4111111111111111"
    assert pseudonyms.pseudonymise("card 4111111111111111", key)[0] == f"card {card}"
    assert pseudonyms.pseudonymise(VALUES, b"other")[0] != text


# Made up: a card number from the public test ranges beside other digits.
@pytest.mark.parametrize("text", ["{} 123", "{} 12/26", "2 {}", "7 {} 12 2026", "{}-12a", "{} 2024-05-01"])
def test_card_numbers_beside_other_digits_are_replaced(text):
    card = "4111 1111 1111 1111"
    found, kinds = pseudonyms.pseudonymise(text.format(card), b"test key")
    assert kinds[0] == "card" and card not in found
    assert text.startswith("{} 2024") or found == text.format(pseudonyms.pseudonym("card", card, b"test key"))


def test_dates_with_a_time_are_replaced():
    found, kinds = pseudonyms.pseudonymise("at 1999-02-28T10:00", b"test key")
    assert kinds == ["date"] and "1999-02-28" not in found and found.endswith("T10:00")


def test_values_that_fail_validation_stay(documents):
    rows = [(1, "no card 1234567890123456, 300.1.2.3, 2020-02-30, 000-12-3456, v1.2.3"), (2, None), (3, ""), (4, "x" * 100_000)]
    found = {r.doc_id: (r.text, r.replaced) for r in pseudonyms.pseudonymise_documents(documents(rows), b"k").collect()}
    assert found == {i: (t, []) for i, t in rows}


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutation_covers_its_range(size):
    image = [pseudonyms.permute(i, size, b"k", "t") for i in range(size)]
    assert sorted(image) == list(range(size))
    assert [pseudonyms.permute(i, size, b"k", "t", undo=True) for i in image] == list(range(size))


def test_dates_never_share_a_pseudonym():
    key, seen = b"test key", {}
    for number in range(0, 36500, 9):
        day = datetime.date(1950, 1, 1) + datetime.timedelta(number)
        for text in {f"{day:%d.%m.%Y}", f"{day:%m.%d.%Y}"}:
            new = pseudonyms.pseudonym("date", text, key)
            assert seen.setdefault(new, text) == text and pseudonyms.pseudonym("date", new, key, undo=True) == text


def test_numbers_no_issuer_gives_out_are_not_cards():
    # A time in milliseconds and an invented article number; the check digits of both fit.
    for text in ("at 1586000000007", "part 9910667997923889"):
        assert pseudonyms.pseudonymise(text, b"test key") == (text, [])
