from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import phrases


def by_brute_force(rows, longest, least, inside_percent, per_language):
    """Counts every run of words and compares every two phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = (text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for size in range(1, longest + 1):
                    if i + size <= len(words):
                        counts[lang or "und"][tuple(words[i : i + size])] += 1
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            if any(100 * b >= inside_percent * a for b in longer):
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture()
def rows(prose):
    rows = [(i, prose(60, i, 12).replace("w3 ", "w3, ").replace("w5", "É5 \t"), ["en", "de", None][i % 3]) for i in range(40)]
    rows += [(50, "The  CAT sat on\nthe cat sat. the cat", "en")] * 9 + [(60, None, "en"), (61, "", "fr"), (62, " .,!", None), (63, "w1 w2", "d e")]
    return rows + [(70, "so long " * 30_000, "en")]


@pytest.mark.parametrize("longest, least", [(4, 5), (2, 3), (3, 30)])
def test_phrases_equal_brute_force(documents, rows, longest, least):
    found = phrases.collocations(documents(rows), longest, least, 80, 25)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, longest, least, 80, 25)


def test_crowded_beginnings_are_counted_across_tasks(documents, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_CHARACTERS", 20_000)
    monkeypatch.setattr(phrases, "CROWDED", 0.5)
    found = phrases.collocations(documents(rows).repartition(5), 4, 5, 80, 1000)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, 4, 5, 80, 1000)


def test_no_texts_have_no_phrases(documents):
    assert phrases.collocations(documents([]), 4, 1, 80, 10).count() == 0
    assert phrases.collocations(documents([(1, None, None)]), 4, 1, 80, 10).count() == 0
