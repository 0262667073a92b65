"""Phrases are counted exactly, whatever the sample proposed."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from equimetrics.llm import phrases


def plain_phrases(rows, limit, min_count, max_words, inner_percent=50):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase of every text."""
    by_lang = {}
    for lang, text in rows:
        counts = by_lang.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = [w for w in re.split(r"[ \t]", piece) if w]
            counts.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in by_lang.items():
        n = sum(c for phrase, c in counts.items() if len(phrase) == 1)
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in found.items():
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))  # noqa: B023, E731
            if not any(len(q) > len(p) and inside(q) and 100 * b >= inner_percent * a for q, b in found.items()):
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, le, r, n, -s) for i, (s, a, p, le, r) in enumerate(sorted(scored)[:limit], start=1)]
    return sorted(out)


def made_up_rows():
    rnd = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "a", "b", "É", "é", "x y", "\x1c", "'s"]
    gaps = [" ", " ", " ", " ", " ", "  ", "\t", "\n", ", ", ".", "?! "]
    rows = [("en" if rnd.random() < 0.7 else "fr", "".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randrange(40)))) for _ in range(400)]
    return rows + [(None, "a a a a a a a a a a a a a a"), ("und", "a a. b c"), ("en", None), ("fr", ""), ("de", " ,\n"), ("en", "new york city " * 300), ("it", "solo")]


@pytest.mark.parametrize("sample_one_in", [1, 8, 10**9])
@pytest.mark.parametrize("max_words", [3, 4])
def test_equals_counting_everything(spark, sample_one_in, max_words, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string")
    found = phrases.mine_phrases(docs, limit=25, max_words=max_words, sample_one_in=sample_one_in)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 25, 10, max_words)


def test_crowded_filters_cost_counts_but_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_FILTER_BITS", 64)
    rows = made_up_rows()
    found = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string"), limit=10**6)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 10**6, 10, 3)


def test_scores_are_exact_beyond_64_bits(spark):
    a, b, c = 3_000_000_019, 7_000_000_001, 9_000_000_011
    rows = [("x", 0, "", c), ("x", 1, "u", b), ("x", 1, "v", c), ("x", 2, "u v", a)]
    row = phrases.scored_phrases(spark.createDataFrame(rows, "lang string, size int, phrase string, n long")).first()
    assert (row.a, row.l, row.r, row.score) == (a, b, c, 10**6 * a * a // (b * c))


def test_empty_table(spark):
    docs = spark.createDataFrame([("en", "a b")], "lang string, text string").where(F.lit(False))
    assert phrases.mine_phrases(docs).collect() == []
