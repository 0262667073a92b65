"""Documents whose fingerprints differ in a few bits form one group."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from equimetrics.llm import simhash


def plain_fingerprint(text, width):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """The smallest id reachable from each id, by comparing all pairs."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if bin(prints[a] ^ prints[b]).count("1") <= distance and low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def made_up_texts():
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(900)}" for _ in range(400)]
    texts = [None, "", "  \t", "One", "one", "One two\nTHREE", "É one two three", "\x1c x\x1d y z w v"]
    for _ in range(80):
        words = list(base)
        for _ in range(rnd.randrange(9)):
            words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts + [" ".join(f"w{rnd.randrange(900)}" for _ in range(rnd.randrange(1, 60))) for _ in range(80)]


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 3])
def test_groups_equal_those_of_all_pairs(spark, crowded):
    texts = dict(enumerate(made_up_texts(), start=-3))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash.label_similar(docs, crowded=crowded).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    groups = plain_groups(prints, 4)
    assert {i: r.component_id for i, r in rows.items()} == groups
    assert 5 < len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("count", [10, 300])
def test_every_close_pair_shares_a_cell(count):
    masks = simhash.key_masks(count**3, 4)
    rnd = random.Random(count)
    for _ in range(200):
        flipped = sum(1 << bit for bit in rnd.sample(range(64), 4))
        assert any(mask & (1 << 64) - 1 & flipped == 0 for mask in masks)


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (4, "c d"), (2, "a b")], "doc_id long, text string")
    rows = simhash.label_similar(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 0), (2, 2), (4, 2), (4, 4)]
    assert simhash.label_similar(docs.where(F.lit(False))).collect() == []
    with pytest.raises(ValueError, match="even"):
        simhash.label_similar(docs, distance=3)
