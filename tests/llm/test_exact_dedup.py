import hashlib
import re

import pytest

from equimetrics.llm import exact_dedup

ROWS = [
    (1, "a b", "x"),
    (2, "ab", "x"),
    (3, " a\tb\n", None),
    (4, None, "y"),
    (5, "", "y"),
    (6, " \r\n", "y"),
    (7, "once", "z"),
    (8, "a b", "z"),  # a no-break space is not removed
    (9, "long " * 30_000, "z"),
    (10, "long" * 30_000, "z"),
    (None, "once", "z"),
]


def expected(rows):
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc is not None, doc))
    out = set()
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out |= {(doc, keep, len(members), doc == keep, digest) for _, _, doc in members}
    return out


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_labels_equal_brute_force_however_small_the_filter(spark, filter_bits):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string")
    assert {tuple(r) for r in exact_dedup.label_copies(docs, filter_bits=filter_bits).collect()} == expected(ROWS)


def test_one_row_of_each_group_stays_even_where_rows_repeat(spark):
    docs = spark.createDataFrame([*ROWS, *ROWS], "doc_id long, text string, digest string")
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is not None, r.doc_id) for r in left.collect() if r.doc_id) == [(True, 3), (True, 6), (True, 8), (True, 9)]
    assert left.where("doc_id IS NULL").count() == 1


@pytest.mark.parametrize("size", [200, 20_000])
def test_few_rows_that_occur_once_are_shuffled_at_any_size(spark, size):
    docs = spark.range(size).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    bits = exact_dedup.filter_size(size)
    once, suspects = exact_dedup.split_by_filter(docs, "text", exact_dedup.repeat_filter(docs, "text", bits), bits)
    assert suspects.count() < size / 40
    assert once.count() + suspects.count() == size


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.label_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
