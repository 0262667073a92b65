"""Misspelled region names find their region without comparing every pair."""

import random

import pytest

from equimetrics.operators.similar_names import nearest_names
from equimetrics.plans import name_suggestions, reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_matches


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("slips", [1, 2])
def test_finds_all_that_comparing_pairs_finds(spark, slips):
    rnd = random.Random(slips)
    word = lambda: "".join(rnd.choice("ABÉ ") for _ in range(rnd.randrange(9)))
    names, known = {word() for _ in range(150)}, {(word(), f"R{i % 30}") for i in range(150)}
    expected = set()
    for name in names:
        near = [(distance(name, spelling), region) for spelling, region in known]
        least = min(near)[0]
        expected |= {(name, region, d) for d, region in near if d == least <= slips}
    found = nearest_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(list(known), "spelling string, region string"), slips)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = sf_dir(scale)
    rows = assert_matches(name_suggestions.suggest_region_names(spark, folder), reference_sql.load("unknown_names_with_nearest_regions"), folder)
    assert rows > 0
