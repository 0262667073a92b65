"""Nearest neighbours equal those found by comparing all pairs."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from equimetrics.operators import neighbours
from equimetrics.operators.neighbours import nearest_others
from equimetrics.plans import peers, reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_matches


def by_all_pairs(points, count):
    found = set()
    for name, *x in points:
        others = sorted((math.dist(x, y), other) for other, *y in points if other != name)
        found |= {(name, rank, other, round(d, 9)) for rank, (d, other) in enumerate(others[:count], 1)}
    return found


def made_up_points(size):
    """Clusters, a third of all rows at one place, and a few far from everything."""
    rnd = random.Random(size)
    places = [(rnd.randrange(9), rnd.randrange(9)) for _ in range(5)]
    points = []
    for i in range(size):
        x, y = (1.0, 1.0) if i % 3 == 0 else (rnd.choice(places)[0] + rnd.random(), rnd.choice(places)[1] + rnd.random())
        points.append((f"r{i}", 1000.0 * i if i % 50 == 49 else x, y))
    return points


@pytest.mark.parametrize(("size", "count"), [(400, 3), (400, 10), (7, 10), (1, 10)])
def test_same_neighbours_as_all_pairs(spark, size, count):
    points = made_up_points(size)
    rows = nearest_others(spark.createDataFrame(points, "id string, x double, y double"), "id", ["x", "y"], count).collect()
    assert len(rows) == size * min(count, size - 1)
    assert {(r.id, r.rank, r.other, round(r.distance, 9)) for r in rows} == by_all_pairs(points, count)


@pytest.mark.parametrize("block_size", [20, 150])
def test_neighbours_in_other_blocks_are_found(spark, block_size):
    points = made_up_points(400)
    rows = nearest_others(spark.createDataFrame(points, "id string, x double, y double"), "id", ["x", "y"], 10, block_size).collect()
    assert {(r.id, r.rank, r.other, round(r.distance, 9)) for r in rows} == by_all_pairs(points, 10)


def test_a_crowd_within_reach_is_cut_to_the_nearest(monkeypatch):
    rnd = np.random.default_rng(5)
    y, names = rnd.random((900, 2)), np.array([f"r{i}" for i in range(900)])
    leaves = [(leaf, y[leaf].min(axis=0), y[leaf].max(axis=0)) for leaf in neighbours._leaves(y)]
    asked = pd.DataFrame({"name": names[:50], "x": y[:50, 0], "y": y[:50, 1], "reach": 9.0})
    whole = neighbours._search(asked, names, y, leaves, ["x", "y"], 4)
    monkeypatch.setattr(neighbours, "MOST_PAIRS", 10)
    pd.testing.assert_frame_equal(neighbours._search(asked, names, y, leaves, ["x", "y"], 4), whole)
    assert len(leaves) > 1 and set(whole.groupby("name").size()) == {4}


def test_no_rows(spark):
    assert nearest_others(spark.createDataFrame([], "id string, x double"), "id", ["x"]).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_peers_match_reference_sql(spark, scale):
    folder = sf_dir(scale)
    assert assert_matches(peers.peer_regions(spark, folder), reference_sql.load("ten_most_similar_regions"), folder) > 0
