"""Exports and reports of one segmentation, compared with direct computation from its labelled rows."""

import numpy as np
import pytest

from equimetrics import schemas
from equimetrics.plans import segments
from tests.oracle import as_bag

GOLD = [f.name for f in schemas.GOLD.fields]


@pytest.fixture(scope="module")
def shared(spark, small):
    """One segmentation with two gold rows that share a region, and its rows on the Spark driver."""
    gold = segments.gold_rows(segments.load_region_sources(spark, small))
    kept = segments.clustering_input(gold)[0].orderBy("region").limit(2).collect()
    twin = spark.createDataFrame([{**kept[1].asDict(), "region": kept[0].region}], schemas.GOLD)
    seg = segments.segment_rows(gold.unionByName(twin))
    return seg, seg.labelled.collect()


@pytest.fixture
def rows(shared, monkeypatch):
    monkeypatch.setattr(segments, "region_segmentation", lambda *args, **options: shared[0])
    return shared[1]


def by_cluster(rows):
    return {c: [r for r in rows if r.cluster == c] for c in {r.cluster for r in rows}}


def points(rows):
    return np.array([(r.pc1, r.pc2) for r in rows])


@pytest.mark.parametrize(
    "job,columns",
    [
        (segments.cluster_labels_export, ["region", "cluster"]),
        (segments.labelled_gold, ["region", "cluster", *GOLD[1:]]),
        (segments.pca_coordinates, ["region", "cluster", "pc1", "pc2"]),
    ],
)
def test_exports_hold_every_clustered_row_once(spark, rows, job, columns):
    exported = job(spark, "")
    assert exported.columns == columns
    assert as_bag(map(tuple, exported.collect())) == as_bag(tuple(r[c] for c in columns) for r in rows)


def test_members_are_the_first_fifty_by_cluster_and_region(spark, rows):
    assert [tuple(r) for r in segments.cluster_members(spark, "").collect()] == sorted((r.cluster, r.region) for r in rows)[:50]


def test_sizes_and_profile(spark, rows):
    groups = by_cluster(rows)
    assert {r.cluster: r.members for r in segments.cluster_sizes(spark, "").collect()} == {c: len(g) for c, g in groups.items()}
    for r in segments.cluster_profile(spark, "").collect():
        for f in schemas.FEATURES:
            assert r[f"avg_{f}"] == pytest.approx(np.mean([x[f] for x in groups[r.cluster]]))


def test_cost_is_the_spread_around_the_cluster_means(spark, rows):
    cost = segments.kmeans_cost(spark, "").first()
    assert cost.regions == len(rows)
    assert cost.cost == pytest.approx(sum(((points(g) - points(g).mean(axis=0)) ** 2).sum() for g in by_cluster(rows).values()))


def test_silhouettes_equal_those_from_all_pairs(spark, rows):
    groups = by_cluster(rows)

    def silhouette(r):
        away = {c: ((points(g) - (r.pc1, r.pc2)) ** 2).sum(axis=1) for c, g in groups.items()}
        if len(groups[r.cluster]) == 1:
            return 0.0
        own, other = away[r.cluster].sum() / (len(away[r.cluster]) - 1), min(d.mean() for c, d in away.items() if c != r.cluster)
        return (other - own) / max(own, other)

    expected = [silhouette(r) for r in rows]
    assert sorted(r.s for r in segments.region_silhouettes(spark, "").collect()) == pytest.approx(sorted(expected))
    score = segments.silhouette_score(spark, "").first()
    assert (score.regions, score.clusters) == (len(rows), len(groups))
    assert score.silhouette == pytest.approx(np.mean(expected))
    report = segments.evaluate_segments(spark, "").collect()
    assert {r.cluster: r.members for r in report} == {c: len(g) for c, g in groups.items()}
    assert all(r.silhouette == pytest.approx(np.mean(expected)) for r in report)
