"""Laws of the segmentation jobs on the raw tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.plans import region_checks, segments
from equimetrics.plans.education import gold_rows
from equimetrics.sources.tables import load_region_sources


@pytest.fixture(scope="module")
def seg(spark, small):
    return segments.region_segmentation(spark, small)


def test_components_are_centred_uncorrelated_and_ranked(seg):
    rows = seg.labelled.select("pc1", "pc2").collect()
    x = np.array([(r.pc1, r.pc2) for r in rows])
    spread = x.std(axis=0)
    assert np.all(np.abs(x.mean(axis=0)) <= 1e-9 * np.maximum(spread, 1.0))
    ev = seg.model.projection.eigenvalues
    assert np.allclose(x.var(axis=0, ddof=1), ev[:2], rtol=1e-9)
    assert abs(np.corrcoef(x.T)[0, 1]) < 1e-9


def test_every_region_sits_at_its_nearest_centre(seg):
    rows = seg.labelled.select("pc1", "pc2", "cluster").collect()
    x = np.array([(r.pc1, r.pc2) for r in rows])
    labels = np.array([r.cluster for r in rows])
    c = np.array(seg.model.kmeans.centres)
    d = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
    assert np.allclose(d[np.arange(len(x)), labels], d.min(axis=1))
    assert set(labels) <= {0, 1, 2}
    if seg.model.kmeans.converged:
        for i in set(labels):
            assert np.allclose(x[labels == i].mean(axis=0), c[i], atol=1e-4)


def test_clustered_rows_are_gold_rows_with_finite_features(spark, small, seg):
    gold = gold_rows(load_region_sources(spark, small))
    kept = gold.where(F.expr(" AND ".join(f"isnotnull({f}) AND NOT isnan({f})" for f in schemas.FEATURES)))
    cols = [f.name for f in schemas.GOLD.fields]
    assert Counter(map(tuple, seg.labelled.select(*cols).collect())) == Counter(map(tuple, kept.select(*cols).collect()))
    assert seg.set_aside.count() == gold.count() - kept.count()


def test_evaluation_agrees_with_per_region_silhouettes(seg):
    per_cluster = segments.evaluation_rows(seg.labelled).collect()
    overall = segments.silhouette_rows(seg.labelled).first()
    assert sum(r.members for r in per_cluster) == overall.regions
    assert all(r.silhouette == pytest.approx(overall.silhouette, abs=1e-12) for r in per_cluster)
    weighted = sum(r.members * r.cluster_silhouette for r in per_cluster) / overall.regions
    assert weighted == pytest.approx(overall.silhouette, abs=1e-12)
    assert overall.clusters == len(per_cluster)


def test_segment_regions_export_reads_back(spark, small):
    df = segments.segment_regions(spark, small)
    assert df.columns == ["region", "cluster", "pc1", "pc2"]
    assert dict(df.dtypes)["cluster"] == "int"
    assert df.where(F.col("region").isNull()).count() == 0


def test_assembling_missing_features_fails(spark, small):
    with pytest.raises(Exception, match="NULL or NaN"):
        segments.assemble_features(spark, small).collect()


def test_filled_features_can_be_assembled(spark, small):
    filled = segments.missing_value_fill(spark, small)
    from equimetrics.operators.features import assemble

    rows = assemble(filled, schemas.FEATURES, ["region"]).collect()
    assert all(len(r.features) == 10 for r in rows)


def test_model_saved_and_loaded_labels_the_same(spark, small, seg, tmp_path):
    path = segments.save_model(spark, seg.model, str(tmp_path / "model"))
    loaded = segments.load_model(spark, path)
    a = seg.model.label(seg.labelled.drop("pc1", "pc2", "cluster")).select("cluster").collect()
    b = loaded.label(seg.labelled.drop("pc1", "pc2", "cluster")).select("cluster").collect()
    assert a == b


def test_k_sweep_laws(spark, small):
    rows = {r.k: r for r in segments.kmeans_k_sweep(spark, small).collect()}
    assert sorted(rows) == list(range(2, 9))
    assert all(r.clusters <= r.k for r in rows.values())
    assert rows[8].cost <= rows[2].cost


def test_approximate_answers_stay_within_their_bounds(spark, medium):
    src = load_region_sources(spark, medium)
    from equimetrics.operators.cleaning import is_data_row, map_aliases
    from equimetrics.plans.education import junior_lab_rows
    from equimetrics.functions.text import lenient_number

    spellings = src.primary_labs.select("region").unionByName(
        src.junior_labs.where(is_data_row("_c0")).select(F.col("_c1").alias("region"))
    )
    exact = map_aliases(spellings, "region", src.region_aliases).where(F.col("region").isNotNull()).distinct().count()
    estimate = region_checks.approx_distinct_regions(spark, medium).first().regions
    assert abs(estimate - exact) <= 0.05 * exact

    rows = map_aliases(
        junior_lab_rows(src.junior_labs).select(F.col("_c1").alias("region"), lenient_number("_c11").alias("v")),
        "region",
        src.region_aliases,
    ).where(F.col("v").isNotNull())
    values = {}
    for r in rows.collect():
        values.setdefault(r.region, []).append(r.v)
    for r in region_checks.approx_lab_median_per_region(spark, medium).collect():
        v = sorted(values[r.region])
        assert r.n == len(v)
        target = (len(v) + 1) // 2
        slack = max(1, int(0.01 * len(v)))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.median]
        assert any(abs(k - target) <= slack for k in ranks)

    data = src.junior_labs.where(is_data_row("_c0"))
    total = data.count()
    shares = {r["_c1"]: r["count"] / total for r in data.groupBy("_c1").count().collect()}
    heavy = {r.region: r.share_estimate for r in region_checks.approx_heavy_regions(spark, medium).collect()}
    assert all(region in heavy for region, s in shares.items() if s >= 0.01)
    assert all(shares[region] >= 0.005 and abs(shares[region] - s) <= 0.0025 for region, s in heavy.items())


def test_theil_splits_into_between_and_within_parts(spark):
    # made-up values in three clusters, one of them holding a zero
    rows = [(0, 1.0), (0, 2.0), (1, 10.0), (1, 12.0), (2, 0.0), (2, 4.0)]
    df = spark.createDataFrame(rows, "cluster int, f double")
    got = segments.theil_decomposition(df, ["f"]).first()
    x = np.array([r[1] for r in rows])
    m = x.mean()
    theil = np.mean([(v / m) * np.log(v / m) if v > 0 else 0.0 for v in x])
    between = 0.0
    for c in {r[0] for r in rows}:
        xc = np.array([r[1] for r in rows if r[0] == c])
        between += xc.sum() / x.sum() * np.log(xc.mean() / m)
    assert got.theil == pytest.approx(theil, abs=1e-12)
    assert got.between == pytest.approx(between, abs=1e-12)
    assert got.between + got.within == pytest.approx(got.theil, abs=1e-12)


def test_segment_inequality_total_matches_indicator_inequality_of_clustered_rows(spark, seg):
    split = {r.feature: r for r in segments.theil_decomposition(seg.labelled, schemas.FEATURES).collect()}
    whole = {r.feature: r for r in region_checks.inequality_rows(seg.labelled, schemas.FEATURES).collect()}
    for f in schemas.FEATURES:
        assert split[f].theil == pytest.approx(whole[f].theil, abs=1e-9)
        assert 0.0 <= split[f].between_share <= 1.0 + 1e-9


def test_regions_are_never_nearer_another_segment_mean(spark, small):
    rows = segments.segment_distances(spark, small).collect()
    assert rows and all(r.distance <= r.nearest_other + 1e-6 for r in rows)


def test_outliers_are_the_cells_beyond_three_deviations(spark, small):
    gold = gold_rows(load_region_sources(spark, small))
    from equimetrics.operators.quality import drop_missing

    x = np.array(drop_missing(gold, schemas.FEATURES).select(*schemas.FEATURES).collect(), dtype=float)
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    expected = int((np.abs(z) > 3).sum())
    got = segments.feature_outliers(spark, small).collect()
    assert len(got) == expected
    assert all(abs(r.z) > 3 for r in got)


def test_loadings_are_orthonormal_and_shares_add_up(spark, small):
    load = segments.pca_loadings(spark, small).orderBy("position").collect()
    v = np.array([(r.loading1, r.loading2) for r in load])
    assert np.allclose(v.T @ v, np.eye(2), atol=1e-9)
    ev = segments.pca_explained_variance(spark, small).orderBy("component").collect()
    assert ev[0].eigenvalue >= ev[1].eigenvalue
    assert 0 < ev[0].ratio + ev[1].ratio <= 1.0
    assert ev[0].ratio / ev[1].ratio == pytest.approx(ev[0].eigenvalue / ev[1].eigenvalue)


def test_fitted_centres_count_every_region(spark, small):
    centres = segments.kmeans_fit(spark, small).collect()
    sizes = segments.cluster_sizes(spark, small).collect()
    assert len(centres) <= 3
    assert sum(r.members for r in centres) == sum(r.members for r in sizes)


def test_a_heavy_missing_region_is_its_own_group(spark):
    from equimetrics.operators.approx import heavy_hitters

    # made-up rows: a NULL region holds 30%, "A" 60%, and ten rare regions 1% each
    rows = [(None,)] * 30 + [("A",)] * 60 + [(f"R{i}",) for i in range(10)]
    got = {r.region: r.share_estimate for r in heavy_hitters(spark.createDataFrame(rows, "region string"), "region", 0.05).collect()}
    assert got == {None: 0.3, "A": 0.6}
