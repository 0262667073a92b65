"""Z-scores, principal components, k-means and silhouettes against direct computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from equimetrics.operators.features import fit_standardized_projection, fit_standardizer
from equimetrics.operators.kmeans import fit_kmeans, hash_start, lloyd, lloyd_many, nearest


def _frame(spark, rows, cols, partitions=1):
    return spark.createDataFrame([tuple(map(float, r)) for r in rows], ", ".join(f"{c} double" for c in cols)).repartition(partitions)


def test_zscores_of_a_constant_feature_are_zero(spark):
    df = _frame(spark, [(1, 5), (2, 5), (3, 5)], ["a", "b"])
    std = fit_standardizer(df, ["a", "b"])
    got = df.select(*std.z(["a", "b"])).collect()
    assert [tuple(r) for r in got] == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_projection_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + rng.normal(size=5) * 10
    cols = [f"x{i}" for i in range(5)]
    df = _frame(spark, x.tolist(), cols, 4)
    std, proj = fit_standardized_projection(df, cols, 2)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(values)[::-1]
    assert np.allclose(proj.eigenvalues, values[order], atol=1e-9)
    loadings = np.array(proj.loadings)
    for j in range(2):
        v = vectors[:, order[j]]
        assert np.allclose(np.abs(loadings[:, j]), np.abs(v), atol=1e-9)
        assert loadings[np.argmax(np.abs(loadings[:, j])), j] > 0
    assert np.allclose(loadings.T @ loadings, np.eye(2), atol=1e-12)
    scores = np.array(df.select(*proj.scores(std.z(cols))).collect())
    assert np.allclose(scores.mean(axis=0), 0.0, atol=1e-9)
    assert np.allclose(scores.var(axis=0, ddof=1), values[order][:2], atol=1e-9)
    assert abs(np.corrcoef(scores.T)[0, 1]) < 1e-9


def test_projection_of_a_single_row_is_an_error(spark):
    with pytest.raises(ValueError):
        fit_standardized_projection(_frame(spark, [(1, 2)], ["a", "b"]), ["a", "b"], 1)


def _blobs(n=60, seed=5):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0], [5.0, 5.0], [0.0, 6.0]])
    pts = np.vstack([c + rng.normal(scale=0.8, size=(n // 3, 2)) for c in centres])
    return [(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)]


@pytest.mark.parametrize("init", ["hash", "mllib"])
def test_kmeans_laws(spark, init):
    pts = spark.createDataFrame(_blobs(), "id long, pc1 double, pc2 double").repartition(3)
    model = fit_kmeans(pts, ["pc1", "pc2"], 3, init=init, key="id")
    rows = pts.withColumn("cluster", model.assign(["pc1", "pc2"])).collect()
    centres = np.array(model.centres)
    x = np.array([(r.pc1, r.pc2) for r in rows])
    labels = np.array([r.cluster for r in rows])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.allclose(d[np.arange(len(x)), labels], d.min(axis=1))
    if model.converged:
        for i in set(labels):
            assert np.allclose(x[labels == i].mean(axis=0), centres[i], atol=1e-4)
    assert len(rows) == 60


def test_too_few_distinct_points_give_fewer_centres(spark):
    pts = spark.createDataFrame([(i, float(i % 3), 0.0) for i in range(9)], "id long, pc1 double, pc2 double")
    model = fit_kmeans(pts, ["pc1", "pc2"], 5, init="hash", key="id")
    assert len(model.centres) == 3


def test_hash_start_does_not_depend_on_partitioning(spark):
    rows = _blobs(90, seed=9)
    labels = []
    for parts in (1, 4, 7):
        pts = spark.createDataFrame(rows, "id long, pc1 double, pc2 double").repartition(parts)
        model = fit_kmeans(pts, ["pc1", "pc2"], 3, init="hash", key="id")
        got = pts.select("id", model.assign(["pc1", "pc2"]).alias("c")).collect()
        labels.append(sorted((r.id, r.c) for r in got))
    assert labels[0] == labels[1] == labels[2]


def test_ties_go_to_the_lowest_centre(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "pc1 double, pc2 double")
    assert df.select(nearest(["pc1", "pc2"], [(0.0, 0.0), (2.0, 0.0)])).first()[0] == 0


def test_shared_fits_equal_separate_fits(spark):
    pts = spark.createDataFrame(_blobs(), "id long, pc1 double, pc2 double")
    starts = {k: hash_start(pts, "id", ["pc1", "pc2"], k) for k in (2, 3, 4)}
    shared = lloyd_many(pts, ["pc1", "pc2"], starts)
    for k, start in starts.items():
        alone = lloyd(pts, ["pc1", "pc2"], start)
        assert np.allclose(shared[k][0], alone[0], atol=1e-12)


def _silhouette_brute_force(x, labels):
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        d = ((x - x[i]) ** 2).sum(axis=1)
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


@pytest.mark.parametrize("distinct", [2, 5, 40])
def test_hash_start_equals_ranking_every_distinct_point(spark, distinct):
    pts = spark.createDataFrame(
        [(i, float(i % distinct), 1.0) for i in range(400)], "id long, pc1 double, pc2 double"
    ).repartition(3)
    ranked = (
        pts.groupBy("pc1", "pc2")
        .agg(F.min(F.md5(F.col("id").cast("string"))).alias("h"))
        .orderBy("h", "pc1", "pc2")
        .limit(3)
        .collect()
    )
    assert hash_start(pts, "id", ["pc1", "pc2"], 3) == [(r.pc1, r.pc2) for r in ranked]
