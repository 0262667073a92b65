"""Segmenting entities: z-scores, two principal components, k-means.

``fit_and_score`` is generic over the entity (regions, nations, customers,
embedding vectors).  The input rows are materialized once so that the
statistics pass, the correlation pass and every k-means round rescan a
compact table instead of recomputing the joins that produced it.  A fitted
``SegmentModel`` labels any DataFrame with the same feature columns through
column expressions alone.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics import schemas
from equimetrics.operators.evaluation import (
    ClusterStats,
    cluster_stats,
    distance_to_nearest_other,
    distance_to_own_centre,
    silhouette_column,
    within_cluster_cost,
)
from equimetrics.operators.features import (
    Projection,
    Standardizer,
    all_finite,
    checked_features,
    fit_standardized_projection,
    fit_standardizer,
)
from equimetrics.operators.kmeans import KMeansModel, fit_kmeans, hash_start, lloyd_many, nearest
from equimetrics.operators.quality import drop_missing, fill_missing_with_mean
from equimetrics.plans.education import gold_rows
from equimetrics.session import fresh_dir
from equimetrics.sources.files import read_csv, write_csv
from equimetrics.sources.tables import load_region_sources

log = logging.getLogger(__name__)

PCS = ["pc1", "pc2"]


@dataclass(frozen=True)
class SegmentModel:
    """A fitted standardizer, projection and set of centres."""

    features: tuple[str, ...]
    standardizer: Standardizer
    projection: Projection
    kmeans: KMeansModel

    def feature_columns(self) -> list[Column]:
        return [F.col(f"`{f}`") for f in self.features]

    def z(self) -> list[Column]:
        return self.standardizer.z(self.feature_columns())

    def scores(self) -> list[Column]:
        return self.projection.scores(self.z())

    def label(self, df: DataFrame, cluster: str = "cluster") -> DataFrame:
        """``df`` with its component scores and the index of the nearest centre."""
        names = [f"pc{j + 1}" for j in range(self.projection.k)]
        scored = df.withColumns(dict(zip(names, self.scores())))
        return scored.withColumn(cluster, nearest(names, list(self.kmeans.centres)))

    def to_json(self) -> str:
        return json.dumps(
            {
                "features": list(self.features),
                "standardizer": self.standardizer.as_dict(),
                "projection": self.projection.as_dict(),
                "centres": [list(c) for c in self.kmeans.centres],
                "rounds": self.kmeans.rounds,
                "converged": self.kmeans.converged,
            }
        )

    @staticmethod
    def from_json(text: str) -> "SegmentModel":
        d = json.loads(text)
        s, p = d["standardizer"], d["projection"]
        return SegmentModel(
            tuple(d["features"]),
            Standardizer(tuple(s["means"]), tuple(s["deviations"]), s["rows"]),
            Projection(tuple(p["eigenvalues"]), tuple(tuple(r) for r in p["loadings"]), p["rows"]),
            KMeansModel(tuple(tuple(c) for c in d["centres"]), d["rounds"], d["converged"]),
        )


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage, like a reliable checkpoint, but computes ``df``
    only once (an RDD checkpoint recomputes it) and later scans are columnar.
    An executor lost afterwards costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fit_and_score(
    df: DataFrame,
    features: list[str],
    key: str,
    k: int = 3,
    init: str = "mllib",
    seed: int = 42,
    max_rounds: int = 20,
    components: int = 2,
) -> tuple[SegmentModel, DataFrame]:
    """Fit z-scores, ``components`` principal axes and ``k`` centres on ``df``.

    Returns the model and the labelled points (key, pc1.., cluster), read from
    the table of scores that the k-means rounds scanned.  ``df`` should
    already be materialized (see ``materialize``); every feature must be
    present and finite.
    """
    feature_cols = [F.col(f"`{f}`") for f in features]
    standardizer, projection = fit_standardized_projection(df, feature_cols, components)
    z = standardizer.z(feature_cols)
    names = [f"pc{j + 1}" for j in range(components)]
    # The k-means rounds rescan only (key, scores): written once, each round's plan is a small distance expression.
    points = materialize(df.select(F.col(key), *[c.alias(n) for c, n in zip(projection.scores(z), names)]), "points")
    kmeans = fit_kmeans(points, names, k, init=init, key=key, seed=seed, max_rounds=max_rounds)
    model = SegmentModel(tuple(features), standardizer, projection, kmeans)
    return model, points.withColumn("cluster", kmeans.assign(names))


def fit_segments(
    df: DataFrame,
    features: list[str],
    key: str,
    k: int = 3,
    init: str = "mllib",
    seed: int = 42,
    max_rounds: int = 20,
    components: int = 2,
) -> SegmentModel:
    """The model of ``fit_and_score``, for labelling other data with ``SegmentModel.label``."""
    return fit_and_score(df, features, key, k, init, seed, max_rounds, components)[0]


# -- the regional study --------------------------------------------------------------------


def clustering_input(gold: DataFrame, features: list[str] = schemas.FEATURES) -> tuple[DataFrame, DataFrame]:
    """Gold rows whose features are all present and finite, and the rows set aside."""
    ok = all_finite(features)
    return gold.where(ok), gold.where(~ok)


@dataclass
class Segmentation:
    model: SegmentModel
    labelled: DataFrame  # clustered rows with every input column, pc1, pc2 and cluster
    set_aside: DataFrame  # rows with a missing or non-finite feature


def segment_rows(rows: DataFrame, init: str = "mllib", k: int = 3) -> Segmentation:
    """Cluster gold rows; rows with a missing or non-finite feature are set aside."""
    return segment_written(materialize(rows, "gold"), init, k)


def segment_written(gold: DataFrame, init: str = "mllib", k: int = 3) -> Segmentation:
    """As ``segment_rows``, for rows that are already written and cheap to read again."""
    kept, aside = clustering_input(gold)
    model = fit_segments(kept, schemas.FEATURES, schemas.KEY, k=k, init=init)
    log.info("rows clustered: %d", model.standardizer.rows)
    return Segmentation(model, model.label(kept), aside)


def region_points(spark: SparkSession, folder: str) -> DataFrame:
    """Materialized (region, pc1, pc2) of the clustered gold rows, without fitting centres."""
    gold = gold_rows(load_region_sources(spark, folder))
    kept, _ = clustering_input(materialize(gold, "gold"))
    feature_cols = [F.col(f) for f in schemas.FEATURES]
    std, proj = fit_standardized_projection(kept, feature_cols, 2)
    pcs = proj.scores(std.z(feature_cols))
    return materialize(kept.select("region", pcs[0].alias("pc1"), pcs[1].alias("pc2")), "points")


def region_segmentation(spark: SparkSession, folder: str, init: str = "mllib") -> Segmentation:
    """The one fitted segmentation of the gold regions, shared by the export, report and evaluation jobs."""
    return segment_rows(gold_rows(load_region_sources(spark, folder)), init=init)


LABELS = T.StructType([T.StructField("region", T.StringType()), T.StructField("cluster", T.IntegerType())])
COORDINATES = T.StructType(LABELS.fields + [T.StructField(p, T.DoubleType()) for p in PCS])
LABELLED_GOLD = T.StructType(LABELS.fields + schemas.GOLD.fields[1:])


@dataclass
class SegmentExports:
    labels: str
    labelled_gold: str
    coordinates: str


EXPORTS = ("labels", "labelled_gold", "coordinates")


def export_segments(seg: Segmentation, root: str, which: tuple[str, ...] = EXPORTS) -> SegmentExports:
    """Write the headed CSV exports of a segmentation under ``root`` (all three by default)."""
    lab = seg.labelled
    exports = SegmentExports(f"{root}/labels", f"{root}/labelled_gold", f"{root}/coordinates")
    if "labels" in which:
        write_csv(lab.select("region", "cluster"), exports.labels)
    if "labelled_gold" in which:
        write_csv(lab.select("region", "cluster", *[f.name for f in schemas.GOLD.fields[1:]]), exports.labelled_gold)
    if "coordinates" in which:
        write_csv(lab.select("region", "cluster", *PCS), exports.coordinates)
    return exports


def segment_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster regions by their ten gold indicators and export labels and coordinates.

    Returns the coordinates export as read back: region, cluster, pc1, pc2.
    """
    seg = region_segmentation(spark, folder)
    exports = export_segments(seg, fresh_dir(spark, "segments"))
    sizes = {r["cluster"]: r["count"] for r in seg.labelled.groupBy("cluster").count().collect()}
    log.info("rows set aside for missing or non-finite features: %d", seg.set_aside.count())
    log.info("clustered rows: %d, cluster sizes: %s", sum(sizes.values()), sizes)
    return read_csv(spark, exports.coordinates, COORDINATES)


def reproducible_segments(spark: SparkSession, folder: str) -> DataFrame:
    """As ``segment_regions`` but started from the MD5-smallest points: labels do not depend on partitioning."""
    seg = region_segmentation(spark, folder, init="hash")
    return seg.labelled.select("region", "cluster", *PCS)


def cluster_labels_export(spark: SparkSession, folder: str) -> DataFrame:
    """Labels export (region, cluster) as read back from its CSV folder."""
    exports = export_segments(region_segmentation(spark, folder), fresh_dir(spark, "segments"), ("labels",))
    return read_csv(spark, exports.labels, LABELS)


def labelled_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Every clustered gold row with its own label, as read back from its CSV export.

    The label travels with the row through the clustering, so rows sharing a
    region value are never joined to each other's labels.
    """
    exports = export_segments(region_segmentation(spark, folder), fresh_dir(spark, "segments"), ("labelled_gold",))
    return read_csv(spark, exports.labelled_gold, LABELLED_GOLD)


def pca_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates export (region, cluster, pc1, pc2) as plain double columns, read back."""
    exports = export_segments(region_segmentation(spark, folder), fresh_dir(spark, "segments"), ("coordinates",))
    return read_csv(spark, exports.coordinates, COORDINATES)


# -- evaluation ------------------------------------------------------------------------------


def evaluation_rows(labelled: DataFrame, features: list[str] = schemas.FEATURES) -> DataFrame:
    """Per cluster: members, mean silhouette, overall silhouette and feature means."""
    stats = cluster_stats(labelled, "cluster", PCS)
    scored = labelled.withColumn("__s", silhouette_column("cluster", PCS, stats))
    per_cluster = scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("__s").alias("cluster_silhouette"),
        F.sum("__s").alias("__sum_s"),
        *[F.avg(f).alias(f"avg_{f}") for f in features],
    )
    # One row per cluster (at most k) reaches this window, so it never gathers entities in one task.
    everything = Window.partitionBy()
    return per_cluster.select(
        "cluster",
        "members",
        "cluster_silhouette",
        (F.sum("__sum_s").over(everything) / F.sum("members").over(everything)).alias("silhouette"),
        *[f"avg_{f}" for f in features],
    )


def members_rows(labelled: DataFrame, n: int = 50) -> DataFrame:
    return labelled.select("cluster", "region").orderBy("cluster", "region").limit(n)


def evaluate_segments(spark: SparkSession, folder: str, segmentation: Segmentation | None = None) -> DataFrame:
    """Size, silhouette and feature profile of every cluster of the region segmentation.

    Pass the segmentation that was exported to score exactly its labels; without one, this run's own
    is fitted, exported and scored.
    """
    seg = segmentation
    if seg is None:
        seg = region_segmentation(spark, folder)
        export_segments(seg, fresh_dir(spark, "segments"))
    for r in members_rows(seg.labelled).collect():
        log.info("cluster %s: %s", r["cluster"], r["region"])
    return evaluation_rows(seg.labelled)


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50 clustered regions by cluster, then region."""
    return members_rows(region_segmentation(spark, folder).labelled)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Clustered regions per cluster."""
    lab = region_segmentation(spark, folder).labelled
    return lab.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of every feature, in original units, per cluster."""
    lab = region_segmentation(spark, folder).labelled
    return lab.groupBy("cluster").agg(*[F.avg(f).alias(f"avg_{f}") for f in schemas.FEATURES])


def silhouette_rows(labelled: DataFrame) -> DataFrame:
    stats = cluster_stats(labelled, "cluster", PCS)
    return labelled.agg(
        F.avg(silhouette_column("cluster", PCS, stats)).alias("silhouette"),
        F.count(F.lit(1)).alias("regions"),
        F.count_distinct("cluster").cast("int").alias("clusters"),
    )


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of the region clustering, squared Euclidean distance in (pc1, pc2)."""
    return silhouette_rows(region_segmentation(spark, folder).labelled)


def region_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of every clustered region."""
    lab = region_segmentation(spark, folder).labelled
    stats = cluster_stats(lab, "cluster", PCS)
    return lab.select("region", "cluster", *PCS, silhouette_column("cluster", PCS, stats).alias("s"))


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squared distances to the cluster means."""
    lab = region_segmentation(spark, folder).labelled
    stats = cluster_stats(lab, "cluster", PCS)
    own = F.pow(distance_to_own_centre("cluster", PCS, stats), 2)
    return lab.agg(F.sum(own).alias("cost"), F.count(F.lit(1)).alias("regions"))


def segment_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each region to its cluster mean and to the nearest other cluster mean."""
    lab = region_segmentation(spark, folder).labelled
    stats = cluster_stats(lab, "cluster", PCS)
    return lab.select(
        "region",
        "cluster",
        distance_to_own_centre("cluster", PCS, stats).alias("distance"),
        distance_to_nearest_other("cluster", PCS, stats).alias("nearest_other"),
    )


# Features where more is plainly better; pupils per school are left out.
SERVICE_FEATURES = schemas.FEATURES[:8]


def with_service(seg: Segmentation) -> DataFrame:
    """The clustered rows with ``service``: the mean z-score of enrolment, teachers and laboratories."""
    z = dict(zip(schemas.FEATURES, seg.model.z()))
    return seg.labelled.withColumn("service", reduce(lambda a, b: a + b, [z[f] for f in SERVICE_FEATURES]) / len(SERVICE_FEATURES))


def service_levels(scored: DataFrame) -> DataFrame:
    """(cluster, level): the clusters in the order of their mean service, 1 for the worst served."""
    # One row per cluster reaches the window without a partition.
    order = Window.orderBy("mean", "cluster")
    return scored.groupBy("cluster").agg(F.avg("service").alias("mean")).select("cluster", F.row_number().over(order).alias("level"))


def service_rows(scored: DataFrame) -> DataFrame:
    """Rank (region, cluster, service) rows from worst served, and order the clusters by their mean service.

    Rows are dealt out by ranges of ``service``, so each task ranks its own range and adds the
    number of rows in the ranges below.  Equal rows share a range and a rank.
    """
    ranged = materialize(scored.repartitionByRange("service").withColumn("part", F.spark_partition_id()), "service")
    # One row per range reaches the window without a partition.
    below = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("before"))
    rank = F.rank().over(Window.partitionBy("part").orderBy("service"))
    return (
        ranged.withColumn("place", rank)
        .join(parts, "part")
        .join(service_levels(ranged), "cluster")
        .select("region", "cluster", "level", "service", (F.col("place") + F.col("before")).alias("service_rank"))
    )


def segment_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Segments and their regions from worst to best served: the mean z-score of enrolment, teachers and laboratories."""
    return service_rows(with_service(region_segmentation(spark, folder)).select("region", "cluster", "service"))


def centres_frame(spark: SparkSession, labelled: DataFrame, model: KMeansModel) -> DataFrame:
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.centres)],
        "cluster int, c1 double, c2 double",
    )
    members = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    return centres.join(members, "cluster", "left").select(
        "cluster", "c1", "c2", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")
    )


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The three fitted centres in (pc1, pc2) with their member counts."""
    seg = region_segmentation(spark, folder)
    return centres_frame(spark, seg.labelled, seg.model.kmeans)


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every region with the index of its nearest given centre.

    The centres used are the three MD5-smallest distinct points, the same
    start the reproducible segmentation uses, so the result is fixed.
    """
    points = region_points(spark, folder)
    centres = hash_start(points, "region", PCS, 3)
    return points.select("region", *PCS, nearest(PCS, centres).alias("cluster"))


def kmeans_k_sweep(spark: SparkSession, folder: str, ks: range = range(2, 9)) -> DataFrame:
    """Cost and silhouette of k-means fits for k = 2..8 over the same points.

    Every fit starts from its k MD5-smallest points (a prefix of one top-8
    list), and all fits advance together: one job per round for every k
    still moving, one job for all cluster statistics, one for the scores.
    """
    points = region_points(spark, folder)
    first = hash_start(points, "region", PCS, max(ks))
    fits = lloyd_many(points, PCS, {k: first[:k] for k in ks}, tol=1e-4)
    tagged = {k: points.withColumn("cluster", nearest(PCS, fits[k][0])) for k in ks}
    labels = [F.struct(F.lit(k).alias("k"), nearest(PCS, fits[k][0]).alias("cluster")) for k in ks]
    stats_rows = (
        points.select(*PCS, F.inline(F.array(*labels)))
        .groupBy("k", "cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(c).alias(f"m_{c}") for c in PCS],
            *[F.var_pop(c).alias(f"v_{c}") for c in PCS],
        )
        .collect()
    )
    stats: dict[int, dict[int, ClusterStats]] = {k: {} for k in ks}
    for r in stats_rows:
        stats[r["k"]][r["cluster"]] = ClusterStats(
            int(r["n"]), tuple(float(r[f"m_{c}"]) for c in PCS), float(sum(r[f"v_{c}"] or 0.0 for c in PCS))
        )
    scores = reduce(
        DataFrame.unionAll,
        [
            lab.agg(
                F.lit(k).alias("k"),
                F.lit(len(stats[k])).alias("clusters"),
                F.lit(within_cluster_cost(stats[k])).alias("cost"),
                (
                    F.avg(silhouette_column("cluster", PCS, stats[k]))
                    if len(stats[k]) > 1
                    else F.lit(None).cast("double")
                ).alias("silhouette"),
            )
            for k, lab in tagged.items()
        ],
    )
    return scores


# -- features, z-scores and components ----------------------------------------------------------------


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Region and its ten features as one array; a NULL or NaN feature fails the job."""
    gold = gold_rows(load_region_sources(spark, folder))
    return gold.select("region", F.array(*checked_features(schemas.FEATURES)).alias("features"))


def _standardized(spark: SparkSession, folder: str) -> tuple[DataFrame, Standardizer]:
    gold = gold_rows(load_region_sources(spark, folder))
    base = materialize(drop_missing(gold, schemas.FEATURES))
    return base, fit_standardizer(base, schemas.FEATURES)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the ten features over the rows where all are present."""
    base, std = _standardized(spark, folder)
    return base.select("region", F.array(*std.z(schemas.FEATURES)).alias("z"))


def feature_outliers(spark: SparkSession, folder: str, limit: float = 3.0) -> DataFrame:
    """Regions and features whose z-score lies more than three deviations from the mean."""
    base, std = _standardized(spark, folder)
    z = std.z(schemas.FEATURES)
    cells = base.select(
        "region",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"), zc.alias("z"))
                    for f, zc in zip(schemas.FEATURES, z)
                ]
            )
        ).alias("c"),
    ).select("region", "c.feature", "c.value", "c.z")
    return cells.where(F.abs("z") > F.lit(limit))


def _projection(spark: SparkSession, folder: str) -> tuple[DataFrame, Standardizer, Projection]:
    gold = gold_rows(load_region_sources(spark, folder))
    base = materialize(drop_missing(gold, schemas.FEATURES))
    std, proj = fit_standardized_projection(base, schemas.FEATURES, 2)
    return base, std, proj


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the z-scored features on the top two principal components."""
    base, std, proj = _projection(spark, folder)
    pcs = proj.scores(std.z(schemas.FEATURES))
    return base.select("region", pcs[0].alias("pc1"), pcs[1].alias("pc2"))


def explained_variance_frame(spark: SparkSession, proj: Projection, with_eigenvalue: bool = True) -> DataFrame:
    rows = [(j + 1, proj.eigenvalues[j], proj.explained()[j]) for j in range(proj.k)]
    df = spark.createDataFrame(rows, "component int, eigenvalue double, ratio double")
    return df if with_eigenvalue else df.select("component", "ratio")


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Eigenvalue and share of total variance of the first two components."""
    return explained_variance_frame(spark, _projection(spark, folder)[2])


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every original feature in the first two components."""
    proj = _projection(spark, folder)[2]
    rows = [(i + 1, f, proj.loadings[i][0], proj.loadings[i][1]) for i, f in enumerate(schemas.FEATURES)]
    return spark.createDataFrame(rows, "position int, feature string, loading1 double, loading2 double")


# -- missing values and model reuse -----------------------------------------------------------------------


def missing_value_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows whose ten features are all present, unchanged."""
    return drop_missing(gold_rows(load_region_sources(spark, folder)), schemas.FEATURES)


def missing_value_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows with each missing feature replaced by the feature's mean where present."""
    gold = materialize(gold_rows(load_region_sources(spark, folder)))
    return fill_missing_with_mean(gold, schemas.FEATURES).select("region", *schemas.FEATURES)


def save_model(spark: SparkSession, model: SegmentModel, path: str) -> str:
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("overwrite").json(path)
    return path


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    return SegmentModel.from_json(spark.read.schema("model string").json(path).first()["model"])


def segment_model_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the complete regions, save the model, and label every region with the saved model.

    Regions set aside for missing features get the feature means filled in
    before labelling, so the saved model reaches all of gold.
    """
    gold = materialize(gold_rows(load_region_sources(spark, folder)))
    seg = segment_written(gold)
    path = save_model(spark, seg.model, fresh_dir(spark, "segment-model"))
    model = load_model(spark, path)
    filled = fill_missing_with_mean(gold, schemas.FEATURES).where(all_finite(schemas.FEATURES))
    return model.label(filled).select("region", "cluster", *PCS)


# -- inequality between and within segments ------------------------------------------------------------


def theil_decomposition(labelled: DataFrame, features: list[str], cluster: str = "cluster") -> DataFrame:
    """Theil index of each feature split into a between-cluster and a within-cluster part.

    With cluster c holding n_c values of mean m_c, overall mean m and weights
    w_c = n_c m_c / (n m): between = sum(w_c ln(m_c / m)), within = sum(w_c T_c),
    where T_c is the Theil index inside c, and between + within is the Theil
    index over all rows.  Sums per (feature, cluster) come from one aggregate
    pass; the combination runs on at most k rows per feature.  Needs values
    >= 0 and a positive mean; otherwise the feature's measures are NULL.
    """
    long = labelled.select(
        F.col(cluster).alias("cluster"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
        ).alias("c"),
    ).select("cluster", "c.feature", "c.x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    x = F.col("x")
    per_cluster = long.groupBy("feature", "cluster").agg(
        F.count(x).alias("n_c"),
        F.sum(x).alias("sum_c"),
        F.sum(F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))).alias("xlnx_c"),
        F.count_if(x < 0).alias("neg_c"),
    )
    totals = per_cluster.groupBy("feature").agg(
        F.sum("n_c").alias("n"),
        F.sum("sum_c").alias("total"),
        F.sum("xlnx_c").alias("xlnx"),
        F.sum("neg_c").alias("neg"),
        F.collect_list(F.struct("n_c", "sum_c", "xlnx_c")).alias("parts"),
    )
    m = F.col("total") / F.col("n")
    valid = (F.col("neg") == 0) & (F.col("total") > 0)

    def between_term(acc, p):
        m_c = p["sum_c"] / p["n_c"]
        w = p["sum_c"] / F.col("total")
        return acc + F.when(p["sum_c"] > 0, w * F.log(m_c / m)).otherwise(F.lit(0.0))

    between = F.aggregate(F.col("parts"), F.lit(0.0), between_term)
    theil = F.col("xlnx") / F.col("total") - F.log(m)
    return totals.select(
        "feature",
        F.when(valid, theil).alias("theil"),
        F.when(valid, between).alias("between"),
        F.when(valid, theil - between).alias("within"),
        F.when(valid & (theil > 0), between / theil).alias("between_share"),
    )


def segment_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each indicator's inequality across regions lies between the three segments."""
    return theil_decomposition(region_segmentation(spark, folder).labelled, schemas.FEATURES)
