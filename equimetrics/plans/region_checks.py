"""Row-level cleaning views, audits and summaries of the regional sources.

These jobs expose what the integration does to each source, and what it
would silently lose: unmapped spellings, colliding or unmatched keys,
repeated rows, quarantined report lines and undefined ratios.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.functions.text import lenient_number, normalized_key
from equimetrics.operators.approx import approx_distinct, approx_median_by, heavy_hitters
from equimetrics.operators.cleaning import (
    deduplicate_rows as distinct_rows,
    is_data_row,
    keep_period,
    latest_per_key,
    map_aliases,
    name_columns,
    normalize_key,
    rename_columns,
)
from equimetrics.operators.integration import join_on_key
from equimetrics.operators.quality import (
    duplicate_keys,
    key_collisions,
    key_coverage,
    missing_counts,
    quarantine_reason,
)
from equimetrics.plans.education import (
    gold_rows,
    junior_lab_rows,
    primary_lab_rows,
)
from equimetrics.session import fresh_dir
from equimetrics.sources.files import read_parquet, write_parquet
from equimetrics.sources.tables import load_region_sources

log = logging.getLogger(__name__)

PREVIEW = ["region"] + [r.name for r in schemas.RATIOS[:4]]


# -- the junior laboratory export -------------------------------------------------------------


def junior_lab_period_filter(spark: SparkSession, folder: str, period: int = schemas.JUNIOR_LAB_PERIOD) -> DataFrame:
    """Junior lab export rows of one period; header rows, other years and unreadable periods drop out."""
    return keep_period(load_region_sources(spark, folder).junior_labs, "_c0", period)


def junior_lab_named_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve positional fields of the junior lab export under their names."""
    return name_columns(load_region_sources(spark, folder).junior_labs, schemas.JUNIOR_LAB_NAMES)


def quarantine_rows(junior_labs: DataFrame) -> DataFrame:
    """Unusable export rows, unchanged, with the first reason that applies."""
    reason = quarantine_reason("_c0", "_c5", "_c11")
    return junior_labs.select(*junior_labs.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_junior_lab_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantined junior lab rows to their own table and return it; counts per reason are logged."""
    quarantined = quarantine_rows(load_region_sources(spark, folder).junior_labs)
    path = write_parquet(quarantined, fresh_dir(spark, "quarantine"))
    table = spark.read.parquet(path)
    for r in table.groupBy("reason").count().collect():
        log.info("quarantined %s: %d", r["reason"], r["count"])
    return table


def deduplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every distinct junior lab export row."""
    return distinct_rows(load_region_sources(spark, folder).junior_labs)


def top_regions_by_lab_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` regions (as written) with the most junior lab data rows, and their share."""
    data = load_region_sources(spark, folder).junior_labs.where(is_data_row("_c0"))
    counted = fresh_dir(spark, "rows-per-region")
    write_parquet(data.groupBy(F.col("_c1").alias("region")).agg(F.count(F.lit(1)).alias("rows")), counted)
    counts = read_parquet(spark, counted)
    total = counts.agg(F.sum("rows")).first()[0]
    top = counts.orderBy(F.desc("rows"), F.asc("region")).limit(n)
    # The window below sees only the n rows kept by the top-n, never all regions.
    ranked = Window.orderBy(F.desc("rows"), F.asc("region"))
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        "region",
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
    )


# -- primary laboratory reports ----------------------------------------------------------------


def primary_lab_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Primary lab reports with the status column under its shared name."""
    return rename_columns(load_region_sources(spark, folder).primary_labs, {"status_sekolah": "school_status"})


def drop_lab_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Primary lab reports without public-plus-private subtotal rows or rows without status."""
    return primary_lab_rows(load_region_sources(spark, folder).primary_labs)


def map_region_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Primary lab reports with lab-system spellings replaced by canonical region names."""
    src = load_region_sources(spark, folder)
    return map_aliases(src.primary_labs, "region", src.region_aliases)


def deduplicate_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version (greatest reported_at) of every primary lab report."""
    return latest_per_key(load_region_sources(spark, folder).primary_labs, ["report_id"], "reported_at")


def unmapped_lab_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Lab region spellings that the alias table does not cover, with their row counts."""
    src = load_region_sources(spark, folder)
    spellings = src.primary_labs.select(F.lit("primary_labs").alias("source"), F.col("region").alias("spelling")).unionByName(
        src.junior_labs.where(is_data_row("_c0")).select(F.lit("junior_labs").alias("source"), F.col("_c1").alias("spelling"))
    )
    counts = spellings.where(F.col("spelling").isNotNull()).groupBy("source", "spelling").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.join(src.region_aliases, counts["spelling"] == src.region_aliases["alias"], "left_anti")


# -- keys ----------------------------------------------------------------------------------------


def normalize_enrolment_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gross enrolment rows with the region key trimmed of outer spaces and upper-cased."""
    return normalize_key(load_region_sources(spark, folder).gross_enrolment, "region")


def region_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized enrolment keys produced by more than one row, and by how many raw spellings."""
    src = load_region_sources(spark, folder)
    return key_collisions(src.gross_enrolment, "region", normalized_key("region"), "gross_enrolment").unionByName(
        key_collisions(src.net_enrolment, "region", normalized_key("region"), "net_enrolment")
    )


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """School extract keys (as written) that occur in more than one row."""
    src = load_region_sources(spark, folder)
    return duplicate_keys(src.primary_schools, "region", "primary_schools").unionByName(
        duplicate_keys(src.junior_schools, "region", "junior_schools")
    )


def unmatched_region_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys missing from at least one of the six sources, with where each key occurs."""
    src = load_region_sources(spark, folder)
    aliases = src.region_aliases
    keyed = {
        "gross": normalize_key(src.gross_enrolment, "region"),
        "net": normalize_key(src.net_enrolment, "region"),
        "primary_schools": src.primary_schools,
        "junior_schools": src.junior_schools,
        "primary_labs": map_aliases(
            primary_lab_rows(src.primary_labs).select("region").distinct(), "region", aliases
        ),
        "junior_labs": map_aliases(
            junior_lab_rows(src.junior_labs).select(F.col("_c1").alias("region")).distinct(), "region", aliases
        ),
    }
    coverage = key_coverage(keyed)
    flags = [f"in_{name}" for name in keyed]
    everywhere = reduce(lambda a, b: a & b, [F.col(f) for f in flags])
    return coverage.where(~everywhere).select("region", *flags)


def join_region_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of the four region-level sources on their raw region text."""
    src = load_region_sources(spark, folder).conformed()
    return join_on_key(
        [src.gross_enrolment, src.net_enrolment, src.primary_schools, src.junior_schools], "region"
    )


# -- missing values -------------------------------------------------------------------------------


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL, or NaN for doubles) per column of the four region-level sources."""
    src = load_region_sources(spark, folder)
    parts = [
        missing_counts(getattr(src, name), name)
        for name in ("gross_enrolment", "net_enrolment", "primary_schools", "junior_schools")
    ]
    return reduce(DataFrame.unionByName, parts)


def undefined_ratio_rows(gold: DataFrame) -> DataFrame:
    """Gold rows with a NULL feature, the names of those features, and whether a zero divisor caused one."""
    names = F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in schemas.FEATURES])
    zero_divisor = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col(r.divisor) == 0, F.lit(False)) for r in schemas.RATIOS],
    )
    any_null = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in schemas.FEATURES])
    return gold.where(any_null).select(
        "region",
        F.filter(names, lambda x: x.isNotNull()).alias("missing"),
        zero_divisor.alias("reason_zero_divisor"),
    )


def undefined_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows that cannot be clustered because a feature is undefined, and why."""
    return undefined_ratio_rows(gold_rows(load_region_sources(spark, folder)))


# -- gold views -----------------------------------------------------------------------------------


def gold_preview_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows reduced to the region and four of the six ratios."""
    return gold_rows(load_region_sources(spark, folder)).select(*PREVIEW)


def gold_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` preview rows in region order (ties by the ratios, NULL first)."""
    cols = gold_preview_columns(spark, folder)
    return cols.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW]).limit(n)


def indicator_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and coefficient of variation of each feature over gold."""
    gold = gold_rows(load_region_sources(spark, folder))
    long = gold.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in schemas.FEATURES])
        ).alias("c")
    ).select("c.feature", "c.value")
    stats = long.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return stats.select(
        "feature", "n", "mean", "stddev", "min", "max",
        F.when(F.col("mean") != 0, F.col("stddev") / F.col("mean")).alias("cv"),
    )


# -- approximate answers ----------------------------------------------------------------------------


def approx_distinct_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct canonical regions mentioned by the lab reports.

    Spellings are first reduced to distinct values (map-side), mapped at that
    grain, and counted with HyperLogLog++.
    """
    src = load_region_sources(spark, folder)
    spellings = src.primary_labs.select(F.col("region")).unionByName(
        src.junior_labs.where(is_data_row("_c0")).select(F.col("_c1").alias("region"))
    ).where(F.col("region").isNotNull()).distinct()
    return approx_distinct(map_aliases(spellings, "region", src.region_aliases), "region")


def approx_lab_median_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per canonical region, the number of readable junior lab totals and their approximate median."""
    src = load_region_sources(spark, folder)
    rows = junior_lab_rows(src.junior_labs).select(
        F.col("_c1").alias("region"), lenient_number("_c11").alias("total")
    )
    return approx_median_by(rows, "region", "total", lambda spellings: map_aliases(spellings, "region", src.region_aliases))


def approx_heavy_regions(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Regions (as written) holding at least 1% of the junior lab data rows."""
    data = load_region_sources(spark, folder).junior_labs.where(is_data_row("_c0"))
    return heavy_hitters(data.select(F.col("_c1").alias("region")), "region", min_share)


# -- inequality -------------------------------------------------------------------------------------


def inequality_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Theil index and mean log deviation of each feature across rows, in one pass.

    With n values, mean m: Theil T = (1/n) * sum((x/m) * ln(x/m)) = sum(x ln x) / (n m) - ln m, and the mean log
    deviation L = ln m - (1/n) * sum(ln x).  Both are 0 when every row has the same value and grow as the
    values spread.  T needs values >= 0 (a zero contributes nothing), L needs values > 0; otherwise the
    measure is NULL.  NULL values are skipped.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
        ).alias("c")
    ).select("c.feature", "c.x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    x = F.col("x")
    sums = long.groupBy("feature").agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.sum(F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))).alias("__xlnx"),
        F.sum(F.when(x > 0, F.log(x))).alias("__lnx"),
        F.count_if(x < 0).alias("__neg"),
        F.count_if(x <= 0).alias("__nonpos"),
    )
    m, n = F.col("mean"), F.col("n")
    return sums.select(
        "feature",
        "n",
        "mean",
        F.when((F.col("__neg") == 0) & (m > 0), F.col("__xlnx") / (n * m) - F.log(m)).alias("theil"),
        F.when(F.col("__nonpos") == 0, F.log(m) - F.col("__lnx") / n).alias("mld"),
    )


def indicator_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """How unequally each of the ten indicators is spread across gold regions (Theil index, mean log deviation)."""
    return inequality_rows(gold_rows(load_region_sources(spark, folder)), schemas.FEATURES)
