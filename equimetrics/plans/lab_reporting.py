"""How late and how evenly laboratories are reported: delays, revised counts, and the spread within regions.

A reporting year closes at the start of 1 July of the following year.  Reports are reduced to
spelling grain before spellings are mapped to regions, so a region with very many reports is summed
where its rows lie.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.functions.text import lenient_number
from equimetrics.operators.cleaning import deduplicate_rows, drop_subtotals
from equimetrics.operators.integration import canonical_rollup
from equimetrics.plans.education import junior_lab_rows
from equimetrics.sources.tables import load_region_sources


def year_closes(year: str = "year") -> Column:
    """The moment from which reports on a year are late."""
    return F.make_timestamp_ntz(F.col(year) + 1, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def late_report_rows(primary_labs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per year and region: report rows and late ones, next to the same counts of the whole year."""
    counts = {"report_rows": F.count(F.lit(1)), "late_rows": F.count_if(F.col("reported_at") >= year_closes())}
    regions = canonical_rollup(primary_labs, "region", aliases, {}, counts, extra_keys=["year"])
    years = regions.groupBy(F.col("year").alias("of_year")).agg(
        F.sum("report_rows").alias("year_rows"), F.sum("late_rows").alias("year_late_rows")
    )
    return regions.join(years, F.col("year").eqNullSafe(F.col("of_year"))).select(
        "year",
        "region",
        "report_rows",
        "late_rows",
        (F.col("late_rows") / F.col("report_rows")).alias("late_share"),
        "year_rows",
        "year_late_rows",
    )


def lab_report_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Which regions send their primary laboratory reports after the year has closed, and how many."""
    src = load_region_sources(spark, folder)
    return late_report_rows(src.primary_labs, src.region_aliases)


def revised_counts(primary_labs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per region and year: laboratories known when the year closed, known now, and the change.

    In each view only the latest version of a report counts.  Both views come from one aggregate.
    """
    version = F.struct("reported_at", "region", "status_sekolah", "total")
    versions = primary_labs.groupBy("report_id", "year").agg(
        F.max(F.when(F.col("reported_at") < year_closes(), version)).alias("early"), F.max(version).alias("latest")
    )
    views = F.array(
        *[F.struct(F.lit(name).alias("view"), *[F.col(name)[c].alias(c) for c in ("region", "status_sekolah", "total")]) for name in ("early", "latest")]
    )
    counting = drop_subtotals(versions.select("year", F.inline(views)), "status_sekolah", [schemas.SUBTOTAL_STATUS])
    sums = {
        name: F.sum(F.when(F.col("view") == view, F.coalesce("total", F.lit(0))).otherwise(0))
        for name, view in (("published", "early"), ("current", "latest"))
    }
    return canonical_rollup(counting, "region", aliases, sums, extra_keys=["year"]).select(
        "region", "year", "published", "current", (F.col("current") - F.col("published")).alias("change")
    )


def lab_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How late reports and corrections changed each region's primary laboratory count after its year closed."""
    src = load_region_sources(spark, folder)
    return revised_counts(src.primary_labs, src.region_aliases)


def regency_spread(junior_labs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per region: its regencies by what they report, their laboratories, and the Gini index over them.

    Regencies with equal totals are counted together before they are ranked, so what one region
    brings to a task is bounded by its different totals, not by its regencies.
    """
    rows = deduplicate_rows(junior_lab_rows(junior_labs)).where("_c1 IS NOT NULL AND _c4 IS NOT NULL")
    regencies = canonical_rollup(rows, "_c1", aliases, {"labs": F.sum(lenient_number("_c11"))}, extra_keys=["_c4"])
    totals = regencies.groupBy("region", "labs").agg(F.count(F.lit(1)).alias("n"))
    readable = F.when(F.col("labs").isNotNull(), F.col("n")).otherwise(0)
    region = Window.partitionBy("region")
    ranked = totals.select(
        "region",
        "labs",
        "n",
        F.sum(readable).over(region).alias("regencies"),
        F.sum(readable).over(region.orderBy(F.col("labs").asc_nulls_first())).alias("up_to"),
    )
    # The absolute differences over all pairs, from each total's place in the order.
    differences = F.sum(F.col("labs") * F.col("n") * (2 * F.col("up_to") - F.col("n") - F.col("regencies")))
    return ranked.groupBy("region", "regencies").agg(
        F.coalesce(F.sum(F.when(F.col("labs").isNull(), F.col("n"))), F.lit(0)).alias("withheld"),
        F.coalesce(F.sum(F.when(F.col("labs") == 0, F.col("n"))), F.lit(0)).alias("without_labs"),
        F.sum(F.col("labs") * F.col("n")).alias("labs"),
        F.try_divide(differences, F.col("regencies") * F.sum(F.col("labs") * F.col("n"))).alias("gini"),
    )


def regency_lab_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly each region's junior laboratories are spread over its regencies."""
    src = load_region_sources(spark, folder)
    return regency_spread(src.junior_labs, src.region_aliases)


def totals_as_of(primary_labs: DataFrame, aliases: DataFrame, moments: list[datetime]) -> DataFrame:
    """Reports and laboratories per region as they were known at each of some moments: (as_of, region, reports, labs).

    A version of a report holds from when it was received until the next one is.  What begins or ends to hold
    is summed per region up to each moment, so no report is joined to the moments it spans.
    """
    held = Window.partitionBy("report_id").orderBy("reported_at")  # a report has few versions
    versions = primary_labs.select("report_id", "reported_at", "region", "status_sekolah", "total").dropDuplicates(["report_id", "reported_at"])
    known = drop_subtotals(versions.withColumn("until", F.lead("reported_at").over(held)), "status_sekolah", [schemas.SUBTOTAL_STATUS])
    ends = F.array(F.struct(F.col("reported_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    times = F.array(*[F.lit(m).cast("timestamp_ntz") for m in sorted(moments)])
    first = F.array_min(F.filter(times, lambda m: m >= F.col("at")))
    changes = known.select("region", "total", F.inline(ends)).withColumn("first", first).where("first IS NOT NULL")
    sums = {"reports": F.sum("sign"), "labs": F.sum(F.col("sign") * F.coalesce("total", F.lit(0))), "filled": F.sum(F.when(F.col("total").isNotNull(), F.col("sign")).otherwise(0))}
    steps = canonical_rollup(changes, "region", aliases, sums, extra_keys=["first"])
    so_far = steps.select("region", *sums, F.explode(F.filter(times, lambda m: m >= F.col("first"))).alias("as_of"))
    totals = so_far.groupBy("as_of", "region").agg(*[F.sum(name).alias(name) for name in sums])
    return totals.where("reports > 0").select("as_of", "region", "reports", F.when(F.col("filled") > 0, F.col("labs")).alias("labs"))


def lab_totals_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Primary laboratories per region as known at the end of every quarter in which reports came in."""
    src = load_region_sources(spark, folder)
    first, last = src.primary_labs.agg(F.min("reported_at"), F.max("reported_at")).first()
    quarters = range(first.year * 4 + (first.month - 1) // 3 + 1, last.year * 4 + (last.month - 1) // 3 + 2) if first else ()
    return totals_as_of(src.primary_labs, src.region_aliases, [datetime(q // 4, q % 4 * 3 + 1, 1) for q in quarters])
