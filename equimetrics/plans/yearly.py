"""The study's indicators per region and year: how they change, and who catches up.

The yearbook gives enrolment and schools per year, and the laboratory reports say which year they are
for.  Names, conflicts and repeats are treated as for the reconciled regions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equimetrics import schemas
from equimetrics.functions.text import lenient_int, lenient_number, name_key
from equimetrics.operators.cleaning import drop_subtotals
from equimetrics.plans.education import gold_from_silver, primary_lab_rows, require_valid
from equimetrics.plans.reconciliation import agreed_measures, lab_names, latest_reports
from equimetrics.plans.segments import Segmentation, materialize, segment_rows, service_levels, with_service
from equimetrics.session import fresh_dir
from equimetrics.sources.layers import LayerStore
from equimetrics.sources.tables import RegionSources, load_region_sources, read_table

KEYS = ["region", "year"]


def _labs_by_region(rows: DataFrame, names: DataFrame, total: str) -> DataFrame:
    """Sums per region and year from rows of (spelling, year, total), taken per spelling before the names are looked up."""
    spelled = rows.groupBy("spelling", "year").agg(F.sum("total").alias(total))
    return spelled.join(names, name_key("spelling") == F.col("name")).groupBy(*KEYS).agg(F.sum(total).alias(total))


def yearly_rows(sources: RegionSources, yearbook: DataFrame) -> DataFrame:
    """Gold's columns with exactly one row per canonical region and year that any source has."""
    require_valid(sources)
    src = sources.conformed()
    names = lab_names(src.region_aliases)
    junior = src.junior_labs.withColumn("_c1", name_key("_c1")).withColumn("year", lenient_int("_c0")).where("year IS NOT NULL")
    years = reduce(DataFrame.union, [yearbook.select("year"), src.primary_labs.select("year"), junior.select("year")]).where("year IS NOT NULL").distinct()
    regions = src.region_aliases.select(name_key("canonical").alias("region")).distinct()
    measures = agreed_measures(yearbook.select(*KEYS, *[f.name for f in schemas.SILVER.fields[1:] if f.name in yearbook.columns]), ["year"])
    primary = primary_lab_rows(latest_reports(src.primary_labs)).select(F.col("region").alias("spelling"), "year", "total")
    distinct = drop_subtotals(junior, "_c5", [schemas.SUBTOTAL_STATUS]).distinct().select(F.col("_c1").alias("spelling"), "year", lenient_number("_c11").alias("total"))
    rows = regions.crossJoin(F.broadcast(years))  # a row per region and year is the result; years are few
    for part in (measures, _labs_by_region(primary, names, "lab_sd"), _labs_by_region(distinct, names, "lab_smp")):
        rows = rows.join(part, KEYS, "left")
    silver = rows.select("year", *[F.col(f.name).cast(f.dataType) for f in schemas.SILVER.fields])
    return gold_from_silver(silver).select(*KEYS, *[f.name for f in schemas.GOLD.fields if f.name != "region"])


def publish_yearly(spark: SparkSession, sources: RegionSources, yearbook: DataFrame, root: str) -> DataFrame:
    """Publish the layer ``yearly_gold`` with a headed CSV copy; a later run into the same ``root`` replaces it."""
    store = LayerStore(spark, root)
    run = store.begin()
    store.write(run, "yearly_gold", yearly_rows(sources, yearbook), csv_copy=True)
    store.commit(run)
    return store.read_own(run, "yearly_gold")


def yearly_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The ten indicators of every region in every year, with gaps where a year has no figures."""
    return publish_yearly(spark, load_region_sources(spark, folder), read_table(spark, folder, "region_yearbook"), fresh_dir(spark, "yearly"))


def _slope(change: Column, start: Column) -> Column:
    """Slope of the least-squares line; NULL where all values it starts from are equal."""
    return F.when(F.min(start) < F.max(start), F.regr_slope(change, start))


def trend_rows(yearly: DataFrame) -> DataFrame:
    """Per feature and year: spread over the regions before and after, and whether those behind caught up.

    Only regions with a finite value in both years count, each with the same weight.
    """
    years = yearly.select("year").distinct()
    before = F.lag("year").over(Window.orderBy("year"))  # one row per year
    steps = years.select("year", before.alias("from_year")).where("from_year IS NOT NULL")
    features = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.when(~F.isnan(f) & (F.abs(f) < float("inf")), F.col(f)).alias("value")) for f in schemas.FEATURES]))
    values = yearly.select(*KEYS, features)
    earlier = values.select("region", F.col("year").alias("from_year"), "feature", F.col("value").alias("old"))
    pairs = values.join(F.broadcast(steps), "year").join(earlier, ["region", "from_year", "feature"])
    both = F.col("value").isNotNull() & F.col("old").isNotNull()
    old, new = F.when(both, F.col("old")), F.when(both, F.col("value"))
    return pairs.groupBy("feature", "year", "from_year").agg(
        F.count(new).alias("regions"),
        F.try_divide(F.stddev_samp(old), F.avg(old)).alias("spread_before"),
        F.try_divide(F.stddev_samp(new), F.avg(new)).alias("spread_after"),
        _slope(new - old, old).alias("catch_up"),
    )


def equity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Whether regions became more alike in each indicator from year to year, and whether those behind gained."""
    return trend_rows(yearly_gold(spark, folder))


def move_rows(seg: Segmentation) -> DataFrame:
    """Each region's segment per year, from worst (1) to best served, and how many levels it moved since its last year."""
    scored = materialize(with_service(seg).select(*KEYS, "cluster", "pc1", "pc2", "service"), "served-years")
    in_time = Window.partitionBy("region").orderBy("year")
    return (
        scored.join(service_levels(scored), "cluster")
        .withColumn("previous_year", F.lag("year").over(in_time))
        .withColumn("move", F.col("level") - F.lag("level").over(in_time))
        .select(*KEYS, "cluster", "pc1", "pc2", "level", "previous_year", "move")
    )


def segment_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Which regions moved to a better or worse served segment from one year to the next; all years are clustered together."""
    return move_rows(segment_rows(yearly_gold(spark, folder)))
