"""One row per region whatever its sources hold, and what each region lacks to the national average.

The study's gold layer joins the sources as they are, so a repeated school row doubles a region and
a name that one source spells differently drops it.  Here every name is compared in one key form,
repeats and superseded reports count once, and a measure on which a source disagrees with itself is
left empty and counted as a conflict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.functions.text import lenient_number, name_key
from equimetrics.operators.cleaning import is_data_row
from equimetrics.plans.education import gold_from_silver, junior_lab_rows, primary_lab_rows, require_valid
from equimetrics.session import fresh_dir
from equimetrics.sources.layers import LayerStore
from equimetrics.sources.tables import RegionSources, load_region_sources

MEASURED = ("gross_enrolment", "net_enrolment", "primary_schools", "junior_schools")
LAB_REGIONS = {"primary_labs": "region", "junior_labs": "_c1"}


def lab_names(aliases: DataFrame) -> DataFrame:
    """(name, region): every name that stands for exactly one canonical region, itself included."""
    canonical = name_key("canonical")
    pairs = aliases.select(F.inline(F.array(*[F.struct(n.alias("name"), canonical.alias("region")) for n in (name_key("alias"), canonical)])))
    return pairs.groupBy("name").agg(F.min("region").alias("region"), F.max("region").alias("other")).where("region = other").drop("other")


def agreed_measures(rows: DataFrame, other_keys: list[str] | None = None) -> DataFrame:
    """Per region and other key: each measure's one distinct value, NULL where there are several, and how many have several."""
    keys = other_keys or []
    measures = [c for c in rows.columns if c not in ("region", *keys)]
    several = [F.coalesce((F.min(m) < F.max(m)).cast("int"), F.lit(0)) for m in measures]
    return rows.groupBy(name_key("region").alias("region"), *keys).agg(
        *[F.when(F.min(m) == F.max(m), F.min(m)).alias(m) for m in measures], reduce(lambda a, b: a + b, several).alias("conflicts")
    )


def latest_reports(primary_labs: DataFrame) -> DataFrame:
    """The latest version of every report; of versions received at the same moment, the greatest."""
    version = F.max(F.struct("reported_at", "region", "status_sekolah", "total", "year")).alias("version")
    return primary_labs.groupBy("report_id").agg(version).select("version.*")


def _sum_by_region(spellings: DataFrame, names: DataFrame, total: str) -> DataFrame:
    """Sums per region from sums per spelling, so that a region with very many rows is never joined row by row."""
    return spellings.join(names, name_key("spelling") == F.col("name")).groupBy("region").agg(F.sum(total).alias(total))


def reconciled_rows(sources: RegionSources) -> DataFrame:
    """Gold's columns and ``conflicts``, with exactly one row per canonical region."""
    require_valid(sources)
    src = sources.conformed()
    names = lab_names(src.region_aliases)
    lab_sd = primary_lab_rows(latest_reports(src.primary_labs)).groupBy(F.col("region").alias("spelling")).agg(F.sum("total").alias("lab_sd"))
    distinct = junior_lab_rows(src.junior_labs).withColumn("_c1", name_key("_c1")).distinct()
    lab_smp = distinct.groupBy(F.col("_c1").alias("spelling")).agg(F.sum(lenient_number("_c11")).alias("lab_smp"))

    rows = src.region_aliases.select(name_key("canonical").alias("region")).distinct()
    conflicts = []
    for name in MEASURED:
        conflicts.append(F.coalesce(f"conflicts_{name}", F.lit(0)))
        rows = rows.join(agreed_measures(getattr(src, name)).withColumnRenamed("conflicts", f"conflicts_{name}"), "region", "left")
    rows = rows.join(_sum_by_region(lab_sd, names, "lab_sd"), "region", "left").join(_sum_by_region(lab_smp, names, "lab_smp"), "region", "left")
    silver = [F.col(f.name).cast(f.dataType) for f in schemas.SILVER.fields]
    counted = rows.select(*silver, reduce(lambda a, b: a + b, conflicts).alias("conflicts"))
    return gold_from_silver(counted).select(*[f.name for f in schemas.GOLD.fields], "conflicts")


def _as_written(rows: DataFrame, source: str, region: str) -> DataFrame:
    """Rows of any source in one form: source, region as written, and the whole row as JSON."""
    return rows.select(F.lit(source).alias("source"), F.col(region).alias("region"), F.to_json(F.struct(*rows.columns)).alias("row"))


def conflicting_rows(sources: RegionSources) -> DataFrame:
    """Enrolment and school rows of regions for which their source gives several values of a measure."""
    src, found = sources.conformed(), []
    for name in MEASURED:
        rows = getattr(src, name)
        regions = agreed_measures(rows).where("conflicts > 0").select(F.col("region").alias("key"))
        found.append(_as_written(rows.join(regions, name_key(rows["region"]) == F.col("key"), "left_semi"), name, "region"))
    return reduce(DataFrame.unionByName, found)


def unplaced_rows(sources: RegionSources) -> DataFrame:
    """Source rows whose name belongs to no region or to several; title and label rows are no data and left out."""
    src, found = sources.conformed(), []
    regions = src.region_aliases.select(name_key("canonical").alias("name")).distinct()
    names = lab_names(src.region_aliases).select("name")
    for name in (*MEASURED, *LAB_REGIONS):
        region = LAB_REGIONS.get(name, "region")
        rows = getattr(src, name)
        if name == "junior_labs":
            rows = rows.where(is_data_row())
        known = names if name in LAB_REGIONS else regions
        found.append(_as_written(rows.join(known, name_key(rows[region]) == known["name"], "left_anti"), name, region))
    return reduce(DataFrame.unionByName, found)


def reconcile(spark: SparkSession, sources: RegionSources, root: str) -> DataFrame:
    """Publish the layers ``reconciled_gold``, ``conflicting_rows`` and ``unplaced_rows`` together; returns the first.

    A later run into the same ``root`` replaces all three for readers of its ``LayerStore``.
    """
    layers = {"reconciled_gold": reconciled_rows(sources), "conflicting_rows": conflicting_rows(sources), "unplaced_rows": unplaced_rows(sources)}
    store = LayerStore(spark, root)
    run = store.begin()
    for name, rows in layers.items():
        store.write(run, name, rows)
    store.commit(run)
    return store.read_own(run, "reconciled_gold")


def reconciled_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The study's indicators with exactly one row per region, whatever its sources repeat, correct or contradict."""
    return reconcile(spark, load_region_sources(spark, folder), fresh_dir(spark, "reconciled"))


def shortfall_rows(regions: DataFrame) -> DataFrame:
    """Per region, level and resource: what it has, needs at the national average, lacks, and its share of the gap."""
    resources = [
        F.struct(F.lit(level).alias("level"), F.lit(name).alias("resource"), F.col(have).cast("double").alias("actual"), F.col(base).cast("double").alias("base"))
        for level, end in (("SD", "sd"), ("SMP", "smp"))
        for name, have, base in (("teachers", f"teachers_{end}", f"pupils_{end}"), ("labs", f"lab_{end}", f"schools_{end}"))
    ]
    kind = ["level", "resource"]
    rows = regions.select("region", F.inline(F.array(*resources))).where("actual IS NOT NULL AND base IS NOT NULL")
    averages = rows.groupBy(*kind).agg(F.try_divide(F.sum("actual"), F.sum("base")).alias("average"))
    needed = rows.join(averages, kind).withColumn("needed", F.col("average") * F.col("base"))
    lacking = needed.withColumn("shortfall", F.when(F.col("needed") > F.col("actual"), F.col("needed") - F.col("actual")).when(F.col("needed").isNotNull(), 0.0))
    gaps = lacking.groupBy(*kind).agg(F.sum("shortfall").alias("gap"))
    return lacking.join(gaps, kind).select("region", *kind, "actual", "needed", "shortfall", F.try_divide("shortfall", "gap").alias("share"))


def resource_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """How many teachers and laboratories each region lacks to the national average, and its share of the national gap."""
    return shortfall_rows(reconciled_gold(spark, folder))
