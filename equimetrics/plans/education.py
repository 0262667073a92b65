"""Integration of the regional education sources: bronze -> silver -> gold.

Silver holds one row per region key present in all six sources: enrolment
rates, school counts and laboratory totals.  Gold appends six ratio
indicators.  Keys get a per-source treatment: enrolment keys are trimmed and
upper-cased, school keys are used as written, and laboratory spellings are
mapped to canonical names through the alias table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics import schemas
from equimetrics.functions.ratios import ratio
from equimetrics.functions.text import lenient_number
from equimetrics.operators.cleaning import drop_subtotals, keep_period, normalize_key
from equimetrics.operators.integration import canonical_rollup, join_on_key
from equimetrics.operators.quality import INTEGRAL, NUMERIC, problems_frame, schema_problems
from equimetrics.session import fresh_dir
from equimetrics.sources.files import read_csv, read_parquet, write_csv, write_parquet
from equimetrics.sources.layers import LayerStore
from equimetrics.sources.tables import RegionSources, load_region_sources

log = logging.getLogger(__name__)

# -- validation -----------------------------------------------------------------------

_STRING = (T.StringType,)

# Columns and types the integration needs from each raw source.
REQUIRED = {
    "gross_enrolment": {"region": _STRING, "apk_sd": NUMERIC, "apk_smp": NUMERIC},
    "net_enrolment": {"region": _STRING, "apm_sd": NUMERIC, "apm_smp": NUMERIC},
    "primary_schools": {
        "region": _STRING,
        "schools_sd": INTEGRAL,
        "teachers_sd": INTEGRAL,
        "pupils_sd": INTEGRAL,
    },
    "junior_schools": {
        "region": _STRING,
        "schools_smp": INTEGRAL,
        "teachers_smp": INTEGRAL,
        "pupils_smp": INTEGRAL,
    },
    "primary_labs": {"region": _STRING, "status_sekolah": _STRING, "total": NUMERIC},
    "junior_labs": {},
    "region_aliases": {"alias": _STRING, "canonical": _STRING},
}
WIDTHS = {"junior_labs": schemas.JUNIOR_LAB_WIDTH}
JOIN_KEYS = {
    "gross_enrolment": "region",
    "net_enrolment": "region",
    "primary_schools": "region",
    "junior_schools": "region",
    "primary_labs": "region",
    "junior_labs": "_c1",
}


def source_problems(sources: RegionSources) -> list[tuple[str, str | None, str]]:
    """Schema problems of the raw sources, found from metadata alone (no job runs)."""
    return schema_problems(
        {name: df.schema for name, df in sources.items()}, REQUIRED, WIDTHS, JOIN_KEYS
    )


def require_valid(sources: RegionSources) -> None:
    """Stop before any job runs when a source does not fit the integration."""
    problems = source_problems(sources)
    if problems:
        raise ValueError(f"raw sources do not fit the integration: {problems}")


# -- cleaning of each source ----------------------------------------------------------


def primary_lab_rows(primary_labs: DataFrame) -> DataFrame:
    """Primary lab report rows without subtotal or status-less rows."""
    return drop_subtotals(primary_labs, "status_sekolah", [schemas.SUBTOTAL_STATUS])


def junior_lab_rows(junior_labs: DataFrame, period: int = schemas.JUNIOR_LAB_PERIOD) -> DataFrame:
    """Junior lab export rows of one period, without header, subtotal or status-less rows."""
    return drop_subtotals(keep_period(junior_labs, "_c0", period), "_c5", [schemas.SUBTOTAL_STATUS])


def primary_lab_rollup_rows(primary_labs: DataFrame, aliases: DataFrame) -> DataFrame:
    """``region, lab_sd``: primary laboratories per canonical region over all years."""
    rows = primary_lab_rows(primary_labs).select("region", "total")
    return canonical_rollup(rows, "region", aliases, {"lab_sd": F.sum("total")})


def junior_lab_rollup_rows(
    junior_labs: DataFrame, aliases: DataFrame, period: int = schemas.JUNIOR_LAB_PERIOD
) -> DataFrame:
    """``region, lab_smp``: junior laboratories per canonical region for one period."""
    rows = junior_lab_rows(junior_labs, period).select(
        F.col("_c1").alias("region"), lenient_number("_c11").alias("total")
    )
    return canonical_rollup(rows, "region", aliases, {"lab_smp": F.sum("total")})


# -- silver and gold --------------------------------------------------------------------


def silver_rows(sources: RegionSources, period: int = schemas.JUNIOR_LAB_PERIOD) -> DataFrame:
    """One silver row per region key present in all six sources (repeated keys multiply).

    Sources whose columns or types are not as declared stop here, before any Spark job.
    """
    require_valid(sources)
    src = sources.conformed()
    gross = normalize_key(src.gross_enrolment, "region")
    net = normalize_key(src.net_enrolment, "region")
    lab_sd = primary_lab_rollup_rows(src.primary_labs, src.region_aliases)
    lab_smp = junior_lab_rollup_rows(src.junior_labs, src.region_aliases, period)
    joined = join_on_key(
        [gross, net, src.primary_schools, src.junior_schools, lab_sd, lab_smp], schemas.KEY
    )
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SILVER.fields])


def gold_from_silver(silver: DataFrame) -> DataFrame:
    """Silver with the six ratio indicators appended, in one projection."""
    return silver.select(*silver.columns, *[r.column() for r in schemas.RATIOS])


def gold_rows(sources: RegionSources, period: int = schemas.JUNIOR_LAB_PERIOD) -> DataFrame:
    """Gold rows computed directly from the raw sources, without writing layers."""
    return gold_from_silver(silver_rows(sources, period))


# -- layered runs -----------------------------------------------------------------------


@dataclass
class LayerRun:
    store: LayerStore
    run_id: str
    row_counts: dict[str, int]
    unfinished_before: list[str]


def write_silver(spark: SparkSession, sources: RegionSources, root: str, period: int = schemas.JUNIOR_LAB_PERIOD) -> LayerRun:
    """Integrate the raw sources and publish the silver layer (Parquet and a headed CSV copy)."""
    require_valid(sources)
    store = LayerStore(spark, root)
    run = store.begin()
    store.write(run, "silver", silver_rows(sources, period), csv_copy=True)
    counts = {"silver": store.read_own(run, "silver").count()}
    store.commit(run)
    log.info("silver rows: %d", counts["silver"])
    return LayerRun(store, run.run_id, counts, run.unfinished_before)


def write_gold(spark: SparkSession, root: str) -> LayerRun:
    """Read the published silver layer, append the ratios and publish gold."""
    store = LayerStore(spark, root)
    silver_run = store.current_run("silver")
    if silver_run is None:
        raise FileNotFoundError(f"no published silver layer under {root}")
    run = store.begin(tag=silver_run)
    silver = spark.read.parquet(store.path("silver", silver_run))
    store.write(run, "gold", gold_from_silver(silver), csv_copy=True)
    counts = {"gold": store.read_own(run, "gold").count()}
    store.commit(run)
    log.info("gold rows: %d", counts["gold"])
    return LayerRun(store, run.run_id, counts, run.unfinished_before)


def write_layers(spark: SparkSession, sources: RegionSources, root: str, period: int = schemas.JUNIOR_LAB_PERIOD) -> LayerRun:
    """One run that writes silver and gold and publishes both together.

    Gold is derived from the silver this run wrote, never from an older one,
    and a run stopped at any point publishes nothing, so rerunning after a
    stop leaves exactly the layers of one uninterrupted run.
    """
    require_valid(sources)
    store = LayerStore(spark, root)
    run = store.begin()
    store.write(run, "silver", silver_rows(sources, period), csv_copy=True)
    silver = store.read_own(run, "silver")
    store.write(run, "gold", gold_from_silver(silver), csv_copy=True)
    counts = {"silver": silver.count(), "gold": store.read_own(run, "gold").count()}
    store.commit(run)
    log.info("silver rows: %d, gold rows: %d", counts["silver"], counts["gold"])
    return LayerRun(store, run.run_id, counts, run.unfinished_before)


# -- jobs over the raw tables -------------------------------------------------------------


def save_layer(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Replace ``<output>/<name>`` and its headed CSV copy ``<output>/<name>_csv``; returns the layer read back."""
    spark = rows.sparkSession
    layer = read_parquet(spark, write_parquet(rows, f"{output}/{name}"))
    write_csv(layer, f"{output}/{name}_csv")
    log.info("%s rows: %d", name, layer.count())
    return layer


def bronze_to_silver(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Integrate the six raw region sources and write silver; returns the written layer.

    ``output`` names the folder whose ``silver`` and ``silver_csv`` are replaced; without one, they go to a
    new folder of this run.
    """
    return save_layer(silver_rows(load_region_sources(spark, folder)), output or fresh_dir(spark, "layers"), "silver")


def derive_gold(spark: SparkSession, output: str) -> DataFrame:
    """Read the silver layer saved in ``output`` and replace ``gold`` and ``gold_csv`` there; returns gold."""
    return save_layer(gold_from_silver(read_parquet(spark, f"{output}/silver")), output, "gold")


def silver_to_gold(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write silver, read it back from its folder, and write gold beside it; returns gold."""
    output = output or fresh_dir(spark, "layers")
    bronze_to_silver(spark, folder, output)
    return derive_gold(spark, output)


def bronze_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extracts to the gold layer in one run publishing silver and gold together."""
    result = write_layers(spark, load_region_sources(spark, folder), fresh_dir(spark, "layers"))
    return result.store.read("gold")


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every mismatch between the raw sources and what the integration needs, one row each."""
    return problems_frame(spark, source_problems(load_region_sources(spark, folder)))


def layer_parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver twice in replace mode to a fresh folder and read what is left."""
    once = fresh_dir(spark, "silver-once")
    write_parquet(silver_rows(load_region_sources(spark, folder)), once)
    silver = read_parquet(spark, once)
    target = fresh_dir(spark, "silver-parquet")
    write_parquet(silver, target)
    write_parquet(silver, target)
    return read_parquet(spark, target)


def layer_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export gold as headed CSV parts, replacing the folder, and read it back with gold's types."""
    gold = gold_rows(load_region_sources(spark, folder))
    target = fresh_dir(spark, "gold-csv")
    write_csv(gold, target)
    return read_csv(spark, target, schemas.GOLD)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows produced by the silver, gold and clustering-input stages, counted by Spark."""
    from equimetrics.plans.segments import clustering_input

    sources = load_region_sources(spark, folder)
    result = write_layers(spark, sources, fresh_dir(spark, "layers"))
    silver = result.store.read("silver")
    gold = result.store.read("gold")
    clustered, _ = clustering_input(gold)
    parts = [
        silver.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("silver").alias("stage"), "rows"),
        gold.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("gold").alias("stage"), "rows"),
        clustered.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("clustered").alias("stage"), "rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- laboratory roll-ups --------------------------------------------------------------------


def primary_lab_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Primary laboratories per canonical region, all years, subtotals excluded."""
    src = load_region_sources(spark, folder)
    return primary_lab_rollup_rows(src.primary_labs, src.region_aliases)


def junior_lab_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Junior laboratories per canonical region for the study period, from the raw export."""
    src = load_region_sources(spark, folder)
    return junior_lab_rollup_rows(src.junior_labs, src.region_aliases)


def lab_totals_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Laboratories per canonical region, level ('SD', 'SMP') and school status."""
    src = load_region_sources(spark, folder)
    primary = primary_lab_rows(src.primary_labs).select(
        "region", F.col("status_sekolah").alias("status"), F.col("total").cast("double").alias("total")
    )
    junior = junior_lab_rows(src.junior_labs).select(
        F.col("_c1").alias("region"), F.col("_c5").alias("status"), lenient_number("_c11").alias("total")
    )
    parts = [
        canonical_rollup(rows, "region", src.region_aliases, {"labs": F.sum("total")}, extra_keys=["status"])
        .select("region", F.lit(level).alias("level"), "status", "labs")
        for level, rows in (("SD", primary), ("SMP", junior))
    ]
    return parts[0].unionByName(parts[1])


def primary_lab_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Primary laboratories and report rows per canonical region and reporting year."""
    src = load_region_sources(spark, folder)
    rows = primary_lab_rows(src.primary_labs).select("region", "year", "total")
    return canonical_rollup(
        rows,
        "region",
        src.region_aliases,
        {"lab_sd": F.sum("total")},
        counts={"report_rows": F.count(F.lit(1))},
        extra_keys=["year"],
    ).select("region", "year", "lab_sd", "report_rows")


def junior_lab_condition_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Junior laboratories in good and damaged condition per canonical region, and the damaged share."""
    src = load_region_sources(spark, folder)
    rows = junior_lab_rows(src.junior_labs).select(
        F.col("_c1").alias("region"),
        lenient_number("_c6").alias("good"),
        lenient_number("_c10").alias("damaged"),
    )
    sums = canonical_rollup(
        rows, "region", src.region_aliases, {"good": F.sum("good"), "damaged": F.sum("damaged")}
    )
    return sums.select(
        "region",
        "good",
        "damaged",
        ratio(F.col("damaged"), F.col("good") + F.col("damaged")).alias("damaged_share"),
    )


# -- ratio views over the school extracts ---------------------------------------------------------


def teachers_per_1000_pupils(spark: SparkSession, folder: str) -> DataFrame:
    """Teachers per 1,000 pupils for both levels, per pair of school rows with equal region."""
    src = load_region_sources(spark, folder).conformed()
    schools = join_on_key([src.primary_schools, src.junior_schools], "region")
    return schools.select("region", *[r.column() for r in schemas.RATIOS[:2]])


def pupils_per_school(spark: SparkSession, folder: str) -> DataFrame:
    """Pupils per school for both levels, per pair of school rows with equal region."""
    src = load_region_sources(spark, folder).conformed()
    schools = join_on_key([src.primary_schools, src.junior_schools], "region")
    return schools.select("region", *[r.column() for r in schemas.RATIOS[4:]])


def labs_per_100_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Laboratories per 100 schools for both levels and every canonical region with school rows."""
    src = load_region_sources(spark, folder).conformed()
    joined = join_on_key(
        [
            src.primary_schools,
            src.junior_schools,
            primary_lab_rollup_rows(src.primary_labs, src.region_aliases),
            junior_lab_rollup_rows(src.junior_labs, src.region_aliases),
        ],
        "region",
    )
    return joined.select("region", *[r.column() for r in schemas.RATIOS[2:4]])
