"""The whole study: raw extracts in, layers, exports and evaluation out.

``run_study`` does it in one run that publishes everything at once.  The stages ``bronze_to_silver``,
``derive_gold``, ``cluster_saved_gold`` and ``evaluate_saved_segments`` are separate jobs on one folder: each
reads what an earlier one saved there and replaces its own outputs, always at the same places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.plans.education import bronze_to_silver, derive_gold, gold_from_silver, silver_rows
from equimetrics.plans.segments import (
    COORDINATES,
    EXPORTS,
    LABELLED_GOLD,
    PCS,
    clustering_input,
    evaluation_rows,
    export_segments,
    fit_segments,
    segment_written,
)
from equimetrics.session import fresh_dir
from equimetrics.sources.files import read_csv, read_parquet, write_parquet
from equimetrics.sources.layers import LayerStore
from equimetrics.sources.tables import load_region_extracts


def run_study(spark: SparkSession, extracts: str, output: str) -> DataFrame:
    """Integrate the CSV extracts, cluster the regions, and publish everything under ``output`` at once.

    Published are the layers ``silver``, ``gold``, ``labels``, ``labelled_gold``, ``coordinates`` and
    ``evaluation``, each as Parquet and as headed CSV (``<layer>_csv``).  A later run into the same
    folder replaces them for readers of its ``LayerStore``; a run that stops publishes nothing.
    Returns all gold rows with their cluster, which is NULL where a feature is missing.
    """
    silver = silver_rows(load_region_extracts(spark, extracts))
    store = LayerStore(spark, output)
    run = store.begin()
    store.write(run, "silver", silver, csv_copy=True)
    store.write(run, "gold", gold_from_silver(store.read_own(run, "silver")), csv_copy=True)

    kept, aside = clustering_input(store.read_own(run, "gold"))
    labelled = fit_segments(kept, schemas.FEATURES, schemas.KEY).label(kept)
    gold_columns = [f.name for f in schemas.GOLD.fields]
    store.write(run, "labels", labelled.select("region", "cluster"), csv_copy=True)
    store.write(run, "labelled_gold", labelled.select(*gold_columns, "cluster"), csv_copy=True)
    store.write(run, "coordinates", labelled.select("region", "cluster", *PCS), csv_copy=True)
    store.write(run, "evaluation", evaluation_rows(labelled), csv_copy=True)
    store.commit(run)
    return store.read_own(run, "labelled_gold").unionByName(aside, allowMissingColumns=True)


def cluster_saved_gold(spark: SparkSession, output: str) -> DataFrame:
    """Cluster the gold layer saved in ``output``; replaces ``labels``, ``labelled_gold`` and ``coordinates`` there.

    All three are headed CSV.  Returns the coordinates.
    """
    exports = export_segments(segment_written(read_parquet(spark, f"{output}/gold")), output)
    return read_csv(spark, exports.coordinates, COORDINATES)


def evaluate_saved_segments(spark: SparkSession, output: str) -> DataFrame:
    """Score the clustering saved in ``output`` without fitting again; replaces ``evaluation`` there and returns it."""
    scores = evaluation_rows(read_csv(spark, f"{output}/coordinates", COORDINATES), features=[])
    gold = read_csv(spark, f"{output}/labelled_gold", LABELLED_GOLD)
    profile = gold.groupBy("cluster").agg(*[F.avg(f).alias(f"avg_{f}") for f in schemas.FEATURES])
    return read_parquet(spark, write_parquet(scores.join(profile, "cluster"), f"{output}/evaluation"))


OUTPUTS = {1: ("silver", "silver_csv"), 2: ("gold", "gold_csv"), 3: EXPORTS, 4: ("evaluation",)}
AS_CSV = ("silver_csv", "gold_csv", *EXPORTS)


def saved_outputs(spark: SparkSession, output: str) -> DataFrame:
    """What the stages have saved in ``output``: stage, output, rows and fields."""
    found = []
    for stage, names in OUTPUTS.items():
        for name in names:
            path = f"{output}/{name}"
            saved = spark.read.csv(path, header=True) if name in AS_CSV else read_parquet(spark, path)
            found.append(
                saved.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(stage).alias("stage"), F.lit(name).alias("output"), "rows", F.array(*map(F.lit, saved.columns)).alias("fields")
                )
            )
    return reduce(DataFrame.unionByName, found)


def staged_study(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the study stage by stage on one folder, repeat the stages after the first, and list what is saved there."""
    output = output or fresh_dir(spark, "staged-study")
    bronze_to_silver(spark, folder, output)
    for _ in range(2):
        derive_gold(spark, output)
        cluster_saved_gold(spark, output)
        evaluate_saved_segments(spark, output)
    return saved_outputs(spark, output)
