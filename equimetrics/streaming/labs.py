"""Laboratory reports as file streams.

The file sources and the aggregation state are checkpointed by Structured
Streaming itself, so a restarted query neither loses nor re-reads a file.
Results leave each micro-batch through ``foreachBatch`` into a
``MaintainedTable`` tagged with the stream's id and the batch id, which makes
the sink idempotent: a batch replayed after a failure is not applied twice.
The stream's id is kept with its checkpoint, so a new checkpoint's batches are
never taken for those of an earlier one.

``start_corrected_totals`` keeps the latest version of every report in a table beside the totals, so that a
correction can take the older version's laboratories out of the totals again.

No watermark is set: late rows (old periods, late ``reported_at``) must
still count, so the totals keep every key.  Their state is at spelling or
month grain.  The latest reports need no state: the table has them.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from equimetrics import schemas
from equimetrics.functions.text import lenient_number
from equimetrics.operators.cleaning import latest_per_key
from equimetrics.operators.integration import canonical_rollup
from equimetrics.plans.education import junior_lab_rows, primary_lab_rows
from equimetrics.sources.maintained import MaintainedTable

LAB_TOTALS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("lab_sd", T.LongType()),
        T.StructField("lab_smp", T.DoubleType()),
    ]
)
MONTHLY = T.StructType(
    [
        T.StructField("month", T.TimestampNTZType()),
        T.StructField("report_rows", T.LongType()),
        T.StructField("labs", T.LongType()),
    ]
)


def primary_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PRIMARY_LABS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def junior_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Junior lab exports as header-less CSV files, twelve text fields per line."""
    reader = spark.readStream.schema(schemas.JUNIOR_LABS).options(
        header="false",
        mode="FAILFAST",
        columnPruning="false",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


# Default trigger: process everything available, then stop (catch-up runs and tests).  For continuous
# operation pass e.g. {"processingTime": "1 minute"}.
CATCH_UP = {"availableNow": True}


def _apply_once(apply: Callable[[DataFrame, str], bool], checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``apply`` each batch with a tag of its own.

    A batch that was applied before is still computed, because only that commits its state.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        metadata = batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0]
        if not apply(batch, f"{json.loads(metadata)['id']}-{batch_id}"):
            batch.write.format("noop").mode("overwrite").save()

    return publish


def _run(query, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return query.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start()


def start_lab_rollup(
    spark: SparkSession,
    primary_folder: str,
    junior_folder: str,
    aliases: DataFrame,
    table: MaintainedTable,
    checkpoint: str,
    files_per_batch: int | None = None,
    period: int = schemas.JUNIOR_LAB_PERIOD,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running laboratory totals of both levels per canonical region.

    The stream keeps sums per raw spelling (a small state); each batch maps
    the spellings through the static alias table and publishes the canonical
    totals whole.
    """
    primary = primary_lab_rows(primary_stream(spark, primary_folder, files_per_batch)).select(
        F.col("region").alias("spelling"),
        F.col("total").cast("bigint").alias("sd"),
        F.lit(None).cast("double").alias("smp"),
        F.lit(True).alias("is_sd"),
    )
    junior = junior_lab_rows(junior_stream(spark, junior_folder, files_per_batch), period).select(
        F.col("_c1").alias("spelling"),
        F.lit(None).cast("bigint").alias("sd"),
        lenient_number("_c11").alias("smp"),
        F.lit(False).alias("is_sd"),
    )
    per_spelling = primary.unionByName(junior).groupBy("spelling").agg(
        F.sum("sd").alias("lab_sd"),
        F.sum("smp").alias("lab_smp"),
    )

    def publish(batch: DataFrame, tag: str) -> bool:
        totals = canonical_rollup(
            batch.withColumnRenamed("spelling", "region"),
            "region",
            aliases,
            {"lab_sd": F.sum("lab_sd"), "lab_smp": F.sum("lab_smp")},
        )
        return table.replace(totals.select("region", F.col("lab_sd").cast("bigint"), "lab_smp"), tag)

    return _run(per_spelling.writeStream.outputMode("complete").foreachBatch(_apply_once(publish, checkpoint)), checkpoint, trigger)


def start_monthly_counts(
    spark: SparkSession,
    primary_folder: str,
    table: MaintainedTable,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Report rows and laboratories received per calendar month of ``reported_at``."""
    rows = primary_stream(spark, primary_folder, files_per_batch)
    monthly = rows.groupBy(F.date_trunc("month", F.col("reported_at")).cast("timestamp_ntz").alias("month")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("total").cast("bigint").alias("labs"),
    )

    return _run(monthly.writeStream.outputMode("complete").foreachBatch(_apply_once(table.replace, checkpoint)), checkpoint, trigger)


def start_latest_reports(
    spark: SparkSession,
    primary_folder: str,
    table: MaintainedTable,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the latest version of every report up to date.

    Each batch is reduced to its latest version per report id and merged into
    the maintained table, where the latest ``reported_at`` wins as well.  The
    stream itself keeps no state, however many reports there are.
    """
    rows = primary_stream(spark, primary_folder, files_per_batch)

    def publish(batch: DataFrame, tag: str) -> bool:
        return table.merge_latest(latest_per_key(batch, ["report_id"], "reported_at"), tag)

    return _run(rows.writeStream.foreachBatch(_apply_once(publish, checkpoint)), checkpoint, trigger)


# Running totals; ``filled`` counts the reports with a number of laboratories.
CORRECTED_TOTALS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("reports", T.LongType()),
        T.StructField("labs", T.LongType()),
        T.StructField("filled", T.LongType()),
    ]
)
_VERSION = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("counts", T.BooleanType()),
        T.StructField("region", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total", T.LongType()),
    ]
)


def _newer(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The latest version of each report in ``batch`` if it is later than the known one, which comes along as ``old``."""
    latest = latest_per_key(batch, ["report_id"], "reported_at")
    replaced = known.join(latest, "report_id", "left_semi").select("report_id", F.struct(*known.columns).alias("old"))
    return latest.join(replaced, "report_id", "left").where(F.col("old").isNull() | (F.col("reported_at") > F.col("old.reported_at")))


def _changes(newer: DataFrame) -> DataFrame:
    """What new versions change in the totals: the older version out, the latest one in."""
    kept = ("counts", "region", "year", "total")
    both = F.array(F.struct(F.lit(1).alias("sign"), *kept), F.struct(F.lit(-1).alias("sign"), *[F.col(f"old.{c}").alias(c) for c in kept]))
    return newer.select(F.inline(both)).where("counts").selectExpr(
        "region", "year", "sign AS reports", "sign * coalesce(total, 0) AS labs", "sign * int(total IS NOT NULL) AS filled"
    )


def start_corrected_totals(
    spark: SparkSession,
    primary_folder: str,
    aliases: DataFrame,
    table: MaintainedTable,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Reports and laboratories per canonical region and year, over the latest version of every report.

    A batch looks up the older versions of its own reports, adds what they change, summed per region, to
    the totals published before, and only then saves its versions: one that is stopped in between finds
    its totals applied and the older versions still in place.
    """
    versions = primary_stream(spark, primary_folder, files_per_batch).select(
        "report_id",
        "reported_at",
        F.coalesce(F.col("status_sekolah") != schemas.SUBTOTAL_STATUS, F.lit(False)).alias("counts"),
        "region",
        "year",
        F.col("total").cast("long").alias("total"),
    )
    known = MaintainedTable(spark, f"{table.store.root}/versions", ["report_id"], "reported_at", _VERSION)
    sums = {name: F.sum(name) for name in ("reports", "labs", "filled")}

    def publish(batch: DataFrame, tag: str) -> bool:
        newer = _newer(batch, known.current()).persist()
        changed = canonical_rollup(_changes(newer), "region", aliases, sums, extra_keys=["year"])
        totals = table.current().unionByName(changed).groupBy("region", "year").agg(*[total.alias(name) for name, total in sums.items()])
        table.replace(totals.where("reports > 0"), tag)
        known.merge_latest(newer.drop("old"), tag)
        newer.unpersist()
        return True

    return _run(versions.writeStream.foreachBatch(_apply_once(publish, checkpoint)), checkpoint, trigger)


def corrected_totals(table: MaintainedTable) -> DataFrame:
    """The running totals as published last: region, year, reports and labs, NULL where no report has a number."""
    return table.current().select("region", "year", "reports", F.when(F.col("filled") > 0, F.col("labs")).alias("labs"))
