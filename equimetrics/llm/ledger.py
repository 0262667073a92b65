"""A ledger of results by content: each distinct text is processed once per version of the process.

Texts are addressed by the SHA-256 of their content.  :func:`with_results` finds the digests a
ledger has no result for, sends one copy of each such text through the process, appends the
results to the ledger, and joins them back to every row that holds the text.  Running again over
a grown corpus processes only what is new.

The ledger is a folder of Parquet files, one subfolder per version.  One job at a time may
append to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics.llm.staging import staged


def content_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def version_of(*parts: str | bytes) -> str:
    """A short name for everything that determines a result, such as rules or a vocabulary file."""
    digest = hashlib.sha256()
    for part in parts:
        part = part.encode() if isinstance(part, str) else part
        digest.update(len(part).to_bytes(8, "big") + part)
    return digest.hexdigest()[:16]


def read_ledger(spark: SparkSession, ledger: str, version: str, schema: T.StructType) -> DataFrame:
    """The ledger's rows for one version; none if nothing was stored for it yet."""
    try:
        return spark.read.schema(schema).parquet(f"{ledger}/version={version}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_results(
    docs: DataFrame,
    ledger: str,
    version: str,
    process: Callable,
    result: T.StructType,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """The id of every row with its text's digest, UTF-8 length (``n_bytes``) and results.

    ``process`` is a ``mapInArrow`` function from (digest, text) to (digest, *result).  A null text
    counts as empty.  Repeated rows and null ids each get their own result row.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("digest", T.StringType()), *result.fields])
    text = F.coalesce(text_col, F.lit(""))
    digests = staged(
        docs.select(F.col(id_col).alias("id"), content_digest(F.col(text_col)).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes")),
        "content-digests",
    )
    # Of each unseen text one row is picked by its id, so that copies of a frequent text stay
    # spread over the tasks and only the picked row goes on.
    unseen = (
        digests.groupBy("digest")
        .agg(F.min("id").alias("pick"))
        .join(read_ledger(spark, ledger, version, schema), "digest", "left_anti")
        .withColumnRenamed("digest", "pick_digest")
    )
    texts = docs.select(F.col(id_col).alias("id"), content_digest(F.col(text_col)).alias("digest"), text.alias("text"))
    picked = texts.join(
        unseen.hint("shuffle_hash"), (F.col("digest") == F.col("pick_digest")) & F.col("id").eqNullSafe(F.col("pick"))
    ).select("digest", "text")
    picked.mapInArrow(process, schema).dropDuplicates(["digest"]).write.mode("append").parquet(f"{ledger}/version={version}")
    return digests.join(read_ledger(spark, ledger, version, schema), "digest")
