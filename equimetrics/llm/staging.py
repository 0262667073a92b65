"""Intermediate tables of the corpus operators, kept where every executor can read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from equimetrics.session import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and what
    was decided on these rows (hashes, picks, quotas) stays decided.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
