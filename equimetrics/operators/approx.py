"""Approximate answers whose cost does not grow with the number of groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct non-NULL values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("regions"))


def approx_median_by(
    df: DataFrame, key: str, value: str, rename: Callable[[DataFrame], DataFrame] = lambda sketches: sketches, size: int = 2000
) -> DataFrame:
    """Per key: exact count of non-NULL values and an approximate median among them.

    Each key and partition keeps a mergeable KLL quantile sketch, so a key holding a third of the
    rows is summarized map-side instead of being collected into one task.  ``rename`` may map keys
    to others; it sees one sketch per key, and the sketches of keys that become one are merged.
    With the default size the rank error is about 0.3 percent; up to that many values it is exact.
    """
    v = F.col(value).cast("double")
    sketches = df.where(v.isNotNull()).groupBy(key).agg(F.count(v).alias("n"), F.kll_sketch_agg_double(v, size).alias("sketch"))
    merged = rename(sketches).groupBy(key).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    return merged.select(key, "n", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"))


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, with their share.

    A frequent-items pass (Misra-Gries style, ``DataFrame.stat.freqItems``)
    proposes at most ``2 / min_share`` candidates without counting every
    group; one more pass counts only those candidates and all rows.  The
    candidate list is bounded by the support, so it is safe to ship to every
    task as a literal set.
    """
    support = min_share / 2.0
    found = df.stat.freqItems([column], support).first()
    candidates = list(found[0]) if found else []
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{column} string, share_estimate double")
    named = [c for c in candidates if c is not None]
    value = F.col(column)
    chosen = value.isin(named) if named else F.lit(False)
    if len(named) < len(candidates):
        chosen = chosen | value.isNull()
    counts = df.groupBy(chosen.alias("__chosen"), F.when(chosen, value).alias(column)).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    # At most len(candidates) + 1 grouped rows reach the window below.
    return (
        counts.withColumn("__all", F.sum("__rows").over(_everything()))
        .where(F.col("__chosen"))
        .select(column, (F.col("__rows") / F.col("__all")).alias("share_estimate"))
        .where(F.col("share_estimate") >= F.lit(min_share))
    )


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy()
