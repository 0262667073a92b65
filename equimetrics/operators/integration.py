"""Roll-ups and joins that integrate the regional sources into one row per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimetrics.operators.cleaning import map_aliases


def canonical_rollup(
    df: DataFrame,
    spelling: str,
    aliases: DataFrame,
    sums: dict[str, Column],
    counts: dict[str, Column] | None = None,
    extra_keys: list[str] | None = None,
    out_key: str = "region",
) -> DataFrame:
    """Sum measures per canonical region, for rows keyed by a raw spelling.

    The sums are taken per raw spelling first, then the (few) spellings are
    mapped through ``aliases`` and summed again per canonical name.  Sums and
    counts are associative, so the result equals mapping every row first, but
    the row-level data never has to be shuffled or joined: partial
    aggregation collapses a hot region map-side, and the alias join runs at
    spelling grain.  NULL stays the sum of an all-NULL group at both steps.
    """
    counts = counts or {}
    extra = list(extra_keys or [])
    per_spelling = df.groupBy(F.col(spelling).alias(out_key), *extra).agg(
        *[expr.alias(name) for name, expr in sums.items()],
        *[expr.alias(name) for name, expr in counts.items()],
    )
    mapped = map_aliases(per_spelling, out_key, aliases)
    return mapped.groupBy(out_key, *extra).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.sum(name).cast("bigint").alias(name) for name in counts],
    )


def join_on_key(tables: list[DataFrame], key: str) -> DataFrame:
    """Inner equi-join of ``tables`` on ``key``, which is output once.

    NULL keys never match, and repeated keys multiply (one row per
    combination).  All joins share one key, so a single hash partitioning of
    each input serves the whole chain.
    """
    return reduce(lambda left, right: left.join(right, on=key, how="inner"), tables)
