"""Cleaning steps for raw report extracts.

Each function takes and returns a DataFrame and adds only projections and
filters to the plan, so Catalyst collapses them and pushes the filters down
to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimetrics.functions.text import lenient_int, normalized_key


def keep_period(df: DataFrame, column: str, period: int) -> DataFrame:
    """Keep rows whose ``column`` reads leniently as the integer ``period``.

    Title and label rows, other periods and unreadable or NULL values are all
    dropped, never an error.
    """
    return df.where(lenient_int(column) == F.lit(int(period)))


def is_data_row(column: str | Column = "_c0") -> Column:
    """True for export rows whose period field reads as an integer."""
    return lenient_int(column).isNotNull()


def name_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Name the columns of ``df`` by position; any other width is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_subtotals(df: DataFrame, column: str, labels: Iterable[str]) -> DataFrame:
    """Drop subtotal rows and rows without a status.

    The comparison is exact (case and spaces matter).  A NULL status is dropped
    too, as a ``!=`` filter would drop it.
    """
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(labels)))


def normalize_key(df: DataFrame, column: str) -> DataFrame:
    """Trim outer spaces and upper-case ``column`` in place."""
    return df.withColumn(column, normalized_key(column))


def map_aliases(
    df: DataFrame,
    column: str,
    aliases: DataFrame,
    alias_col: str = "alias",
    canonical_col: str = "canonical",
) -> DataFrame:
    """Replace exact alias spellings in ``column`` by their canonical names.

    One simultaneous lookup: a canonical name that is itself an alias is not
    mapped again, and spellings without an alias pass through unchanged.  The
    alias column must be unique, so every row of ``df`` stays exactly once.
    Spark picks the join strategy; adaptive execution broadcasts the lookup
    when its measured size is small.
    """
    lookup = aliases.select(
        F.col(alias_col).alias("__alias"), F.col(canonical_col).alias("__canonical")
    )
    joined = df.join(lookup, df[column] == lookup["__alias"], "left")
    return joined.select(
        *[
            F.coalesce(F.col("__canonical"), df[c]).alias(c) if c == column else df[c]
            for c in df.columns
        ]
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of every distinct row; NULL equals NULL for this purpose.

    A hash aggregate on all columns: copies collapse map-side before the
    shuffle, so a group holding many copies costs no more than one row.  The
    rows are first dealt out in parts of bounded size, because a well compressed
    file partition can hold more distinct rows than a task's memory.
    """
    return df.hint("rebalance").distinct()


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, for every key, the row with the greatest ``order_col``.

    Written as an aggregate (``max_by`` over the whole row) rather than a
    ranking window: partial aggregation keeps only one candidate per key and
    partition before the shuffle, so a key with very many versions never has
    to be sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max_by(row, F.col(order_col)).alias("__row"))
    return latest.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)
