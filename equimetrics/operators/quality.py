"""Data-quality checks: schemas, missing values, duplicates and key coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics.functions.text import lenient_int, lenient_number

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC = INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)

PROBLEMS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


def schema_problems(
    tables: dict[str, T.StructType],
    required: dict[str, dict[str, tuple[type, ...]]],
    widths: dict[str, int],
    keys: dict[str, str],
) -> list[tuple[str, str | None, str]]:
    """Problems of declared table schemas against what a job needs.

    ``required`` maps a table to its needed columns and the accepted Spark
    types; ``widths`` fixes the exact column count of positional exports;
    ``keys`` names each table's key, and any other column name found in two
    tables is reported, as the join would output it twice.
    """
    problems: list[tuple[str, str | None, str]] = []
    for source, schema in tables.items():
        types = {f.name: f.dataType for f in schema.fields}
        for column, accepted in required.get(source, {}).items():
            if column not in types:
                problems.append((source, column, "missing"))
            elif accepted and not isinstance(types[column], accepted):
                problems.append((source, column, "wrong_type"))
        if source in widths and len(schema.fields) != widths[source]:
            problems.append((source, None, "wrong_width"))
    owners: dict[str, list[str]] = {}
    for source, key in keys.items():
        for f in tables[source].fields:
            if f.name != key:
                owners.setdefault(f.name, []).append(source)
    for column, sources in owners.items():
        if len(sources) > 1:
            problems.extend((s, column, "duplicate_name") for s in sources)
    return problems


def problems_frame(spark: SparkSession, problems: list[tuple[str, str | None, str]]) -> DataFrame:
    return spark.createDataFrame(problems, PROBLEMS)


def missing_counts(df: DataFrame, source: str) -> DataFrame:
    """Rows and missing values per column; a double is also missing when NaN.

    One pass over ``df`` computes every column's count, then the single
    summary row is unpivoted to one row per column.
    """
    def missing(f: T.StructField) -> Column:
        c = F.col(f"`{f.name}`")
        cond = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias(f"m{len(f.name)}_{f.name}")

    fields = df.schema.fields
    summary = df.agg(F.count(F.lit(1)).alias("__rows"), *[missing(f) for f in fields])
    stacked = summary.select(
        F.col("__rows").alias("rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column"), F.col(f"m{len(f.name)}_{f.name}").alias("missing"))
                    for f in fields
                ]
            )
        ).alias("m"),
    )
    return stacked.select(
        F.lit(source).alias("source"),
        F.col("m.column").alias("column"),
        F.col("rows"),
        F.col("m.missing").alias("missing"),
        F.try_divide(F.col("m.missing").cast("double"), F.col("rows").cast("double")).alias("share"),
    )


def present(c: str) -> Column:
    """Non-NULL and not NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col)


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows whose ``columns`` are all present (non-NULL, not NaN)."""
    return df.where(reduce(lambda a, b: a & b, [present(c) for c in columns]))


def fill_missing_with_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL or NaN in ``columns`` by the column's mean over present values.

    The means take one aggregate pass and come back to the driver as ten
    numbers; the fill is then a projection.  A column missing everywhere stays
    NULL.
    """
    means_row = df.agg(
        *[F.avg(F.when(present(c), F.col(c))).alias(c) for c in columns]
    ).first()
    means = means_row.asDict() if means_row is not None else {c: None for c in columns}
    filled = {
        c: F.when(present(c), F.col(c)).otherwise(F.lit(means[c]).cast("double"))
        for c in columns
    }
    return df.withColumns(filled)


def quarantine_reason(period: str, status: str, total: str) -> Column:
    """First reason a positional lab export row is unusable, NULL if it is usable."""
    return (
        F.when(lenient_int(period).isNull(), F.lit("not_data"))
        .when(F.col(status).isNull(), F.lit("no_status"))
        .when(lenient_number(total).isNull(), F.lit("bad_total"))
    )


def key_collisions(df: DataFrame, raw_key: str, key: Column, source: str) -> DataFrame:
    """Normalized keys that come from more than one row, with the raw spellings behind them."""
    return (
        df.where(F.col(raw_key).isNotNull())
        .groupBy(key.alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(raw_key)).alias("spellings"))
        .where(F.col("rows") > 1)
        .select(F.lit(source).alias("source"), "key", "rows", "spellings")
    )


def duplicate_keys(df: DataFrame, key: str, source: str) -> DataFrame:
    """Keys occurring in more than one row, with the number of distinct full rows among them."""
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(key))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(source).alias("source"), key, "rows", "distinct_rows")
    )


def key_coverage(keyed: dict[str, DataFrame], key: str = "region") -> DataFrame:
    """For every key seen in any source, whether each source has it.

    All sources are reduced to distinct keys and unioned, then one grouping
    per key turns source tags into flags: a single shuffle, no outer joins.
    """
    names = list(keyed)
    tagged = reduce(
        DataFrame.unionByName,
        [
            df.select(F.col(key).alias(key)).where(F.col(key).isNotNull()).distinct()
            .withColumn("__src", F.lit(i))
            for i, (_, df) in enumerate(keyed.items())
        ],
    )
    return tagged.groupBy(key).agg(
        *[F.max(F.col("__src") == F.lit(i)).alias(f"in_{name}") for i, name in enumerate(names)]
    )
