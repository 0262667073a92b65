"""CSV and Parquet files with declared schemas.

Writers replace the target folder whole.  CSV readers never infer types, and
keep the padding of text fields, which Spark's CSV writer would otherwise trim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEEP_PADDING = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace ``path`` with ``df`` as an unpartitioned Parquet folder."""
    df.write.mode("overwrite").parquet(path)
    return path


def _one_line_each(df: DataFrame) -> DataFrame:
    """The same rows, failing at the first text that holds a line break."""

    def checked(name: str):
        text = F.col(f"`{name}`")
        message = F.lit(f"a text in column {name} holds a line break, which a CSV line cannot keep")
        return F.when(text.rlike("[\r\n]"), F.raise_error(message)).otherwise(text).alias(name)

    return df.select(*[checked(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Replace ``path`` with ``df`` as CSV parts, each with a header row when asked.

    Text is written as it is, padding included; NULL becomes an empty field.  A text with a line break
    is refused, as every line is read back as a row.  A vector or array column cannot be written: flatten it first.
    """
    (
        _one_line_each(df).write.mode("overwrite")
        .options(header=str(header).lower(), **_KEEP_PADDING)
        .csv(path)
    )
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None,
    header: bool = True,
) -> DataFrame:
    """Read CSV with a declared schema; an empty field reads as NULL.

    Lines with another number of fields than the schema, values that do not
    parse as their declared type, and a header with other names or another
    order fail the read instead of being padded, nulled or mixed up silently.
    For that every column is parsed, also where a query needs only some.
    ``schema=None`` infers the types instead, which costs an extra pass over
    the files and is meant for exploring an unknown extract.
    """
    reader = spark.read.options(header=str(header).lower(), **_KEEP_PADDING)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    strict = {"mode": "FAILFAST", "columnPruning": "false", "enforceSchema": str(not header).lower()}
    return reader.schema(schema).options(**strict).csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV whose columns may stand in any order, among others; a missing one is an error."""
    names = spark.read.options(header="true", **_KEEP_PADDING).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    declared = {f.name: f for f in schema.fields}
    found = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in names])
    return read_csv(spark, path, found).select(*declared)


def read_headerless(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read a header-less CSV export as ``width`` text columns ``_c0`` .. ``_c{width-1}``.

    Every line, title and label lines included, becomes a row; values stay text.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    return read_csv(spark, path, schema, header=False)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
