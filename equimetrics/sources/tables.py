"""The seven raw sources of the regional study, as DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from equimetrics import schemas
from equimetrics.sources.files import read_csv, read_csv_by_name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` on the declared columns, in declared order and types.

    A missing column is an error here; ``validate_sources`` reports all such
    problems together before a job starts.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(
        *[
            df[f.name] if df.schema[f.name].dataType == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


@dataclass(frozen=True)
class RegionSources:
    """The six raw extracts and the spelling table that the integration reads."""

    gross_enrolment: DataFrame
    net_enrolment: DataFrame
    primary_schools: DataFrame
    junior_schools: DataFrame
    primary_labs: DataFrame
    junior_labs: DataFrame
    region_aliases: DataFrame

    def names(self) -> list[str]:
        return [f.name for f in fields(self)]

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, getattr(self, n)) for n in self.names()]

    def conformed(self) -> "RegionSources":
        """The sources projected on their declared schemas."""
        return replace(
            self,
            **{name: conform(df, DECLARED[name]) for name, df in self.items()},
        )


DECLARED: dict[str, T.StructType] = {
    "gross_enrolment": schemas.GROSS_ENROLMENT,
    "net_enrolment": schemas.NET_ENROLMENT,
    "primary_schools": schemas.PRIMARY_SCHOOLS,
    "junior_schools": schemas.JUNIOR_SCHOOLS,
    "primary_labs": schemas.PRIMARY_LABS,
    "junior_labs": schemas.JUNIOR_LABS,
    "region_aliases": schemas.REGION_ALIASES,
}


def load_region_sources(spark: SparkSession, folder: str) -> RegionSources:
    """Read the seven regional tables stored as Parquet under ``folder``."""
    return RegionSources(**{name: read_table(spark, folder, name) for name in DECLARED})


# Raw extracts as delivered: one CSV folder per source under a common folder.
HEADERLESS = {"junior_labs"}


def load_region_extracts(spark: SparkSession, folder: str) -> RegionSources:
    """Read the seven raw CSV extracts ``<folder>/<source>/`` with their declared schemas.

    Every source has a header row, whose columns may stand in any order, except
    the junior lab export, which is read as twelve text fields per line.
    Padding inside fields is kept.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in DECLARED}
    return RegionSources(
        **{
            name: read_csv(spark, paths[name], schema, header=False) if name in HEADERLESS else read_csv_by_name(spark, paths[name], schema)
            for name, schema in DECLARED.items()
        }
    )
