"""Which region a misspelled name most likely means, so that its rows need not be lost to the study."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimetrics.functions.text import name_key
from equimetrics.operators.cleaning import is_data_row
from equimetrics.operators.similar_names import nearest_names
from equimetrics.sources.tables import RegionSources, load_region_sources, read_table


def region_spellings(aliases: DataFrame) -> DataFrame:
    """(spelling, region): every alias and canonical name with each region it stands for."""
    canonical = name_key("canonical")
    pairs = F.array(*[F.struct(n.alias("spelling"), canonical.alias("region")) for n in (name_key("alias"), canonical)])
    return aliases.select(F.inline(pairs)).distinct()


def names_in_sources(sources: RegionSources, yearbook: DataFrame) -> DataFrame:
    """(name, rows): every region name that a source row carries.  Rows are counted per spelling before any join."""
    named = [sources.gross_enrolment, sources.net_enrolment, sources.primary_schools, sources.junior_schools, sources.primary_labs, yearbook]
    written = [rows.select(F.col("region").alias("written")) for rows in named]
    written.append(sources.junior_labs.where(is_data_row()).select(F.col("_c1").alias("written")))
    counts = reduce(DataFrame.unionByName, [rows.groupBy("written").count() for rows in written])
    return counts.groupBy(name_key("written").alias("name")).agg(F.sum("count").alias("rows")).where("name <> ''")


def suggested_names(sources: RegionSources, yearbook: DataFrame, slips: int = 2) -> DataFrame:
    """One row per unknown name and nearest region: name, suggestion, distance and rows; NULLs where none is near."""
    known = region_spellings(sources.region_aliases)
    unknown = names_in_sources(sources, yearbook).join(known, F.col("name") == F.col("spelling"), "left_anti")
    near = nearest_names(unknown.select("name"), known, slips)
    return unknown.join(near, "name", "left").select("name", F.col("region").alias("suggestion"), "distance", "rows")


def suggest_region_names(spark: SparkSession, folder: str) -> DataFrame:
    """The region that each unknown name in the sources is nearest to, at most two typing slips away."""
    return suggested_names(load_region_sources(spark, folder), read_table(spark, folder, "region_yearbook"))
