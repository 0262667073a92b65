"""Keep a saved layer of reconciled regions up to date by recomputing only regions whose source rows changed.

Next to the layer lies one digest per region of everything its row depends on: its names, its enrolment and
school rows, and its counting laboratory reports.  A region is recomputed where its digest differs.  Layer
and digests are published together, so readers see the old state or the new one.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics.functions.text import name_key
from equimetrics.operators.cleaning import latest_per_key
from equimetrics.plans.education import junior_lab_rows, primary_lab_rows
from equimetrics.plans.reconciliation import MEASURED, lab_names, reconciled_rows
from equimetrics.plans.segments import materialize
from equimetrics.sources.layers import LayerStore
from equimetrics.sources.tables import RegionSources

log = logging.getLogger(__name__)

LAYER, DIGESTS = "refreshed_gold", "region_digests"
_HASH = T.DecimalType(38, 0)  # a sum of 64-bit hashes, which no number of rows here overflows


def _hashed(rows: DataFrame, source: str, key: Column, columns: list[str]) -> DataFrame:
    """(key, hash): the sum over a key's rows, taken where they lie, whatever their order."""
    return rows.groupBy(key.alias("key")).agg(F.sum(F.xxhash64(F.lit(source), *columns).cast(_HASH)).cast(_HASH).alias("hash"))


def region_digests(sources: RegionSources) -> DataFrame:
    """(region, digest) for every canonical region."""
    src = sources.conformed()
    names = lab_names(src.region_aliases)
    placed = [names.select(F.col("region").alias("key"), F.xxhash64(F.lit("names"), "name").cast(_HASH).alias("hash"))]
    placed += [_hashed(getattr(src, name), name, name_key("region"), getattr(src, name).columns) for name in MEASURED]
    latest = primary_lab_rows(latest_per_key(src.primary_labs, ["report_id"], "reported_at"))
    labs = _hashed(latest, "primary_labs", name_key("region"), ["report_id", "total"]).union(
        _hashed(junior_lab_rows(src.junior_labs), "junior_labs", name_key("_c1"), src.junior_labs.columns)
    )
    placed.append(labs.join(names, F.col("key") == F.col("name")).select("region", "hash"))
    digests = reduce(DataFrame.union, placed).groupBy("key").agg(F.sum("hash").cast(_HASH).alias("digest"))
    regions = src.region_aliases.select(name_key("canonical").alias("region")).distinct()
    return regions.join(digests, F.col("region") == F.col("key"), "left").select("region", F.coalesce("digest", F.lit(0).cast(_HASH)).alias("digest"))


def rows_of_regions(sources: RegionSources, regions: DataFrame) -> DataFrame:
    """The reconciled rows of some regions, from their own source rows only."""
    src = sources.conformed()
    own = {name: getattr(src, name).join(regions, name_key("region") == F.col("wanted"), "left_semi") for name in MEASURED}
    names = lab_names(src.region_aliases).join(regions, F.col("region") == F.col("wanted"), "left_semi").select("name")
    # A report's latest version is sought among all regions, as it may have moved to another one.
    latest = latest_per_key(src.primary_labs, ["report_id"], "reported_at")
    own["primary_labs"] = latest.join(names, name_key(latest["region"]) == names["name"], "left_semi")
    own["junior_labs"] = src.junior_labs.join(names, name_key("_c1") == names["name"], "left_semi")
    return reconciled_rows(replace(src, **own)).join(regions, F.col("region") == F.col("wanted"), "left_semi")


def _differs(name: str, kind: T.DataType) -> Column:
    new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
    if isinstance(kind, T.DoubleType):  # sums of the same values may differ in their last digits
        near = F.abs(new - old) <= 1e-9 * F.greatest(F.abs(new), F.abs(old))
        return ~(new.eqNullSafe(old) | F.coalesce(near, F.lit(False)))
    return ~new.eqNullSafe(old)


def refresh(spark: SparkSession, sources: RegionSources, root: str) -> DataFrame:
    """Bring the layer under ``root`` up to date and return it, with ``changed`` for new regions and new values.

    The first call builds the layer.  Regions that the alias table no longer has are dropped.
    """
    store = LayerStore(spark, root)
    before = store.current_run(LAYER, DIGESTS)
    digests = materialize(region_digests(sources), "region-digests")
    if before is None:
        stale = digests.select(F.col("region").alias("wanted"))
        new = reconciled_rows(sources).withColumn("changed", F.lit(True))
    else:
        saved = spark.read.parquet(store.path(DIGESTS, before)).select(F.col("region").alias("known"), F.col("digest").alias("known_digest"))
        same = (F.col("region") == F.col("known")) & (F.col("digest") == F.col("known_digest"))
        stale = materialize(digests.join(saved, same, "left_anti").select(F.col("region").alias("wanted")), "changed-regions")
        old = spark.read.parquet(store.path(LAYER, before)).drop("changed")
        changed = reduce(lambda a, b: a | b, [_differs(f.name, f.dataType) for f in old.schema.fields])
        computed = rows_of_regions(sources, stale).alias("new").join(old.alias("old"), F.col("new.region") == F.col("old.region"), "left").select("new.*", changed.alias("changed"))
        kept = old.join(digests.select("region"), "region", "left_semi").join(stale, F.col("region") == F.col("wanted"), "left_anti")
        new = kept.withColumn("changed", F.lit(False)).unionByName(computed)
    run = store.begin()
    store.write(run, LAYER, new)
    store.write(run, DIGESTS, digests)
    store.commit(run)
    log.info("regions recomputed: %d", stale.count())
    return store.read_own(run, LAYER)
