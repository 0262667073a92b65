"""Do the segments hold from year to year, or do they follow one year's laboratory reports?"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.functions.text import lenient_int, lenient_number
from equimetrics.operators.cleaning import drop_subtotals
from equimetrics.operators.integration import canonical_rollup
from equimetrics.plans.education import gold_from_silver, primary_lab_rows
from equimetrics.plans.segments import clustering_input, fit_segments, materialize, region_segmentation
from equimetrics.sources.tables import RegionSources, load_region_sources

STABILITY = "year int, cluster int, regions bigint, kept bigint, share double"


def yearly_lab_totals(sources: RegionSources) -> DataFrame:
    """(year, region, lab_sd, lab_smp) for the years found in both laboratory sources."""
    src = sources.conformed()
    period = lenient_int("_c0").alias("year")
    years = src.primary_labs.select("year").distinct().join(src.junior_labs.select(period).distinct(), "year")
    primary = canonical_rollup(primary_lab_rows(src.primary_labs), "region", src.region_aliases, {"lab_sd": F.sum("total")}, extra_keys=["year"])
    counted = drop_subtotals(src.junior_labs, "_c5", [schemas.SUBTOTAL_STATUS]).select(period, "_c1", lenient_number("_c11").alias("total"))
    junior = canonical_rollup(counted, "_c1", src.region_aliases, {"lab_smp": F.sum("total")}, extra_keys=["year"])
    return years.join(primary.join(junior, ["year", "region"]), "year", "left")


def kept_per_cluster(moves: dict[tuple[int, int], int], k: int = 3) -> dict[int, tuple[int, int]]:
    """Rows and rows that stay, per base cluster, from counts by (base cluster, new cluster).

    New ids carry no meaning, so they are renamed one-to-one to let as many rows as possible stay; of
    equally good renamings the first in order of the new names is taken.
    """
    names = max(permutations(range(k)), key=lambda names: sum(n for (base, new), n in moves.items() if names[new] == base))
    clusters = sorted({base for base, _ in moves})
    return {
        c: (sum(n for (base, _), n in moves.items() if base == c), sum(n for (base, new), n in moves.items() if base == c == names[new]))
        for c in clusters
    }


def cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Share of regions that keep their segment when it is refitted on one reporting year's laboratories.

    Only the laboratory totals and the ratios from them change between years.  Every clustered row
    keeps its own base label through the refit, so rows sharing a region are counted one by one.
    The Spark driver sees one count per pair of base and new cluster.
    """
    sources = load_region_sources(spark, folder)
    other = [f.name for f in schemas.SILVER.fields if f.name not in ("lab_sd", "lab_smp")]
    base = materialize(region_segmentation(spark, folder, init="hash").labelled.select(*other, F.col("cluster").alias("base")), "base-segments")
    totals = materialize(yearly_lab_totals(sources), "yearly-labs")
    found = []
    for year in sorted(r["year"] for r in totals.select("year").distinct().collect()):
        silver = base.join(totals.where(F.col("year") == year).drop("year"), "region")
        rows = materialize(clustering_input(gold_from_silver(silver))[0], "gold-of-year")
        if rows.isEmpty():
            continue
        labelled = fit_segments(rows, schemas.FEATURES, schemas.KEY, init="hash").label(rows)
        moves = {(r["base"], r["cluster"]): r["count"] for r in labelled.groupBy("base", "cluster").count().collect()}
        found += [(year, cluster, regions, kept, kept / regions) for cluster, (regions, kept) in kept_per_cluster(moves).items()]
    return spark.createDataFrame(found, STABILITY)
