"""Which regions are most alike, so that a region can be compared with its peers instead of the national average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equimetrics import schemas
from equimetrics.operators.features import all_finite, fit_standardizer
from equimetrics.operators.neighbours import nearest_others
from equimetrics.plans.reconciliation import reconciled_gold


def peer_rows(regions: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` regions nearest to each one in the z-scores of all ten features: region, rank, peer, distance.

    Regions that lack a feature are left out.
    """
    complete = regions.where(all_finite(schemas.FEATURES))
    z = fit_standardizer(complete, schemas.FEATURES).z(schemas.FEATURES)
    scored = complete.select("region", *[score.alias(f) for score, f in zip(z, schemas.FEATURES)])
    return nearest_others(scored, "region", schemas.FEATURES, count).withColumnRenamed("other", "peer")


def peer_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten regions most like each region in all ten indicators."""
    return peer_rows(reconciled_gold(spark, folder))
