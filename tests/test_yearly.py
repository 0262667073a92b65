"""Indicators per year, their trends, and moves between segments."""

import pytest

from equimetrics.plans import reference_sql, yearly
from tests.conftest import sf_dir
from tests.oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = sf_dir(scale)
    rows = yearly.yearly_gold(spark, folder)
    assert_matches(rows, reference_sql.load("region_indicators_by_year"), folder)
    assert_matches(yearly.trend_rows(rows), reference_sql.load("yearly_spread_and_catch_up"), folder)


def test_trend_counts_only_regions_with_both_years(spark):
    values = {("A", 1): 10.0, ("A", 3): 12.0, ("B", 1): 20.0, ("B", 3): 20.0, ("C", 1): 5.0, ("C", 3): None, ("D", 1): float("inf"), ("D", 3): 1.0}
    rows = [(region, year, *[value] * 10) for (region, year), value in values.items()]
    schema = "region string, year int, " + ", ".join(f"{f} double" for f in yearly.schemas.FEATURES)
    found = yearly.trend_rows(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 10 and {(r.year, r.from_year, r.regions, round(r.catch_up, 9)) for r in found} == {(3, 1, 2, -0.2)}


def test_moves_follow_levels_of_one_shared_segmentation(spark, small):
    rows = yearly.segment_moves(spark, small).collect()
    by_region = {}
    for r in sorted(rows, key=lambda r: (r.region, r.year)):
        before = by_region.get(r.region)
        assert (r.previous_year, r.move) == ((before.year, r.level - before.level) if before else (None, None))
        by_region[r.region] = r
    assert len({(r.cluster, r.level) for r in rows}) == len({r.level for r in rows}) == 3
