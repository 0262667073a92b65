"""Segments refitted on one year's laboratories, compared with those of all years."""

from equimetrics.plans import education, segments, stability
from equimetrics.sources.tables import load_region_sources


def test_new_ids_are_renamed_to_keep_as_many_as_possible():
    assert stability.kept_per_cluster({(0, 2): 5, (0, 1): 1, (1, 0): 4, (2, 1): 3}) == {0: (6, 5), 1: (4, 4), 2: (3, 3)}
    # Every renaming of 1 and 2 is equally good; the first leaves them as they are.
    assert stability.kept_per_cluster({(0, 0): 2, (1, 1): 1, (1, 2): 1, (2, 1): 1, (2, 2): 1}) == {0: (2, 2), 1: (2, 1), 2: (2, 1)}


def test_yearly_totals_equal_the_rollups_of_one_period(spark, small):
    src = load_region_sources(spark, small)
    totals = {r.region: r.lab_smp for r in stability.yearly_lab_totals(src).where("year = 2024").collect()}
    whole = {r.region: r.lab_smp for r in education.junior_lab_rollup_rows(src.junior_labs, src.region_aliases).collect()}
    assert totals and all(whole[region] == total for region, total in totals.items())


def test_every_year_counts_clustered_regions_only(spark, small):
    rows = stability.cluster_stability(spark, small).collect()
    sizes = {r.cluster: r["count"] for r in segments.reproducible_segments(spark, small).groupBy("cluster").count().collect()}
    assert {r.year for r in rows} == {2022, 2023, 2024}
    assert all(0 <= r.kept <= r.regions <= sizes[r.cluster] and r.share == r.kept / r.regions for r in rows)
