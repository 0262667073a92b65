"""Regions stay single rows whatever their sources repeat, correct or contradict."""

import pytest

from equimetrics.plans import reconciliation, reference_sql
from equimetrics.sources.layers import LayerStore
from equimetrics.sources.tables import RegionSources, load_region_sources
from tests.conftest import sf_dir
from tests.oracle import as_bag, assert_matches


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = sf_dir(scale)
    regions = reconciliation.reconciled_gold(spark, folder)
    assert_matches(regions, reference_sql.load("reconciled_regions"), folder)
    assert_matches(reconciliation.shortfall_rows(regions), reference_sql.load("regional_resource_gaps"), folder)


def test_repeated_source_rows_change_nothing(spark, small):
    src = load_region_sources(spark, small)
    doubled = RegionSources(**{name: rows.unionAll(rows) for name, rows in src.items()})
    once, twice = (as_bag(map(tuple, reconciliation.reconciled_rows(s).collect())) for s in (src, doubled))
    assert once == twice


def made_up_sources(spark):
    lab = "report_id long, region string, regency string, status_sekolah string, total int, year int, reported_at timestamp_ntz"
    junior = [("2024", "p. b", *["1"] * 3, "Negeri", *["0"] * 5, "4"), ("2024", "P.  B", *["1"] * 3, "Negeri", *["0"] * 5, "4"), ("Periode", *[None] * 11)]
    tables = {
        "gross_enrolment": ([("a", 1.0, 2.0), ("A\t", 3.0, 2.0), ("X", 1.0, 1.0)], "region string, apk_sd double, apk_smp double"),
        "net_enrolment": ([(None, 1.0, 2.0)], "region string, apm_sd double, apm_smp double"),
        "primary_schools": ([("A", 2, 10, 100), ("B", 2, 30, 100)], "region string, schools_sd int, teachers_sd int, pupils_sd int"),
        "junior_schools": ([], "region string, schools_smp int, teachers_smp int, pupils_smp int"),
        "primary_labs": ([(1, "P. A", None, "Negeri", 5, 2024, None), (2, "both", None, "Negeri", 7, 2024, None)], lab),
        "junior_labs": (junior, ", ".join(f"_c{i} string" for i in range(12))),
        "region_aliases": ([("P. A", "A"), ("P. B", "B"), ("both", "A"), ("BOTH", "B")], "alias string, canonical string"),
    }
    return RegionSources(**{name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()})


def test_conflicts_and_strangers_are_set_aside(spark, tmp_path):
    root = str(tmp_path / "layers")
    rows = {r.region: r for r in reconciliation.reconcile(spark, made_up_sources(spark), root).collect()}
    assert set(rows) == {"A", "B"}
    assert (rows["A"].apk_sd, rows["A"].apk_smp, rows["A"].conflicts, rows["A"].lab_sd) == (None, 2.0, 1, 5)
    assert (rows["B"].lab_smp, rows["B"].lab_sd, rows["B"].conflicts) == (4.0, None, 0)
    store = LayerStore(spark, root)
    assert sorted(r.region for r in store.read("conflicting_rows").collect()) == ["A\t", "a"]
    strangers = {(r.source, r.region) for r in store.read("unplaced_rows").collect()}
    assert strangers == {("gross_enrolment", "X"), ("net_enrolment", None), ("primary_labs", "both")}


def test_shortfalls_follow_the_ratio_of_sums(spark):
    regions = reconciliation.reconciled_rows(made_up_sources(spark))
    rows = {(r.region, r.resource): r for r in reconciliation.shortfall_rows(regions).collect() if r.level == "SD"}
    assert (rows["A", "teachers"].needed, rows["A", "teachers"].shortfall, rows["A", "teachers"].share) == (20.0, 10.0, 1.0)
    assert rows["B", "teachers"].shortfall == 0.0
    assert rows["A", "labs"].share is None  # nobody lacks any
