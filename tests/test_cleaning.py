"""Cleaning and integration edge cases on small made-up rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics import schemas
from equimetrics.operators.cleaning import (
    deduplicate_rows,
    drop_subtotals,
    keep_period,
    latest_per_key,
    map_aliases,
    name_columns,
    rename_columns,
)
from equimetrics.operators.integration import canonical_rollup, join_on_key
from equimetrics.operators.quality import schema_problems
from equimetrics.plans.education import JOIN_KEYS, REQUIRED, WIDTHS
from equimetrics.sources.files import read_csv, read_headerless, write_csv
from equimetrics.sources.tables import DECLARED


def test_alias_lookup_is_applied_once(spark):
    aliases = spark.createDataFrame([("A", "B"), ("B", "C")], "alias string, canonical string")
    rows = spark.createDataFrame([("A",), ("B",), ("Z",), (None,)], "region string")
    got = [r.region for r in map_aliases(rows, "region", aliases).collect()]
    assert sorted(got, key=str) == sorted(["B", "C", "Z", None], key=str)


def test_two_spellings_add_into_one_region(spark):
    aliases = spark.createDataFrame([("PROV. X", "X"), ("PROV.  X", "X")], "alias string, canonical string")
    rows = spark.createDataFrame(
        [("PROV. X", 2), ("PROV.  X", 3), ("PROV. Y", None), ("PROV. Y", None)], "region string, total int"
    )
    got = {r.region: r.s for r in canonical_rollup(rows, "region", aliases, {"s": F.sum("total")}).collect()}
    assert got == {"X": 5, "PROV. Y": None}


def test_repeated_keys_multiply_and_null_keys_vanish(spark):
    a = spark.createDataFrame([("K", 1), ("K", 2), (None, 3)], "region string, a int")
    b = spark.createDataFrame([("K", 10), ("K", 20), (None, 30)], "region string, b int")
    assert join_on_key([a, b], "region").count() == 4


def test_subtotals_and_missing_status_are_dropped_exactly(spark):
    rows = spark.createDataFrame(
        [("Negeri",), ("Negeri dan Swasta",), ("negeri dan swasta",), (None,), ("Swasta ",)], "s string"
    )
    kept = [r.s for r in drop_subtotals(rows, "s", [schemas.SUBTOTAL_STATUS]).collect()]
    assert sorted(kept) == ["Negeri", "Swasta ", "negeri dan swasta"]


def test_period_filter_drops_labels_and_other_years(spark):
    rows = spark.createDataFrame([("2024",), (" 2024",), ("2024.0",), ("2023",), ("Periode",), (None,)], "p string")
    assert keep_period(rows, "p", 2024).count() == 3


def test_positional_names_need_the_exact_width(spark):
    df = spark.createDataFrame([tuple(str(i) for i in range(12))], schemas.JUNIOR_LABS)
    assert name_columns(df, schemas.JUNIOR_LAB_NAMES).columns == schemas.JUNIOR_LAB_NAMES
    with pytest.raises(ValueError):
        name_columns(df.drop("_c11"), schemas.JUNIOR_LAB_NAMES)


def test_renaming_an_absent_column_is_not_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert rename_columns(df, {"status_sekolah": "school_status"}).columns == ["a"]


def test_latest_version_wins_and_equal_versions_collapse(spark):
    rows = spark.createDataFrame(
        [(1, "x", 1), (1, "y", 3), (1, "y", 3), (2, "z", 1)], "id long, v string, at int"
    )
    got = sorted(map(tuple, latest_per_key(rows, ["id"], "at").collect()))
    assert got == [(1, "y", 3), (2, "z", 1)]


def test_duplicate_and_missing_columns_are_reported_before_any_job():
    tables = dict(DECLARED)
    tables["net_enrolment"] = T.StructType(schemas.NET_ENROLMENT.fields + [T.StructField("apk_sd", T.DoubleType())])
    tables["primary_schools"] = T.StructType([f for f in schemas.PRIMARY_SCHOOLS.fields if f.name != "pupils_sd"])
    tables["junior_labs"] = T.StructType(schemas.JUNIOR_LABS.fields[:11])
    tables["gross_enrolment"] = T.StructType(
        [schemas.GROSS_ENROLMENT.fields[0], T.StructField("apk_sd", T.StringType()), schemas.GROSS_ENROLMENT.fields[2]]
    )
    problems = set(schema_problems(tables, REQUIRED, WIDTHS, JOIN_KEYS))
    assert ("primary_schools", "pupils_sd", "missing") in problems
    assert ("junior_labs", None, "wrong_width") in problems
    assert ("gross_enrolment", "apk_sd", "wrong_type") in problems
    assert ("net_enrolment", "apk_sd", "duplicate_name") in problems
    assert ("gross_enrolment", "apk_sd", "duplicate_name") in problems
    assert not set(schema_problems(DECLARED, REQUIRED, WIDTHS, JOIN_KEYS))


def test_csv_round_trip_keeps_padding_and_nulls(spark, tmp_path):
    rows = [("  padded ", 1.5, None), ("tab\t", None, 2.0), (None, 0.1, 0.2), ("a,comma", 1e-7, 3.0)]
    df = spark.createDataFrame(rows, schemas.GROSS_ENROLMENT)
    write_csv(df, str(tmp_path / "x"))
    back = read_csv(spark, str(tmp_path / "x"), schemas.GROSS_ENROLMENT)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_headerless_lines_of_another_width_fail(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "part.csv").write_text(",".join(["x"] * 12) + "\n" + ",".join(["x"] * 11) + "\n")
    with pytest.raises(Exception):
        read_headerless(spark, str(folder), 12).collect()
    (folder / "part.csv").write_text(",".join(["x"] * 12) + "\n")
    assert read_headerless(spark, str(folder), 12).count() == 1


def test_rows_are_dealt_out_evenly_before_copies_are_dropped(spark, capsys):
    rows = deduplicate_rows(spark.range(50).selectExpr("id % 7 AS a", "IF(id % 2 = 0, NULL, 'x') AS b"))
    assert rows.count() == 14
    rows.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan.split("REBALANCE_PARTITIONS_BY_NONE")[0] and "HashAggregate" not in plan.split("REBALANCE_PARTITIONS_BY_NONE")[1]
