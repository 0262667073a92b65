"""Lenient parsing, key normalization and ratios, on small rows including odd ones."""

import pytest
from pyspark.sql import functions as F

from equimetrics.functions.ratios import ratio
from equimetrics.functions.text import lenient_int, lenient_number, normalized_key


def test_lenient_int_reads_padding_and_fractions(spark):
    rows = [("2024",), (" 2024",), ("2024.0",), ("2024. ",), ("+2024",), ("-7",), ("Periode",), ("",), (None,),
            ("20 24",), ("2024.5",), ("1,009",), ("2024e0",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(lenient_int("s")).collect()]
    assert got == [2024, 2024, 2024, 2024, 2024, -7, None, None, None, None, 2024, None, None]


def test_lenient_number_rejects_marks_and_words(spark):
    rows = [("7",), (" 7",), ("7.0",), ("-",), ("1,009",), ("NaN",), ("Infinity",), (None,), (".5",), ("1.234",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(lenient_number("s")).collect()]
    assert got == [7.0, 7.0, 7.0, None, None, None, None, None, 0.5, 1.234]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_never_raises_in_either_mode(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("Rekapitulasi, with text",), ("-",)], "s string")
        assert df.select(lenient_int("s"), lenient_number("s")).collect() == [(None, None), (None, None)]
        zero = spark.createDataFrame([(1, 0), (None, 2), (3, None), (1, 3)], "n int, d int")
        got = [r[0] for r in zero.select(ratio("n", "d", 100.0)).collect()]
        assert got[:3] == [None, None, None]
        assert got[3] == (1 / 3) * 100
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_normalized_key_trims_spaces_only(spark):
    rows = [(" aceh ",), ("Aceh\t",), (" aceh",), ("dki  jakarta",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(normalized_key("s")).collect()]
    assert got == ["ACEH", "ACEH\t", " ACEH", "DKI  JAKARTA", None]


def test_normalized_key_is_idempotent(spark):
    df = spark.createDataFrame([(" bali ",), ("Bali",), ("BALI  ",)], "s string")
    once = df.select(normalized_key("s").alias("s"))
    twice = once.select(normalized_key("s").alias("s"))
    assert once.collect() == twice.collect()
    assert {r[0] for r in once.collect()} == {"BALI"}


def test_ratio_divides_before_scaling(spark):
    got = spark.range(1).select(ratio(F.lit(1), F.lit(3), 100.0)).first()[0]
    assert got == (1 / 3) * 100
