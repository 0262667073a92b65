"""Damaged files and wrong sources stop a job instead of giving wrong figures."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from equimetrics import schemas
from equimetrics.plans.education import layer_csv_export
from equimetrics.plans.segments import segment_regions
from equimetrics.sources.files import read_csv, read_headerless, write_csv
from equimetrics.sources.tables import DECLARED


def test_a_line_of_another_width_fails_pruned_reads_and_counts(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a,b,c\nd,e\n")  # made up, the second line lacks a field
    rows = read_headerless(spark, str(tmp_path), 3)
    for action in (rows.count, rows.select("_c0").collect, rows.select("_c2").collect):
        with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_CSV|CSV header|FAILED_READ_FILE"):
            action()


@pytest.mark.parametrize("header", ["region,apk_smp,apk_sd", "region,apk_sd,apk_smp,more"])
def test_another_header_fails(spark, tmp_path, header):
    (tmp_path / "rates.csv").write_text(f"{header}\nA,1.0,2.0{',3' if 'more' in header else ''}\n")  # made up
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_CSV|CSV header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), schemas.GROSS_ENROLMENT).collect()


@pytest.mark.parametrize("job", [segment_regions, layer_csv_export])
def test_a_wrong_type_stops_every_job(spark, small, tmp_path, job):
    for name in DECLARED:
        table = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "primary_schools":
            table = table.withColumn("schools_sd", table["schools_sd"].cast("string"))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="schools_sd"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("text", ["two\nlines", "two\rlines"])
def test_a_text_with_a_line_break_is_refused(spark, tmp_path, text):
    with pytest.raises((PySparkException, Py4JJavaError), match="region holds a line break"):
        write_csv(spark.createDataFrame([("A", 1), (text, 2)], "region string, n int"), str(tmp_path / "out"))
