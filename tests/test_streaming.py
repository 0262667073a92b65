"""Streaming jobs over small made-up report files, stopped and resumed."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.operators.cleaning import latest_per_key
from equimetrics.plans.education import junior_lab_rollup_rows, primary_lab_rollup_rows
from equimetrics.sources.maintained import MaintainedTable
from equimetrics.streaming import labs
from tests.test_layers import _reports


def _junior(spark):
    # made-up junior lab export lines, with a title line, a label line and a withheld count
    title = ["Laboratory report"] + [None] * 11
    labels = ["Periode", "Wilayah", "Kode", "Kab", "KodeKab", "Status", "Baik", "R1", "R2", "R3", "Rusak", "Jumlah"]
    data = [
        ["2024", "PROV. A", "01", "K", "0101", "Negeri", "3", "0", "0", "0", "0", "3"],
        [" 2024", "PROV. A", "01", "K", "0101", "Swasta", "1", "0", "0", "0", "0", "1.0"],
        ["2024", "PROV. D", "04", "K", "0401", "Negeri", "-", "-", "-", "-", "-", "-"],
        ["2023", "PROV. A", "01", "K", "0101", "Negeri", "8", "0", "0", "0", "0", "8"],
    ]
    return spark.createDataFrame([tuple(r) for r in [title, labels] + data], schemas.JUNIOR_LABS)


@pytest.fixture
def aliases(spark):
    return spark.createDataFrame([("PROV. A", "A"), ("PROV. B", "B")], schemas.REGION_ALIASES)


def _in_two_parts(df, folder, parquet):
    first, second = df.randomSplit([1.0, 1.0], seed=3)
    for part in (first, second):
        if parquet:
            part.write.mode("append").parquet(folder)
        else:
            part.write.mode("append").options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(folder)
        yield


def test_latest_reports_stream_equals_batch_latest(spark, tmp_path):
    rows = _reports(spark)
    table = MaintainedTable(spark, str(tmp_path / "t"), ["report_id"], "reported_at", schemas.PRIMARY_LABS)
    for _ in _in_two_parts(rows, str(tmp_path / "in"), True):
        labs.start_latest_reports(spark, str(tmp_path / "in"), table, str(tmp_path / "cp"), 1).awaitTermination()
    assert sorted(map(tuple, table.current().collect())) == sorted(
        map(tuple, latest_per_key(rows, ["report_id"], "reported_at").collect())
    )


def test_monthly_stream_counts_every_row(spark, tmp_path):
    rows = _reports(spark)
    table = MaintainedTable(spark, str(tmp_path / "t"), ["month"], "month", labs.MONTHLY)
    for _ in _in_two_parts(rows, str(tmp_path / "in"), True):
        labs.start_monthly_counts(spark, str(tmp_path / "in"), table, str(tmp_path / "cp"), 1).awaitTermination()
    got = {str(r.month)[:7]: (r.report_rows, r.labs) for r in table.current().collect()}
    assert got == {"2025-01": (1, 5), "2025-03": (1, 7), "2024-02": (2, None), "2024-06": (1, 9), "2023-06": (1, 4)}


def test_lab_rollup_stream_equals_batch_rollups(spark, tmp_path, aliases):
    primary, junior = _reports(spark), _junior(spark)
    table = MaintainedTable(spark, str(tmp_path / "t"), ["region"], "region", labs.LAB_TOTALS)
    parts = zip(_in_two_parts(primary, str(tmp_path / "p"), True), _in_two_parts(junior, str(tmp_path / "j"), False))
    for _ in parts:
        labs.start_lab_rollup(
            spark, str(tmp_path / "p"), str(tmp_path / "j"), aliases, table, str(tmp_path / "cp"), 1
        ).awaitTermination()
    sd = {r.region: r.lab_sd for r in primary_lab_rollup_rows(primary, aliases).collect()}
    smp = {r.region: r.lab_smp for r in junior_lab_rollup_rows(junior, aliases).collect()}
    got = {r.region: (r.lab_sd, r.lab_smp) for r in table.current().collect()}
    assert got == {k: (sd.get(k), smp.get(k)) for k in set(sd) | set(smp)}
    assert got["A"] == (12, 4.0)  # both versions of report 1 count, as the source holds them


def _start(name, spark, tmp_path, aliases, checkpoint):
    """Start one of the streams over the reports in ``in`` and return its table."""
    reports, store, checkpoint = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / checkpoint)
    if name == "latest":
        table = MaintainedTable(spark, store, ["report_id"], "reported_at", schemas.PRIMARY_LABS)
        labs.start_latest_reports(spark, reports, table, checkpoint).awaitTermination()
    elif name == "monthly":
        table = MaintainedTable(spark, store, ["month"], "month", labs.MONTHLY)
        labs.start_monthly_counts(spark, reports, table, checkpoint).awaitTermination()
    else:
        table = MaintainedTable(spark, store, ["region"], "region", labs.LAB_TOTALS)
        junior = str(tmp_path / "junior")
        labs.start_lab_rollup(spark, reports, junior, aliases, table, checkpoint).awaitTermination()
    return sorted(map(str, table.current().collect()))


@pytest.mark.parametrize("restart", ["before the stream's commit", "with a new checkpoint"])
@pytest.mark.parametrize("name", ["latest", "monthly", "rollup"])
def test_a_restarted_stream_neither_loses_nor_repeats_rows(spark, tmp_path, aliases, name, restart):
    _junior(spark).write.csv(str(tmp_path / "junior"))
    parts = _in_two_parts(_reports(spark), str(tmp_path / "in"), True)
    next(parts)
    _start(name, spark, tmp_path, aliases, "first")
    checkpoint = "first"
    if restart == "with a new checkpoint":
        checkpoint = "second"
    else:
        for commit in (tmp_path / "first" / "commits").iterdir():
            commit.unlink()
    next(parts)
    got = _start(name, spark, tmp_path, aliases, checkpoint)
    (tmp_path / "fresh").mkdir()
    for folder in ("in", "junior"):
        (tmp_path / "fresh" / folder).symlink_to(tmp_path / folder)
    assert got == _start(name, spark, tmp_path / "fresh", aliases, "only")


def test_corrections_take_back_what_they_replace_in_any_order(spark, aliases, tmp_path):
    # made-up reports: a correction that moves to another region and year, one that becomes a subtotal, late old versions
    day = "2024-05-{:02} 10:00:00".format
    versions = [
        (1, "PROV. A", "Negeri", 5, 2023, day(1)),
        (1, "PROV. B", "Negeri", 7, 2024, day(3)),
        (2, "PROV. A", "Negeri", 4, 2023, day(2)),
        (2, "PROV. A", "Negeri dan Swasta", 4, 2023, day(4)),
        (3, "A", "Swasta", None, 2022, day(2)),
        (4, "PROV. B", None, 9, 2024, day(1)),
        (4, "PROV. B", "Negeri", 1, 2024, day(2) + ".5"),
        (4, "PROV. B", "Negeri", 1, 2024, day(2) + ".5"),
    ]
    orders = [[[0, 2, 4, 5], [1, 3], [6, 7]], [[7, 3, 1], [5, 0, 2, 6, 4]], [[3], [1], [0, 1, 2], [6], [4, 5, 7]]]
    for n, batches in enumerate(orders):
        root = tmp_path / str(n)
        table = MaintainedTable(spark, str(root / "totals"), ["region", "year"], "region", labs.CORRECTED_TOTALS)
        for batch in batches:
            rows = spark.createDataFrame([versions[i] for i in batch], "report_id long, region string, status_sekolah string, total int, year int, at string")
            rows = rows.withColumn("regency", F.lit("K")).withColumn("reported_at", F.col("at").cast("timestamp_ntz"))
            rows.select(*schemas.PRIMARY_LABS.names).write.mode("append").parquet(str(root / "in"))
            labs.start_corrected_totals(spark, str(root / "in"), aliases, table, str(root / "checkpoint"), files_per_batch=1).awaitTermination()
        assert sorted(map(tuple, labs.corrected_totals(table).collect())) == [("A", 2022, 1, None), ("B", 2024, 2, 8)]


@pytest.mark.parametrize("stopped", ["before the stream's commit", "before the versions are saved", "with a new checkpoint"])
def test_corrected_totals_count_a_repeated_batch_once(spark, aliases, tmp_path, monkeypatch, stopped):
    def run(checkpoint):
        table = MaintainedTable(spark, str(tmp_path / "totals"), ["region", "year"], "region", labs.CORRECTED_TOTALS)
        labs.start_corrected_totals(spark, str(tmp_path / "in"), aliases, table, str(tmp_path / checkpoint)).awaitTermination()
        return sorted(map(str, labs.corrected_totals(table).collect()))

    _reports(spark).write.parquet(str(tmp_path / "in"))
    if stopped == "before the versions are saved":
        with monkeypatch.context() as m:
            m.setattr(MaintainedTable, "merge_latest", lambda *_: 1 / 0)
            with pytest.raises(StreamingQueryException):
                run("first")
    first = run("first")
    if stopped == "before the stream's commit":
        for commit in (tmp_path / "first" / "commits").iterdir():
            commit.unlink()
    assert first and run("second" if stopped == "with a new checkpoint" else "first") == first
    latest = latest_per_key(_reports(spark), ["report_id"], "reported_at").where(F.col("status_sekolah") != schemas.SUBTOTAL_STATUS)
    table = MaintainedTable(spark, str(tmp_path / "totals"), ["region", "year"], "region", labs.CORRECTED_TOTALS)
    assert labs.corrected_totals(table).agg(F.sum("reports")).first()[0] == latest.count()
