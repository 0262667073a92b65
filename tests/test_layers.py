"""Atomic layer publication and the maintained, latest-wins table."""

import pytest
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.operators.cleaning import latest_per_key
from equimetrics.sources.layers import LayerStore
from equimetrics.sources.maintained import MaintainedTable


def test_a_stopped_run_publishes_nothing_and_is_detected(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    first = store.begin()
    store.write(first, "silver", spark.range(3).toDF("x"))
    store.write(first, "gold", spark.range(3).toDF("x"))
    store.commit(first)
    stopped = store.begin()
    store.write(stopped, "silver", spark.range(10).toDF("x"))
    assert store.read("silver").count() == 3
    assert store.unfinished_runs() == [stopped.run_id]
    again = store.begin()
    assert again.unfinished_before == [stopped.run_id]
    store.write(again, "silver", spark.range(5).toDF("x"))
    store.write(again, "gold", spark.range(5).toDF("x"))
    store.commit(again)
    assert store.read("silver").count() == 5 and store.read("gold").count() == 5
    assert store.current_run("silver", "gold") == again.run_id


def test_reading_an_unpublished_layer_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LayerStore(spark, str(tmp_path)).read("gold")


def _reports(spark):
    # made-up report rows: a resubmission (id 1), an exact repeat (id 2), a late old version (id 3)
    rows = [
        (1, "PROV. A", "KAB. X", "Negeri", 5, 2024, "2025-01-01 10:00:00"),
        (1, "PROV. A", "KAB. X", "Negeri", 7, 2024, "2025-03-01 10:00:00"),
        (2, "PROV. B", None, "Swasta", None, 2023, "2024-02-02 00:00:00"),
        (2, "PROV. B", None, "Swasta", None, 2023, "2024-02-02 00:00:00"),
        (3, "PROV. C", "KOTA Y", "Negeri dan Swasta", 9, 2022, "2024-06-01 00:00:00"),
        (3, "PROV. C", "KOTA Y", "Negeri dan Swasta", 4, 2022, "2023-06-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "report_id long, region string, regency string, status_sekolah string, total int, year int, reported_at string")
    return df.withColumn("reported_at", F.col("reported_at").cast("timestamp_ntz"))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0, 2)])
def test_upsert_is_independent_of_batch_order_and_repeats(spark, tmp_path, order):
    rows = _reports(spark)
    batches = [rows.where(F.col("report_id") == i + 1) for i in range(3)]
    table = MaintainedTable(spark, str(tmp_path), ["report_id"], "reported_at", schemas.PRIMARY_LABS)
    applied = [table.merge_latest(batches[i], f"batch-{i}") for i in order]
    assert applied[: len(set(order))] == [True] * len(set(order))
    got = sorted(map(tuple, table.current().collect()))
    want = sorted(map(tuple, latest_per_key(rows, ["report_id"], "reported_at").collect()))
    assert got == want
    assert {r.report_id: r.total for r in table.current().collect()} == {1: 7, 2: None, 3: 9}


def test_compaction_keeps_the_latest_versions(spark, tmp_path):
    rows = _reports(spark)
    table = MaintainedTable(spark, str(tmp_path), ["report_id"], "reported_at", schemas.PRIMARY_LABS, compact_every=2)
    pieces = rows.randomSplit([1.0] * 5, seed=1)
    for i, piece in enumerate(pieces):
        table.merge_latest(piece, f"batch-{i}")
    base, batches = table._layout()
    assert base is not None and len(batches) < 2
    got = sorted(map(tuple, table.current().collect()))
    assert got == sorted(map(tuple, latest_per_key(rows, ["report_id"], "reported_at").collect()))
