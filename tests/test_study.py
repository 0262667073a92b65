"""The whole study from CSV extracts, and the ranking of segments by service."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from equimetrics import schemas
from equimetrics.plans import education, segments, study
from equimetrics.plans.education import gold_rows
from equimetrics.plans.study import run_study
from equimetrics.sources.files import write_csv
from equimetrics.sources.layers import LayerStore
from equimetrics.sources.tables import HEADERLESS, load_region_sources


def save_extracts(spark, small, folder, leave_out=()):
    for name, table in load_region_sources(spark, small).items():
        if name in HEADERLESS:
            write_csv(table, f"{folder}/{name}", header=False)
        else:
            write_csv(table.select(*[c for c in reversed(table.columns) if c not in leave_out]), f"{folder}/{name}")


def test_study_publishes_everything_and_a_second_run_replaces_it(spark, small, tmp_path):
    save_extracts(spark, small, tmp_path / "in")
    gold = sorted(map(str, gold_rows(load_region_sources(spark, small)).collect()))
    for runs in (1, 2):
        rows = run_study(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert sorted(map(str, rows.drop("cluster").collect())) == gold
        missing = F.expr(" OR ".join(f"{f} IS NULL OR isnan({f})" for f in schemas.FEATURES))
        assert rows.where(F.col("cluster").isNull() != missing).isEmpty()
        store = LayerStore(spark, str(tmp_path / "out"))
        assert len(store.committed()) == runs
        assert store.read("gold").count() == len(gold)
        labelled = rows.where("cluster IS NOT NULL")
        sizes = {r["cluster"]: r["count"] for r in labelled.groupBy("cluster").count().collect()}
        assert {r.cluster: r.members for r in store.read("evaluation").collect()} == sizes
        assert store.read("labels").count() == store.read("coordinates").count() == sum(sizes.values())


def test_study_stops_before_any_output_without_a_needed_column(spark, small, tmp_path):
    save_extracts(spark, small, tmp_path / "in", leave_out=["apk_smp"])
    with pytest.raises(ValueError, match="apk_smp"):
        run_study(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_service_ranks_count_the_rows_below_and_levels_follow_the_means(spark):
    # made-up services with ties; cluster 2 is served worst
    rows = [("A", 0, 0.5), ("B", 0, 0.5), ("C", 1, 2.0), ("D", 2, -1.0), ("E", 2, -1.0), ("E", 2, 0.5), ("F", 1, -3.0), ("G", 1, 9.0)]
    got = segments.service_rows(spark.createDataFrame(rows, "region string, cluster int, service double")).collect()
    assert sorted((r.region, r.cluster, r.service) for r in got) == sorted(rows)
    assert all(r.service_rank == 1 + sum(s < r.service for _, _, s in rows) for r in got)
    assert {r.cluster: r.level for r in got} == {2: 1, 0: 2, 1: 3}


def test_members_come_in_order_up_to_the_limit(spark):
    rows = [("B", 1), ("C", 0), ("A", 1), ("A", 0)]
    got = segments.members_rows(spark.createDataFrame(rows, "region string, cluster int"), 3).collect()
    assert [(r.cluster, r.region) for r in got] == [(0, "A"), (0, "C"), (1, "A")]


def test_each_stage_replaces_its_own_outputs_and_needs_the_one_before(spark, small, tmp_path):
    output = str(tmp_path / "study")
    for stage in (education.derive_gold, study.cluster_saved_gold, study.evaluate_saved_segments):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            stage(spark, output)
    assert not (tmp_path / "study").exists()
    rows = {r.output: r for r in study.staged_study(spark, small, output).collect()}
    assert [rows[name].stage for names in study.OUTPUTS.values() for name in names] == [1, 1, 2, 2, 3, 3, 3, 4]
    gold = gold_rows(load_region_sources(spark, small))
    assert rows["silver"].rows == rows["silver_csv"].rows == rows["gold"].rows == rows["gold_csv"].rows == gold.count()
    assert rows["gold_csv"].fields == gold.columns and rows["labels"].fields == ["region", "cluster"]
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "study").rglob("*.parquet") if "evaluation" not in p.parts}
    scored = study.evaluate_saved_segments(spark, output)
    assert {p: p.stat().st_mtime_ns for p in before} == before
    # The saved clustering gives the scores of its own labels.
    sizes = {r["cluster"]: r["count"] for r in spark.read.csv(f"{output}/labels", header=True).groupBy("cluster").count().collect()}
    assert {str(r.cluster): r.members for r in scored.collect()} == sizes
    assert scored.columns == segments.evaluation_rows(segments.region_segmentation(spark, small).labelled).columns
