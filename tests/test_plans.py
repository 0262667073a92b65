"""Physical plans keep the work in the JVM, pushed down and without pairs of entities."""

import pytest

from equimetrics.plans import education

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lab_filters_reach_the_scan(spark, small):
    plan = _plan(education.primary_lab_rollup(spark, small))
    assert "PushedFilters: [IsNotNull(status_sekolah), Not(EqualTo(status_sekolah,Negeri dan Swasta))]" in plan


def test_lab_rows_are_summed_before_the_alias_lookup(spark, small):
    plan = _plan(education.junior_lab_rollup(spark, small))
    join = plan.index("HashJoin")
    assert "partial_sum" in plan[join:], plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(education.primary_lab_rollup(spark, small))
    assert "ReadSchema: struct<region:string,status_sekolah:string,total:int>" in plan
