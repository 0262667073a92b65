"""A refreshed layer equals a full run, and only regions with changed rows are computed again."""

from dataclasses import replace

from pyspark.sql import functions as F

from equimetrics.plans import refresh
from equimetrics.plans.reconciliation import reconciled_rows
from equimetrics.sources.tables import load_region_sources
from tests.oracle import as_bag


def bag(rows):
    return as_bag(map(tuple, rows.collect()))


def test_refreshes_give_what_a_full_run_gives(spark, small, tmp_path, caplog):
    full = load_region_sources(spark, small)
    names = sorted(r.canonical for r in full.region_aliases.select("canonical").distinct().collect())
    gone, moved = names[3], names[5]
    # Earlier states of the tables: fewer reports; a region with another name, other rates and one that is no longer there.
    early = replace(full, primary_labs=full.primary_labs.where("reported_at < timestamp_ntz'2025-01-01'"))
    other = replace(
        full,
        region_aliases=full.region_aliases.where(F.col("canonical") != gone).withColumn("alias", F.when(F.col("canonical") == moved, "elsewhere").otherwise(F.col("alias"))).dropDuplicates(["alias"]),
        gross_enrolment=full.gross_enrolment.withColumn("apk_sd", F.when(F.col("region") == names[7], 1.5).otherwise(F.col("apk_sd"))),
    )
    root, before = str(tmp_path / "layers"), {}
    caplog.set_level("INFO", "equimetrics.plans.refresh")
    for sources in (early, full, full, other, full):
        rows = refresh.refresh(spark, sources, root)
        assert bag(rows.drop("changed")) == bag(reconciled_rows(sources))
        now = {r.region: tuple(r)[:-1] for r in rows.collect()}
        assert {r.region for r in rows.where("changed").collect()} == {region for region, row in now.items() if before.get(region) != row}
        before = now
    recomputed = [int(record.args[0]) for record in caplog.records if record.msg.startswith("regions recomputed")]
    assert recomputed[0] == len(names) and recomputed[2] == 0 and 0 < recomputed[3] < len(names) / 2
