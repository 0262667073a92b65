"""Run one job from the command line.

    python -m equimetrics <job> <folder> [--output PATH] [--show N]
    spark-submit equimetrics/__main__.py <job> <folder> --output PATH

``folder`` holds the raw tables as ``<name>.parquet``.  With ``--output`` the
job's result is written there as Parquet (replacing it); otherwise its first
rows are printed.  ``--list`` names the available jobs.

    python -m equimetrics study <folder with CSV extracts> --output PATH

runs the whole study and publishes its layers, exports and evaluation under PATH.

    python -m equimetrics save-silver <folder with the raw tables> --output PATH
    python -m equimetrics save-gold PATH
    python -m equimetrics save-segments PATH
    python -m equimetrics save-evaluation PATH

are the study's stages one by one.  Each replaces its own outputs in PATH and reads what the one before saved there.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from equimetrics.plans import education, lab_reporting, name_suggestions, nations, reconciliation, region_checks, segments, stability, study, yearly


def jobs() -> dict:
    """Every function of the plan modules that takes ``(spark, folder)`` and returns a DataFrame."""
    found = {}
    for module in (education, lab_reporting, name_suggestions, reconciliation, region_checks, segments, stability, study, nations, yearly):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


STAGES = {"save-gold": education.derive_gold, "save-segments": study.cluster_saved_gold, "save-evaluation": study.evaluate_saved_segments}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="equimetrics", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job in ("study", "save-silver") and not args.output:
        parser.error(f"{args.job} needs --output")
    if args.job not in [*available, *STAGES, "study", "save-silver"] or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"equimetrics {args.job}").getOrCreate()
    if args.job == "study":
        study.run_study(spark, args.folder, args.output).show(args.show, truncate=False)
        return 0
    if args.job == "save-silver" or args.job in STAGES:
        stage = STAGES.get(args.job)
        saved = stage(spark, args.folder) if stage else education.bronze_to_silver(spark, args.folder, args.output)
        saved.show(args.show, truncate=False)
        return 0
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
