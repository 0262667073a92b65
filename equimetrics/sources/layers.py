"""Layers that are replaced whole and published atomically.

Every run writes each layer to a new folder ``<root>/<layer>/<run id>`` and,
only after all its layers are written, appends a commit record to
``<root>/_log``.  Readers resolve a layer through the newest commit record, so

* a stopped run leaves folders that no commit points to: readers keep seeing
  the previous complete layers, never a half-written one;
* a layer never mixes rows of two runs, because runs never share a folder;
* layers committed together (silver and gold) are always read together.

A run also records that it started; a start without a commit is how the next
run detects an unfinished predecessor.  Records are tiny JSON files written by
Spark itself, so the store works on any file system Spark can write to.
Folders of unfinished runs are left in place for an operator to inspect.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from equimetrics.session import new_run_id
from equimetrics.sources.files import write_csv

log = logging.getLogger(__name__)

_RECORD = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("layers", T.ArrayType(T.StringType())),
    ]
)


@dataclass
class Run:
    run_id: str
    tag: str | None = None
    unfinished_before: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)


class LayerStore:
    """Versioned, atomically published layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list[dict] | None = None

    # -- the log -----------------------------------------------------------------
    def _records(self) -> list[dict]:
        """All log records; read from storage once per store, then kept current by this store's own writes.

        A store instance is meant for one writer; a new instance sees what
        other writers have committed since.
        """
        if self._known is None:
            try:
                rows = (
                    self.spark.read.schema(_RECORD)
                    .option("recursiveFileLookup", "true")
                    .json(f"{self.root}/_log")
                    .collect()
                )
                self._known = [r.asDict() for r in rows]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._known = []
        return list(self._known)

    def _append(self, run_id: str, event: str, tag: str | None, layers: list[str]) -> None:
        record = self.spark.createDataFrame([(run_id, event, tag, layers)], _RECORD)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_log/{run_id}-{event}")
        self._records()
        self._known.append({"run_id": run_id, "event": event, "tag": tag, "layers": list(layers)})

    def committed(self) -> list[dict]:
        """Commit records, oldest first."""
        return sorted(
            (r for r in self._records() if r["event"] == "committed"), key=lambda r: r["run_id"]
        )

    def unfinished_runs(self) -> list[str]:
        """Runs that started but never committed: stopped or still running."""
        records = self._records()
        done = {r["run_id"] for r in records if r["event"] == "committed"}
        return sorted(r["run_id"] for r in records if r["event"] == "started" and r["run_id"] not in done)

    def committed_tags(self) -> set[str]:
        return {r["tag"] for r in self.committed() if r["tag"] is not None}

    # -- writing -------------------------------------------------------------------
    def begin(self, tag: str | None = None) -> Run:
        """Start a run; report earlier runs that never finished."""
        unfinished = self.unfinished_runs()
        if unfinished:
            log.warning("unfinished earlier runs found under %s: %s", self.root, unfinished)
        run = Run(new_run_id(), tag, unfinished)
        self._append(run.run_id, "started", tag, [])
        return run

    def path(self, layer: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{run_id}"

    def write(self, run: Run, layer: str, df: DataFrame, csv_copy: bool = False) -> str:
        """Write one layer of ``run`` as Parquet (and a headed CSV copy when asked)."""
        target = self.path(layer, run.run_id)
        df.write.mode("errorifexists").parquet(target)
        run.written.append(layer)
        if csv_copy:
            write_csv(self.spark.read.parquet(target), self.path(f"{layer}_csv", run.run_id))
            run.written.append(f"{layer}_csv")
        return target

    def read_own(self, run: Run, layer: str) -> DataFrame:
        """Read a layer this run has written, before it is published."""
        return self.spark.read.parquet(self.path(layer, run.run_id))

    def commit(self, run: Run) -> None:
        """Publish every layer the run wrote, all at once."""
        self._append(run.run_id, "committed", run.tag, list(run.written))

    # -- reading -------------------------------------------------------------------
    def current_run(self, *layers: str) -> str | None:
        """Newest committed run that published all of ``layers``."""
        for record in reversed(self.committed()):
            if all(layer in (record["layers"] or []) for layer in layers):
                return record["run_id"]
        return None

    def read(self, layer: str) -> DataFrame:
        run_id = self.current_run(layer)
        if run_id is None:
            raise FileNotFoundError(f"no committed {layer!r} layer under {self.root}")
        return self.spark.read.parquet(self.path(layer, run_id))
