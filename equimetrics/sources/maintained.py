"""A keyed table maintained by merging batches: the latest version of each key wins.

Each merged batch is written once, as its own immutable folder, and
published through a ``LayerStore`` tagged with the batch id.  A merge
therefore costs the size of the batch, not of the table.  A batch applied
again after a restart is recognised by its id and skipped.

Reading resolves the latest version per key over the last compacted base and
the batches published after it.  Every ``compact_every`` batches the current
state is written as a new base, so reads stay bounded.  The merge rule (latest
``order_col`` wins) is idempotent and commutative, so the result depends
neither on how the input is split into batches nor on their order.  The table
assumes one writer at a time, as a streaming query's ``foreachBatch`` is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from equimetrics.operators.cleaning import latest_per_key
from equimetrics.sources.layers import LayerStore

_BASE = "base"
_BATCH = "batch"


class MaintainedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: list[str],
        order_col: str,
        schema: T.StructType,
        compact_every: int = 8,
    ):
        self.spark = spark
        self.store = LayerStore(spark, root)
        self.key = list(key)
        self.order_col = order_col
        self.schema = schema
        self.compact_every = compact_every

    def _layout(self) -> tuple[str | None, list[str]]:
        """The newest base run and the batch runs committed after it, oldest first."""
        base, batches = None, []
        for record in self.store.committed():
            layers = record["layers"] or []
            if _BASE in layers:
                base, batches = record["run_id"], []
            elif _BATCH in layers:
                batches.append(record["run_id"])
        return base, batches

    def current(self) -> DataFrame:
        base, batches = self._layout()
        paths = ([self.store.path(_BASE, base)] if base else []) + [self.store.path(_BATCH, b) for b in batches]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return latest_per_key(rows, self.key, self.order_col) if batches else rows

    def applied(self, batch_id: str) -> bool:
        return batch_id in self.store.committed_tags()

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def merge_latest(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge ``batch``; returns False when this batch id was already applied."""
        if self.applied(batch_id):
            return False
        self._publish(_BATCH, self._conform(batch), batch_id)
        if len(self._layout()[1]) >= self.compact_every:
            self.compact()
        return True

    def compact(self) -> None:
        """Write the current state as a new base that later reads start from."""
        self._publish(_BASE, self.current(), None)

    def replace(self, rows: DataFrame, batch_id: str) -> bool:
        """Publish ``rows`` as the whole table (for complete results); skipped if already applied."""
        if self.applied(batch_id):
            return False
        self._publish(_BASE, self._conform(rows), batch_id)
        return True

    def _publish(self, layer: str, rows: DataFrame, tag: str | None) -> None:
        run = self.store.begin(tag=tag)
        self.store.write(run, layer, rows)
        self.store.commit(run)
