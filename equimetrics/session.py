"""Where jobs keep their intermediate and published files.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is the only
place every executor can read back; jobs put their layers, exports and
checkpoints under it.  Only a local-mode session without that setting gets a
fresh temporary folder, so that tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared work folder of this session, creating one only in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder "
            "for its layers and checkpoints"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="equimetrics-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def new_run_id() -> str:
    """A run id whose text order is its start order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/equimetrics/{name}-{new_run_id()}"
