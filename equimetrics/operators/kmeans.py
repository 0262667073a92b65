"""k-means on DataFrames.

The points live in a DataFrame; only the k centres travel to the driver.
Each update round is one aggregation: the nearest centre is computed with
literal expressions, and ``groupBy(cluster).avg(...)`` returns k rows, with
partial aggregation doing almost all the work map-side.

Two starts are offered:

* ``"mllib"``: Spark MLlib's scalable k-means++ (k-means||) with a seed, as a
  stock ``pyspark.ml.clustering.KMeans`` fit.  Its result depends on the
  partitioning, like the estimator's.
* ``"hash"``: the k distinct points whose keys have the smallest MD5 digest,
  numbered in that order.  Labels are then independent of partitioning and
  row order, so results can be compared exactly.

Both are followed by plain Lloyd rounds until no centre moves, so every point
ends at its nearest centre and every centre is the mean of its members,
unless the round limit is reached first.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Centre = tuple[float, ...]


def squared_distance(columns: list[str], centre: Centre) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(columns, centre)]
    return reduce(lambda a, b: a + b, terms)


def nearest(columns: list[str], centres: list[Centre]) -> Column:
    """Index of the nearest centre by Euclidean distance; ties go to the lowest index."""
    candidates = [
        F.struct(squared_distance(columns, c).alias("d"), F.lit(i).alias("i"))
        for i, c in enumerate(centres)
    ]
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    return best["i"].cast("int")


@dataclass(frozen=True)
class KMeansModel:
    centres: tuple[Centre, ...]
    rounds: int
    converged: bool

    def assign(self, columns: list[str]) -> Column:
        return nearest(columns, list(self.centres))


def hash_start(points: DataFrame, key: str, columns: list[str], k: int) -> list[Centre]:
    """The ``k`` distinct points whose keys have the smallest MD5 hex digest, in that order.

    A point's rank is the smallest digest among the rows at that point.  The
    rows with the smallest digests are read with a top-n (a per-partition
    heap, no shuffle of the points); only if they hold fewer than ``k``
    distinct points are all points grouped, which gives the same answer.
    """
    digest = F.md5(F.col(key).cast("string")).alias("__h")
    order = ["__h", *columns]
    for n in (4 * k, 64 * k):
        rows = points.select(digest, *columns).orderBy(*order).limit(n).collect()
        picked: list[Centre] = []
        for r in rows:
            p = tuple(float(r[c]) for c in columns)
            if p not in picked:
                picked.append(p)
            if len(picked) == k:
                return picked
        if len(rows) < n:
            return picked
    firsts = (
        points.groupBy(*columns)
        .agg(F.min(F.md5(F.col(key).cast("string"))).alias("__h"))
        .orderBy(*order)
        .limit(k)
        .collect()
    )
    return [tuple(float(r[c]) for c in columns) for r in firsts]


def mllib_start(points: DataFrame, columns: list[str], k: int, seed: int, max_rounds: int) -> tuple[list[Centre], int]:
    """Centres and rounds of a stock MLlib k-means fit (k-means|| start)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = points.select(array_to_vector(F.array(*[F.col(c) for c in columns])).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_rounds, tol=1e-4, featuresCol="features").fit(vectors)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    return centres, int(model.summary.numIter)


def lloyd(
    points: DataFrame,
    columns: list[str],
    centres: list[Centre],
    max_rounds: int = 20,
    tol: float = 1e-9,
) -> tuple[list[Centre], int, bool]:
    """Assign-and-average rounds until no centre moves more than ``tol``.

    An empty cluster keeps its centre.  Returns the centres, the number of
    update rounds run and whether the centres settled.
    """
    centres = list(centres)
    if max_rounds <= 0:
        return centres, 0, False
    for round_ in range(1, max_rounds + 1):
        stats = (
            points.groupBy(nearest(columns, centres).alias("__c"))
            .agg(*[F.avg(c).alias(c) for c in columns])
            .collect()
        )
        moved = dict((r["__c"], tuple(float(r[c]) for c in columns)) for r in stats)
        updated = [moved.get(i, c) for i, c in enumerate(centres)]
        shift = max(
            (abs(a - b) for old, new in zip(centres, updated) for a, b in zip(old, new)), default=0.0
        )
        centres = updated
        if shift <= tol:
            return centres, round_, True
    return centres, max_rounds, False


def fit_kmeans(
    points: DataFrame,
    columns: list[str],
    k: int,
    init: str = "mllib",
    key: str | None = None,
    seed: int = 42,
    max_rounds: int = 20,
) -> KMeansModel:
    """Fit ``k`` centres to ``points`` (fewer if there are fewer distinct points)."""
    if init == "hash":
        if key is None:
            raise ValueError("the hash start needs a key column")
        start, used = hash_start(points, key, columns, k), 0
    elif init == "mllib":
        start, used = mllib_start(points, columns, k, seed, max_rounds)
    else:
        raise ValueError(f"unknown start {init!r}")
    if not start:
        raise ValueError("k-means needs at least one point")
    centres, rounds, settled = lloyd(points, columns, start, max(max_rounds - used, 0))
    log.info("k-means: %d start rounds, %d Lloyd rounds, settled=%s", used, rounds, settled)
    return KMeansModel(tuple(centres), used + rounds, settled)


def lloyd_many(
    points: DataFrame,
    columns: list[str],
    starts: dict[int, list[Centre]],
    max_rounds: int = 20,
    tol: float = 1e-9,
) -> dict[int, tuple[list[Centre], int, bool]]:
    """Several independent Lloyd fits (one per start) sharing every pass over the points.

    Each round labels every point under each fit still running, explodes
    the labels and averages per (fit, cluster) in a single aggregation over
    one scan, so a sweep over k costs as many passes as its slowest fit needs
    rounds.
    """
    state = {k: list(c) for k, c in starts.items()}
    result: dict[int, tuple[list[Centre], int, bool]] = {}
    for round_ in range(1, max_rounds + 1):
        running = sorted(k for k in state if k not in result)
        if not running:
            break
        labels = points.select(
            *columns, *[nearest(columns, state[k]).alias(f"__k{k}") for k in running]
        )
        tags = F.array(*[F.struct(F.lit(k).alias("fit"), F.col(f"__k{k}").alias("cluster")) for k in running])
        stats = (
            labels.select(*columns, F.explode(tags).alias("__t"))
            .groupBy(F.col("__t.fit").alias("fit"), F.col("__t.cluster").alias("cluster"))
            .agg(*[F.avg(c).alias(c) for c in columns])
            .collect()
        )
        means: dict[int, dict[int, Centre]] = {}
        for r in stats:
            means.setdefault(r["fit"], {})[r["cluster"]] = tuple(float(r[c]) for c in columns)
        for k in running:
            old = state[k]
            new = [means.get(k, {}).get(i, c) for i, c in enumerate(old)]
            shift = max((abs(a - b) for o, n in zip(old, new) for a, b in zip(o, n)), default=0.0)
            state[k] = new
            if shift <= tol:
                result[k] = (new, round_, True)
    for k in state:
        result.setdefault(k, (state[k], max_rounds, False))
    return result
