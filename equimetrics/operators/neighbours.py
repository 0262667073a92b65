"""The exact nearest other rows of every row, without comparing all pairs.

Rows with equal coordinates act as one point, so a large group of them costs no more than one row.
Points are dealt to box-shaped blocks of about equal size, split where a bounded sample of them has its
medians.  A point is first compared with its own block; the distance to the last neighbour found there
tells which other blocks can hold a nearer one.  No other block is visited, and no neighbour missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equimetrics.session import fresh_dir

BLOCK_SIZE = 8000
MOST_BLOCKS = 256
SAMPLE = 20_000
LEAF_SIZE = 256
MOST_PAIRS = 4_000_000  # held at once while a block is searched
SLACK = 1e-9  # covers rounding, so that a neighbour exactly at the limit is not missed


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _halves(points: np.ndarray) -> tuple[int, float]:
    """The column in which the points spread most, and their median there."""
    low, high = np.quantile(points, [0.1, 0.9], axis=0)
    column = int(np.argmax(high - low if (high > low).any() else np.ptp(points, axis=0)))
    return column, float(np.median(points[:, column]))


def _cuts(sample: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """A complete tree of cuts; those below cut i are 2i + 1 and 2i + 2."""
    cuts, parts = [], [sample]
    for _ in range(depth):
        below = []
        for part in parts:
            column, cut = _halves(part) if len(part) else (0, 0.0)
            cuts.append((column, cut))
            right = part[:, column] > cut
            below += [part[~right], part[right]]
        parts = below
    return cuts


def _in_blocks(points: DataFrame, columns: list[str], cuts: list[tuple[int, float]]) -> DataFrame:
    """``points`` with the number of their block."""
    column, cut = np.array([c for c, _ in cuts], int), np.array([c for _, c in cuts], float)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x, node = frame[columns].to_numpy(float), np.zeros(len(frame), int)
            while len(node) and node[0] < len(cuts):
                node = 2 * node + 1 + (x[np.arange(len(x)), column[node]] > cut[node])
            yield frame.assign(block=(node - len(cuts)).astype("int32"))

    return points.mapInPandas(place, f"{_kinds(columns)}, first boolean, block int")


def _kinds(columns: list[str]) -> str:
    return ", ".join(["name string", *(f"{c} double" for c in columns)])


def _squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Squared distances of all rows of ``x`` to all of ``y``, and how far rounding can put them off."""
    xx, yy = (x * x).sum(axis=1), (y * y).sum(axis=1)
    return xx[:, None] + yy - 2 * (x @ y.T), 1e-13 * (xx.max() + yy.max())


def _gaps(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of every row of ``x`` to a box."""
    return np.sqrt((np.maximum(np.maximum(low - x, x - high), 0.0) ** 2).sum(axis=1))


def _visits(placed: DataFrame, columns: list[str], boxes: list[tuple[int, np.ndarray, np.ndarray]], wanted: int) -> DataFrame:
    """Every point once per block that can hold one of its neighbours: (name, columns, reach, block).

    ``reach`` is the distance within which the neighbours are known to lie, from the point's own block.
    """

    def visit(block: pd.DataFrame) -> pd.DataFrame:
        y = block[columns].to_numpy(float)
        asked = block[block["first"].to_numpy(bool)]
        x, reach = asked[columns].to_numpy(float), np.full(len(asked), np.inf)
        step = max(1, MOST_PAIRS // len(y))
        for start in range(0, len(x) if len(y) >= wanted else 0, step):
            squares, off = _squares(x[start : start + step], y)
            last = np.partition(squares, wanted - 1, axis=1)[:, wanted - 1]
            reach[start : start + step] = np.sqrt(np.maximum(last, 0.0) + off) * (1 + SLACK) + SLACK
        asked = asked[["name", *columns]].assign(reach=reach)
        return pd.concat([asked[_gaps(x, low, high) <= reach].assign(block=number) for number, low, high in boxes])

    return placed.groupBy("block").applyInPandas(visit, f"{_kinds(columns)}, reach double, block int")


def _leaves(points: np.ndarray) -> Iterator[np.ndarray]:
    """The row numbers of ``points`` in small groups that lie close together."""
    parts = [np.arange(len(points))]
    while parts:
        part = parts.pop()
        if len(part) <= LEAF_SIZE:
            yield part
        else:
            order = np.argsort(points[part, _halves(points[part])[0]], kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]


def _nearest(found: pd.DataFrame, wanted: int) -> pd.DataFrame:
    found = found.sort_values(["row", "distance", "other"], kind="stable")
    return found[found.groupby("row").cumcount() < wanted]


def _search(asked: pd.DataFrame, names: np.ndarray, y: np.ndarray, leaves: list, columns: list[str], wanted: int) -> pd.DataFrame:
    """For each row of ``asked`` the nearest rows of one block within its reach."""
    x, reach = asked[columns].to_numpy(float), asked["reach"].to_numpy(float).copy()
    found, held = [], 0
    for rows, low, high in leaves:
        near = np.flatnonzero(_gaps(x, low, high) <= reach)
        if not len(near):
            continue
        squares, off = _squares(x[near], y[rows])
        i, j = np.nonzero(squares <= (reach[near] ** 2 + off)[:, None])
        i, j = near[i], rows[j]
        distance = np.sqrt(sum((x[i, c] - y[j, c]) ** 2 for c in range(len(columns))))
        found.append(pd.DataFrame({"row": i, "distance": distance, "other": names[j]}))
        held += len(i)
        if held > MOST_PAIRS:
            best = _nearest(pd.concat(found), wanted)
            last = best.groupby("row")["distance"].agg(["size", "max"]).query("size == @wanted")["max"]
            reach[last.index] = np.minimum(reach[last.index], last * (1 + SLACK) + SLACK)
            found, held = [best], len(best)
    if not held:
        return pd.DataFrame({"name": [], "distance": [], "other": []})
    best = _nearest(pd.concat(found), wanted)
    return pd.DataFrame({"name": asked["name"].to_numpy()[best["row"]], "distance": best["distance"].to_numpy(), "other": best["other"].to_numpy()})


def _compared(visits: DataFrame, placed: DataFrame, columns: list[str], wanted: int, blocks: int) -> DataFrame:
    """(name, distance, other) for the nearest rows in each visited block.

    A block's own rows come before its visitors, which then stream past them.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, members, block = None, [], None
        for frame in frames:
            for number, part in frame.groupby("block"):
                if number != at:
                    at, members, block = number, [], None
                own = part["reach"].isna()
                members.append(part[own])
                if own.all():
                    continue
                if block is None:
                    rows = pd.concat(members)
                    y = rows[columns].to_numpy(float)
                    block = rows["name"].to_numpy(), y, [(leaf, y[leaf].min(axis=0), y[leaf].max(axis=0)) for leaf in _leaves(y)]
                yield _search(part[~own], *block, columns, wanted)

    both = placed.select("name", *columns, F.lit(None).cast("double").alias("reach"), "block").unionByName(visits)
    dealt = both.repartition(2 * blocks, "block").sortWithinPartitions("block", F.col("reach").asc_nulls_first())
    return dealt.mapInPandas(search, "name string, distance double, other string")


def nearest_others(rows: DataFrame, name: str, columns: list[str], count: int = 10, block_size: int = BLOCK_SIZE) -> DataFrame:
    """For every row its ``count`` nearest others by Euclidean distance: (name, rank, other, distance).

    Names are unique strings, the columns finite doubles.  Equally near rows are ranked by name.  Where
    there are fewer others than ``count``, all are listed.  Blocks hold ``block_size`` points or more, and
    there are at most ``MOST_BLOCKS``; their limits and a bounded sample are all that reaches the driver.
    """
    wanted = count + 1  # a row meets itself too
    rows = _written(rows.select(F.col(name).alias("name"), *columns), "neighbour-rows")
    # Of rows with equal coordinates, only the first few names can be among anyone's neighbours.
    place = F.row_number().over(Window.partitionBy(*columns).orderBy("name"))
    points = _written(rows.withColumn("place", place).where(F.col("place") <= wanted).select("name", *columns, (F.col("place") == 1).alias("first")), "neighbour-points")
    size = points.count()
    depth = int(math.log2(min(MOST_BLOCKS, max(1, size // block_size))))
    sample = points.where(F.pmod(F.xxhash64("name"), F.lit(max(1, size))) < SAMPLE).select(*columns).collect() if depth else []
    cuts = _cuts(np.array([tuple(r) for r in sample], float).reshape(-1, len(columns)), depth)

    placed = _written(_in_blocks(points, columns, cuts), "neighbour-blocks")
    limits = placed.groupBy("block").agg(*[f(c).alias(f"{f.__name__}_{i}") for f in (F.min, F.max) for i, c in enumerate(columns)]).collect()
    boxes = [(r[0], np.array(r[1 : len(columns) + 1]), np.array(r[len(columns) + 1 :])) for r in limits]
    found = _compared(_visits(placed, columns, boxes, wanted), placed, columns, wanted, 2**depth)

    near = F.slice(F.sort_array(F.collect_list(F.struct("distance", "other"))), 1, wanted)
    lists = found.groupBy("name").agg(near.alias("near"))
    known = placed.where("first").select("name", *columns).join(lists, "name").drop("name")
    others = F.slice(F.filter("near", lambda n: n["other"] != F.col("name")), 1, count)
    ranked = rows.join(known, columns).select("name", F.posexplode(others).alias("place", "n"))
    return ranked.select(F.col("name").alias(name), (F.col("place") + 1).alias("rank"), F.col("n.other").alias("other"), F.col("n.distance").alias("distance"))
