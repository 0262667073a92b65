"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "__int__") and not isinstance(value, (bool, int, str)) and type(value).__name__ in ("Decimal",):
        return float(value)
    return value


def as_bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def _close(a, b, unit: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= unit * 1.01
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, unit) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(("" if v is None else str(v)) if not isinstance(v, float) else "" for v in row)


def assert_matches(df, sql: str, folder: str, places: int = 6) -> int:
    """Same column names and the same rows as a multiset.

    Doubles are compared rounded to ``places``; rows left over on both sides
    (a value on a rounding boundary) are paired by their other fields and
    accepted when every rounded double differs by at most one last place.
    """
    columns, expected = duck(sql, folder)
    assert df.columns == columns, (df.columns, columns)
    got = as_bag([tuple(r) for r in df.collect()], places)
    want = as_bag(expected, places)
    missing = want - got
    extra = got - want
    left = sorted(missing.elements(), key=_key)
    right = sorted(extra.elements(), key=_key)
    if left and len(left) == len(right) and all(_close(a, b, 10.0 ** -places) for a, b in zip(left, right)):
        missing, extra = Counter(), Counter()
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
