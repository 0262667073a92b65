"""Near duplicates by SimHash: fingerprints that differ in a few bits link their documents.

Two 64-bit fingerprints that differ in at most ``distance`` bits agree on all other blocks when the
bits are split into more than ``distance`` blocks.  Every choice of blocks that can remain is the key
of one table, so a close pair shares a cell of some table; the join inside cells then verifies the
Hamming distance.  More fingerprints get more blocks and thereby longer keys, so that cells stay small.

Equal fingerprints take part as one.  In every cell each of them is first compared with the cell's
first one, which merges a group of copies at one comparison per member.  Only fingerprints of a cell
that are still in different components are compared after that.

A cell can stay crowded, when very many documents share a template but are no copies.  Pairs are not
tried there.  Each of its fingerprints is listed under all values that differ from it in at most half
the distance instead: two fingerprints meet under one value exactly when they are close enough, so a
link to the first one there says it all, at a cost that grows with the number of fingerprints only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimetrics.llm.near_dedup import components
from equimetrics.llm.staging import staged

BITS = 64
SEED = 42
CROWDED = 1 << 14  # fingerprints in a cell beyond which pairs are not tried
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text's word shingles, repeats included, A-Z in lower case; 0 without words.

    A bit is set if it is set in over half of the shingles' XXH64 values.  A text with fewer words
    than ``width`` is one shingle.
    """
    words = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    line, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        block = hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per row: id and fingerprint, as a signed 64-bit integer."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), width) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values.view(np.int64))], ["id", "fingerprint"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(digest, f"id {chosen.schema['id'].dataType.simpleString()}, fingerprint long")


def key_masks(fingerprint_count: int, distance: int) -> list[int]:
    """The bits that make each table's key, as signed masks.

    There are just enough blocks for keys with a value or more per fingerprint.
    """
    blocks = distance + 1
    while blocks < BITS and 2 ** (BITS * (blocks - distance) // blocks) < fingerprint_count:
        blocks += 1
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    of_block = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(of_block, blocks - distance)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _close(a: str, b: str, distance: int) -> Column:
    return F.expr(f"bit_count({a} ^ {b}) <= {distance}")


def _cells(classes: DataFrame, masks: list[int]) -> DataFrame:
    """Every fingerprint in every table, for the cells that hold more than one, with the cell's first one and its size."""
    tables = F.array(*[F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")) for n, mask in enumerate(masks)])
    placed = classes.select(F.inline(tables), "id", "fingerprint")
    shared = (
        placed.groupBy("table", "key")
        .agg(F.min(F.struct("id", "fingerprint")).alias("first"), F.count("*").alias("members"))
        .where("members > 1")
        .select("table", "key", F.col("first.id").alias("first"), F.col("first.fingerprint").alias("first_fingerprint"), "members")
    )
    return placed.join(shared, ["table", "key"])


def neighbour_links(crowded: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart, without comparing pairs."""
    flips = [0, *[_signed(sum(1 << bit for bit in bits)) for n in range(1, distance // 2 + 1) for bits in combinations(range(BITS), n)]]
    near = crowded.select("id", F.explode(F.transform(F.lit(flips), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("value"))
    first = near.groupBy("value").agg(F.min("id").alias("a"), F.count("*").alias("members")).where("members > 1")
    return near.join(first, "value").where("a < id").select("a", F.col("id").alias("b")).distinct()


def close_links(classes: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints at most ``distance`` bits apart.

    ``classes`` has one row per distinct fingerprint: id, fingerprint.  Not every close pair gets a
    link of its own, but all fingerprints that a chain of close pairs connects are connected.
    """
    cells = staged(_cells(classes, key_masks(classes.count(), distance)), "fingerprint-cells")
    to_first = cells.where((F.col("first") < F.col("id")) & _close("fingerprint", "first_fingerprint", distance))
    first_links = staged(to_first.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "fingerprint-links")
    labelled = cells.join(components(first_links), "id", "left").select(
        "table", "key", "id", "fingerprint", "members", F.coalesce("component", "id").alias("component")
    )
    labelled = staged(labelled, "fingerprint-cells")
    split = labelled.groupBy("table", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    still_open = staged(labelled.join(split.select("table", "key"), ["table", "key"], "left_semi"), "fingerprint-cells")
    few = still_open.where(F.col("members") <= crowded)
    apart = F.expr("x.table = y.table AND x.key = y.key AND x.id < y.id AND x.component <> y.component")
    pairs = few.alias("x").join(few.alias("y"), apart & _close("x.fingerprint", "y.fingerprint", distance))
    many = still_open.where(F.col("members") > crowded).select("id", "fingerprint").distinct()
    found = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).union(neighbour_links(many, distance))
    return first_links.union(staged(found.distinct(), "fingerprint-links"))


def label_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, distance: int = 4, crowded: int = CROWDED
) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints at most ``distance`` bits apart (an
    even number), the row's own included.  Null and empty texts have the fingerprint 0, which links like
    any other.  Repeated ids keep a row each.  A row with a null id links nothing and has no component.
    """
    if distance % 2:
        raise ValueError(f"the distance must be even, not {distance}")
    rows = staged(fingerprints(docs, id_col, text_col, width), "fingerprints")
    classes = staged(rows.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint-classes")
    merged = components(close_links(classes, distance, crowded))
    groups = staged(
        classes.join(merged, "id", "left").select(F.col("fingerprint").alias("of"), F.coalesce("component", "id").alias("component")), "fingerprint-groups"
    )
    return rows.join(groups, (F.col("fingerprint") == F.col("of")) & F.col("id").isNotNull(), "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
