"""Near duplicates by MinHash with tensored banding, confirmed on full shingle sets.

A document is the set of its word shingles.  Each document gets a few small collections of
minhashes, and every pair of collections forms the key of one hash table.  With m collections that
gives m (m - 1) / 2 tables, so the number of minhashes is only about the square root of what
independent tables would need.  Two documents meet in a table when they agree on two collections.

Tables only propose candidates; a link needs the Jaccard similarity of the two full sets.
Documents with equal sets are one class from the start and take part as one.  In every table
cell each class is first compared with the cell's smallest one.  The links found merge classes
into components, and only pairs of a cell that are still in different components are compared
after that, unless finer sketches of theirs already rule a link out.  So a large
group of copies costs about one comparison per member, and no candidate that could join two
components is left out.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics.llm.staging import staged

HASHES_PER_COLLECTION = 3
FINE_WORDS = 16  # 64-bit words of the finer sketch, one bit per minhash
MISSED = 5e-4  # accepted chance that two documents just at the threshold meet in no table
CACHED_WORDS = 250_000
M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)  # splitmix64's multipliers


def collections_for(threshold: float) -> int:
    """The fewest collections with which a pair at the threshold is missed at most as often as ``MISSED``."""
    agree = threshold**HASHES_PER_COLLECTION
    count = 2
    while (1 - agree) ** count + count * agree * (1 - agree) ** (count - 1) > MISSED:
        count += 1
    return count


def most_differing_bits(threshold: float, hashes: int) -> int:
    """How many of one bit per minhash can differ between documents at the threshold, but for one pair in 100,000."""
    differ, likely, bits = (1 - threshold) / 2, 0.0, -1
    while likely < 1 - 1e-5:
        bits += 1
        likely += math.comb(hashes, bits) * differ**bits * (1 - differ) ** (hashes - bits)
    return bits


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@functools.lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _forgetting(process: Callable) -> Callable:
    """The same ``mapInArrow`` function, but it leaves no word hashes behind in a worker that later stages use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from process(batches)
        _word_hashes().clear()

    return run


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, A-Z in lower case.

    A text with fewer words than ``width`` is one shingle; a null text or one without words has none.
    """
    words = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mixed(total + hashes[k : k + len(total)])
    return np.unique(total)


@functools.lru_cache(maxsize=4)
def _multipliers(hashes: int) -> np.ndarray:
    return (np.random.default_rng(20).integers(1, 1 << 63, hashes, np.uint64) << np.uint64(1)) | np.uint64(1)


def minhashes(shingles: np.ndarray, hashes: int) -> np.ndarray:
    least = np.full(hashes, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        block = shingles[start : start + 4096, None] * _multipliers(hashes)
        least = np.minimum(least, block.min(axis=0))
    return least


def _sketch(text: str | None, width: int, collections: int) -> tuple:
    shingles = shingle_set(text, width)
    least = minhashes(shingles, collections * HASHES_PER_COLLECTION)
    bits = int(((_mixed(least) & np.uint64(1)) << np.arange(len(least), dtype=np.uint64)).sum(dtype=np.uint64))
    keys = np.zeros(collections, np.uint64)
    for column in least.reshape(collections, HASHES_PER_COLLECTION).T:
        keys = _mixed(keys + column)
    mixed = _mixed(shingles + M1)
    return (
        len(shingles),
        int(shingles.sum(dtype=np.uint64).astype(np.int64)),
        int(mixed.sum(dtype=np.uint64).astype(np.int64)),
        bits,
        keys.astype(np.int64).tolist(),
    )


SKETCH = "id {id}, n_shingles long, set_a long, set_b long, bits long, keys array<long>"


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int, collections: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, one bit per minhash, and a key per collection."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*[_sketch(text.as_py(), width, collections) for text in batch["text"]], strict=True)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.list_(pa.int64())]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], *arrays], ["id", "n_shingles", "set_a", "set_b", "bits", "keys"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(_forgetting(sketch), SKETCH.format(id=chosen.schema["id"].dataType.simpleString()))


def _cells(classes: DataFrame, collections: int) -> DataFrame:
    """Every class in every table, for the cells that hold more than one: (cell, high, id, n_shingles, bits, first).

    ``high`` is the later one of the two collections that make the table's key.
    """
    keys = [F.get("keys", F.lit(i)) for i in range(collections)]
    tables = [
        F.struct(F.xxhash64(F.lit(i), F.lit(j), keys[i], keys[j]).alias("cell"), F.lit(i).alias("high"))
        for i in range(collections)
        for j in range(i)
    ]
    placed = classes.select(F.inline(F.array(*tables)), "id", "n_shingles", "bits")
    return placed.selectExpr(
        "*", "min(id) OVER (PARTITION BY cell) AS first", "max(id) OVER (PARTITION BY cell) AS last"
    ).where("first < last").drop("last")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``threshold`` similar."""
    percent = round(threshold * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(maxsize=256)
        def shingles(text: str) -> np.ndarray:
            return shingle_set(text, width)

        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = shingles(left.as_py()), shingles(right.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    both = pairs.select("a", "b").join(right, "b").join(left, "a").select("a", "b", "left", "right")
    return both.mapInArrow(_forgetting(compare), pairs.select("a", "b").schema)


def fine_sketches(texts: DataFrame, width: int) -> DataFrame:
    """One bit each of many more minhashes, in the columns ``fine_0``, ``fine_1``, ..."""
    names = [f"fine_{i}" for i in range(FINE_WORDS)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [minhashes(shingle_set(text.as_py(), width), 64 * FINE_WORDS) for text in batch["text"]]
            bits = _mixed(np.array(least, np.uint64).reshape(-1, 64 * FINE_WORDS)) & np.uint64(1)
            words = np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, np.ascontiguousarray(words.T))], ["id", *names])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(_forgetting(sketch), f"id {kind}, " + ", ".join(f"{name} long" for name in names))


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component)."""
    edges = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(edges.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("component")), "components")
    while True:
        around = edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(around, labels["id"] == around["a"]).select(
            "id", F.least("component", "low").alias("component"), F.col("component").alias("before")
        )
        # What a component's own smallest id was joined to holds for all its members.
        roots = labels.select(F.col("id").alias("root"), F.col("component").alias("above"))
        after = staged(
            lower.join(roots, F.col("component") == F.col("root"), "left").select(
                "id", F.least("component", "above").alias("component"), "before"
            ),
            "components",
        )
        labels = after.select("id", "component")
        if after.where("component < before").isEmpty():
            return labels


def label_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, the row's own included.  Texts without
    words link with nothing.  Ids should be unique and not null; rows that repeat an id share its
    component if they repeat the text too, and rows with a null id stay alone.
    """
    collections = collections_for(threshold)
    hashes = collections * HASHES_PER_COLLECTION
    rows = staged(sketches(docs, id_col, text_col, width, collections), "sketches")
    classes = staged(
        rows.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("keys").alias("keys")),
        "set-classes",
    )
    cells = staged(_cells(classes, collections), "table-cells")
    similar = (
        f"bit_count(x.bits ^ y.bits) <= {most_differing_bits(threshold, hashes)} "
        f"AND least(x.n_shingles, y.n_shingles) >= {threshold} * greatest(x.n_shingles, y.n_shingles)"
    )
    wanted = cells.select(F.col("id").alias("wanted")).distinct()
    texts = staged(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(wanted.hint("shuffle_hash"), F.col("id") == F.col("wanted"), "left_semi"),
        "candidate-texts",
    )

    about = classes.select("id", "n_shingles", "bits")
    to_first = cells.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    close = (
        to_first.join(about.alias("x"), F.col("a") == F.col("x.id")).join(about.alias("y"), F.col("b") == F.col("y.id")).where(similar)
    )
    links = staged(confirmed(close, texts, width, threshold), "first-links")
    merged = components(links)

    labelled = staged(
        cells.join(merged, "id", "left").selectExpr("cell", "high", "id", "first", "n_shingles", "bits", "coalesce(component, id) AS component"), "open-cells"
    )
    split = labelled.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    in_split = staged(labelled.join(split.select("cell"), "cell", "left_semi").where("id > first"), "open-cells")
    open_ids = in_split.select(F.col("id").alias("open")).distinct()
    fine = staged(fine_sketches(texts.join(open_ids, F.col("id") == F.col("open"), "left_semi"), width), "fine-sketches")
    keys = classes.select("id", *[F.get("keys", F.lit(i)).alias(f"key_{i}") for i in range(collections)])
    still_open = in_split.join(staged(fine.join(keys, "id"), "fine-sketches"), "id")
    # A pair that meets in several tables comes out of the first of them only.
    agreeing = " + ".join(f"int({i} < x.high AND x.key_{i} = y.key_{i})" for i in range(collections))
    differing = " + ".join(f"bit_count(x.fine_{i} ^ y.fine_{i})" for i in range(FINE_WORDS))
    possible = f"{differing} <= {most_differing_bits(threshold, 64 * FINE_WORDS)}"
    apart = (
        still_open.alias("x")
        .join(still_open.alias("y"), F.expr(f"x.cell = y.cell AND x.id < y.id AND x.component <> y.component AND {similar} AND {agreeing} = 1 AND {possible}"))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )
    more = staged(confirmed(apart, texts, width, threshold), "more-links")
    final = components(links.union(more))

    class_of = staged(
        classes.join(final, "id", "left").selectExpr("set_a", "set_b", "n_shingles AS size", "coalesce(component, id) AS component"), "class-components"
    )
    with_words = rows.where("n_shingles > 0 AND id IS NOT NULL").select("id", "n_shingles", "set_a", "set_b")
    linked = with_words.join(class_of, ["set_a", "set_b"]).where("size = n_shingles").select("id", "n_shingles", "component")
    alone = rows.where("n_shingles = 0 OR id IS NULL").selectExpr("id", "n_shingles", "id AS component")
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The documents with one left of every group of near copies, that with the smallest id; columns as given."""
    dropped = staged(label_near_copies(docs, id_col, text_col, width, threshold).where("NOT kept").select(F.col(id_col).alias("__dropped")), "near-copies")
    return docs.join(dropped.hint("shuffle_hash"), F.col(id_col) == F.col("__dropped"), "left_anti")
