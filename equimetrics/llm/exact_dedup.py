"""Exact duplicates: a two-pass Bloom filter lets rows that occur once pass without a shuffle.

The first pass sends every text's digest to a few positions of a bit filter sized by the input
and keeps the positions hit more than once.  The second pass tests each row against that
filter: a row with a position that only it hit occurs once and passes straight through.
Only the others, the copies and a few false alarms, are shuffled and grouped by digest.

The filter is broadcast, so it stops growing at ``MOST_BITS``, enough for about a hundred
million texts.  A larger input costs more false alarms, never a wrong result.

Texts are equal when they are identical after deleting white space (space and U+0009 to
U+000D).  A null text counts as empty.  Of equal texts the longest original stays, then the one
with the smallest id (a null id comes first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimetrics.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
BITS_PER_TEXT = 16  # about one in seventy texts that occur once is then a false alarm
MOST_BITS = 1 << 29  # at most 8 million rows to broadcast
HASHES = 2


def filter_size(texts: int) -> int:
    """The number of filter bits for so many texts, a power of two."""
    return min(MOST_BITS, 1 << max(10, (BITS_PER_TEXT * texts - 1).bit_length()))


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without its white space."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _position(digest: Column, seed: int, filter_bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(filter_bits))


def repeat_filter(digests: DataFrame, column: str, filter_bits: int) -> DataFrame:
    """The filter positions that more than one row hits, as 64-bit words: (word, bits)."""
    positions = F.array(*[_position(F.col(column), seed, filter_bits) for seed in range(HASHES)])
    return (
        digests.select(F.explode(F.array_distinct(positions)).alias("position"))
        .groupBy("position")
        .count()
        .where("count > 1")
        .groupBy(F.shiftright("position", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(position & 63 as int)))").alias("bits"))
    )


def split_by_filter(rows: DataFrame, digest: str, repeats: DataFrame, filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """Rows that certainly occur once, and those that may repeat, without a shuffle."""
    columns = rows.columns
    tested = rows
    hits = []
    for seed in range(HASHES):
        word, bits, place = f"__word_{seed}", f"__bits_{seed}", _position(F.col(digest), seed, filter_bits)
        tested = tested.withColumn(word, F.shiftright(place, 6)).join(
            F.broadcast(repeats.select(F.col("word").alias(word), F.col("bits").alias(bits))), word, "left"
        )
        hits.append(F.coalesce(F.getbit(bits, F.pmod(place, F.lit(64)).cast("int")), F.lit(0)) == 1)
    all_hit = hits[0]
    for hit in hits[1:]:
        all_hit = all_hit & hit
    return tested.where(~all_hit).select(columns), tested.where(all_hit).select(columns)


def _groups(suspects: DataFrame) -> DataFrame:
    """For every digest among the suspects: the id and length of the text that stays, and the group's size."""
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("id").alias("id")))
    return (
        suspects.groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", F.col("best.id").alias("keep_id"), (-F.col("best.n")).alias("keep_chars"), "group_size")
    )


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int | None = None) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and the digest of the normalised text.

    ``kept`` is true where the row's id is ``keep_id``; rows that repeat both id and text share it.
    An empty table gives an empty result.
    """
    digests = staged(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.char_length(F.coalesce(text_col, F.lit(""))).alias("n_chars"),
        ),
        "text-digests",
    )
    filter_bits = filter_bits or filter_size(digests.count())
    repeats = staged(repeat_filter(digests, "digest", filter_bits), "repeat-filter")
    once, suspects = split_by_filter(digests, "digest", repeats, filter_bits)
    groups = staged(_groups(suspects), "copy-groups")
    alone = once.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    grouped = suspects.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int | None = None) -> DataFrame:
    """The documents with one row left of every group of equal texts; columns as given.

    Texts that occur once are never shuffled.
    """
    columns = docs.columns
    digests = staged(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.char_length(F.coalesce(text_col, F.lit(""))).alias("n_chars"),
        ),
        "text-digests",
    )
    filter_bits = filter_bits or filter_size(digests.count())
    repeats = staged(repeat_filter(digests, "digest", filter_bits), "repeat-filter")
    _, suspects = split_by_filter(digests, "digest", repeats, filter_bits)
    keepers = staged(_groups(suspects), "copy-groups").select(
        F.col("digest").alias("__digest"), F.col("keep_id").alias("__keep_id"), F.col("keep_chars").alias("__keep_chars")
    )
    once, repeated = split_by_filter(docs.withColumn("__copy_digest", text_digest(F.col(text_col))), "__copy_digest", repeats, filter_bits)
    stays = repeated.join(
        keepers,
        (F.col("__copy_digest") == F.col("__digest"))
        & F.col(id_col).eqNullSafe(F.col("__keep_id"))
        & (F.char_length(F.coalesce(text_col, F.lit(""))) == F.col("__keep_chars")),
        "left_semi",
    ).dropDuplicates(["__copy_digest"])
    return once.unionByName(stays).select(columns)
