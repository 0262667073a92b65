"""Mix sources to target weights in equal blocks of words, by Sainte-Laguë apportionment.

Each source has a target number of words.  Its k-th block (k = 0, 1, ...) has the quotient
``target / (2k + 1)``, and blocks go to the highest quotients.  Granting every block whose
quotient reaches half a block gives exactly the Sainte-Laguë allocation of as many blocks as
were granted, and each source can find its own share without ranking all blocks.  A source's
blocks are then divided over its shards, groups of documents of bounded size drawn by a seeded
hash, so that no source, however large, has to fit one task.  What the shards give adds up to
what the source was granted, however small that is.

Within a shard the documents lie in seeded order and the blocks are taken from the start,
around again where the quota exceeds the shard.  So at most one document of a shard is taken in
part; :func:`mixed_documents` rounds it to whole copies.  The same seed and input give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equimetrics.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 15
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def blocks_granted(target: Column, block_words: int) -> Column:
    """How many blocks have a quotient ``target / (2k + 1)`` of at least half a block."""
    return F.floor(target / F.lit(float(block_words)) + F.lit(0.5))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Divide the sum of all sizes over the sources by weight: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size), ``weights`` (source, weight).  A target
    stops at ``max_repeats`` times its source's size, and the excess is shared again by weight
    until no target is above.  Sources without a positive weight get nothing.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    # Sources reach their limit in the order of limit / weight.  With all earlier ones at their
    # limit, ``level`` is what a unit of weight gets; the first source below its limit settles it.
    weighed = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").select(
        sizes["source"], "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)).cast("double"), F.lit(0.0)).alias("weight")
    )
    ordered = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        weighed.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("place", F.row_number().over(ordered))
        .withColumn("full_before", F.coalesce(F.sum(F.when(F.col("weight") > 0, limit)).over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.try_divide(F.col("total") - F.col("full_before"), F.col("weight_left")))
    )
    below = F.when(limit >= F.col("level") * F.col("weight"), F.struct("place", "level"))
    target = F.coalesce(F.least(limit, F.col("settled.level") * F.col("weight")), F.when(F.col("weight") > 0, limit), F.lit(0.0))
    return ranked.withColumn("settled", F.min(below).over(everything)).select("source", "source_size", target.alias("target"))


def shard_quotas(shards: DataFrame, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to each shard the words it gives: ``quota``, in whole blocks where its limit allows.

    ``shards`` has one row per shard: source, shard, shard_size, source_size and target.  The quotas
    of a source add up to its granted blocks, or to ``max_repeats`` times its size if that is less.
    """
    in_order = Window.partitionBy("source").orderBy("shard")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    limit = F.col("reached") * F.lit(max_repeats)
    size_limit = F.col("source_size") * F.lit(max_repeats)
    blocks = F.floor(F.col("granted") * F.try_divide(F.col("reached"), F.col("source_size")) / F.lit(block_words))
    # What the shards up to this one should give together: whole blocks, but no less than what the
    # later ones cannot give.  Where a shard's limit holds some back, the next ones make up for it.
    due = F.when(F.col("reached") == F.col("source_size"), F.col("granted")).otherwise(
        F.greatest(F.coalesce(blocks, F.lit(0)) * F.lit(block_words), F.col("granted") - size_limit + limit)
    )
    return (
        shards.withColumn("granted", F.least(blocks_granted(F.col("target"), block_words) * F.lit(block_words), size_limit))
        .withColumn("reached", F.sum("shard_size").over(so_far))
        .withColumn("given", limit + F.least(F.lit(0), F.min(due - limit).over(so_far)))
        .withColumn("quota", F.col("given") - F.lag("given", 1, 0).over(in_order))
        .drop("granted", "reached", "given")
    )


def mix_quotas(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    kept: tuple[str, ...] = (),
) -> DataFrame:
    """How much of each document the mix takes: (id, source, size, source_size, target, taken, *kept).

    ``size`` counts words; ``taken`` counts words with repeats and is at most ``max_repeats`` times
    the size.  A null text has size 0; a null source is a source of its own.  Null and repeated ids
    keep a row each.  ``kept`` names further columns to return.  An empty table gives an empty result.
    """
    sizes = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("order"),
            F.struct(F.lit(0).alias("_"), *kept).alias("kept"),
        ),
        "word-counts",
    )
    targets = staged(
        source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "source-targets"
    )
    own = targets.withColumnRenamed("source", "own_source")
    shards = F.greatest(F.ceil(F.col("source_size") / F.lit(shard_words)), F.lit(1))
    placed = sizes.join(own, sizes["source"].eqNullSafe(own["own_source"])).withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "order"), shards))
    quotas = staged(
        shard_quotas(
            placed.groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("shard_size")), max_repeats, block_words
        ).select(F.col("source").alias("quota_source"), F.col("shard").alias("quota_shard"), "shard_size", "quota"),
        "shard-quotas",
    )
    in_order = Window.partitionBy("source", "shard").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rounds = F.coalesce(F.floor(F.try_divide(F.col("quota"), F.col("shard_size"))), F.lit(0))
    rest = F.col("quota") - rounds * F.col("shard_size") - (F.col("end") - F.col("size"))
    return (
        placed.join(quotas, F.col("source").eqNullSafe(F.col("quota_source")) & (F.col("shard") == F.col("quota_shard")))
        .withColumn("end", F.sum("size").over(in_order))
        .withColumn("taken", rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size"))))
        .select(
            F.col("id").alias(id_col),
            F.col("source").alias(source_col),
            "size",
            "source_size",
            "target",
            F.col("taken").cast("long").alias("taken"),
            *(F.col("kept")[name].alias(name) for name in kept),
        )
    )


def mix_documents(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix of these documents, as :func:`mixed_documents` returns it; ``options`` go to :func:`mix_quotas`.

    Each row is written with a key of its own first, so null and repeated ids get their own quotas.
    """
    keyed = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-rows")
    quotas = mix_quotas(keyed, weights, id_col, text_col, kept=("__row",), **options)
    return mixed_documents(keyed, quotas, "__row", text_col).drop("__row")


def mixed_documents(docs: DataFrame, quotas: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as the mix takes them: one row per repeat, always with the whole text.

    ``quotas`` is what :func:`mix_quotas` returned for these documents; ids must be unique.  Columns
    stay as given.  A document taken in part stays if at least half of it was, so a source is off its
    target by half a document per shard at most.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int")
    takes = quotas.select(F.col(id_col).alias("__id"), copies.alias("__copies")).where("__copies > 0")
    return docs.join(takes.hint("shuffle_hash"), F.col(id_col) == F.col("__id")).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)
