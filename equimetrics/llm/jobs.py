"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.  Ledgers and caches start
empty under the shared work folder; call the operators with a path of your own to keep them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equimetrics.llm import alignment, bpe, exact_dedup, mixing, near_dedup, phrases, pii, quality, secret_scan, simhash, token_counts
from equimetrics.session import fresh_dir

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """One column ``n_<kind>`` per kind of span."""
    found = F.col(f"{spans}.kind")
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts by base kind, a digest of the base findings, and all spans."""
    found = secret_scan.scan_secrets(_documents(spark, folder), fresh_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    counts = _counts("findings", secret_scan.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("findings")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, and which exceed a context of 1024 tokens."""
    return token_counts.count_tokens(_documents(spark, folder), vocabulary("byte_bpe_50k.json"), fresh_dir(spark, "token-counts"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Per document: its source, the packed token ids, and how many there are."""
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), vocabulary("word_bpe_49k.json")).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count, and digests of the ids and of the decoded text."""
    encoded = bpe.decode_tokens(encoded_documents(_documents(spark, folder)), vocabulary("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_dedup.label_copies(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text traits per document and whether it is kept: by hard limits first, then by the rules' verdict."""
    rated = quality.rate_quality(_documents(spark, folder).select("doc_id", "text").withColumnRenamed("text", "whole_text"), "whole_text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rated.select("doc_id", "traits.*", "good").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("good") >= 0.5)).alias("kept"),
        F.col("good").alias("good_probability"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by format, a digest of those spans, and all spans."""
    found = pii.find_personal_data(_documents(spark, folder))
    counts = _counts("formats", pii.KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(_written(F.col("formats")), 256).alias("base_sha256"), _written(F.concat("formats", "contexts")).alias("spans")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: three-word shingles, at least 85 percent similar."""
    return near_dedup.label_near_copies(_documents(spark, folder), width=3, threshold=0.85)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.mine_phrases(_documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over four-word shingles, and groups of those at most four bits apart."""
    return simhash.label_similar(_documents(spark, folder))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in each document.

    ``n_best`` and ``count_sum`` tell how usual its links are in the whole corpus.
    """
    pieces = vocabulary("piece_bpe_32k.model")
    aligned = alignment.align_texts(_documents(spark, folder), vocabulary("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"), pieces).select(*columns)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and again from 5, given to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = _documents(spark, folder)
    return mixing.mix_quotas(docs, source_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")
