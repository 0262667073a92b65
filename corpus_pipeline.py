"""From raw documents to an encoded training mix, stage by stage.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output path>

Each stage takes all that the one before it kept, and its result is written as Parquet before
the next one reads it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from equimetrics.llm import exact_dedup, jobs, mixing, near_dedup, quality
from equimetrics.llm.staging import staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules together find poor."""
    return quality.drop_poor(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words; repeated documents get a row per repeat."""
    return mixing.mix_documents(docs, jobs.source_weights(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix; the packed token ids are what training reads."""
    return jobs.encoded_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    source, output = sys.argv[1:]
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), source).write.mode("overwrite").parquet(output)
