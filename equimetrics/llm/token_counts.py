"""Token counts through a cache of content digests: only texts the cache lacks are encoded."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics.llm.ledger import version_of, with_results

# How byte-level BPE vocabularies split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@functools.lru_cache(maxsize=4)
def token_counter(kind: str, model: bytes) -> Callable[[str], int]:
    """A function that counts a text's tokens under the model file's content.

    ``.json`` files follow the tokenizers library and ``.model`` files sentencepiece.  Plain
    byte-level BPE vocabularies run on tiktoken, which gives the same tokens several times faster.
    """
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda text: len(pieces.encode(text))
    if kind != ".json":
        raise ValueError(f"expected a .json or .model tokenizer file, not {kind!r}")
    spec = json.loads(model)
    splitter, special = spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain_tokens = all(t["special"] and not (t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]) for t in special)
    if (
        spec["model"]["type"] == "BPE"
        and not spec["normalizer"]
        and plain_tokens
        and not any(spec["model"].get(k) for k in ("end_of_word_suffix", "continuing_subword_prefix", "ignore_merges", "dropout"))
        and {k: splitter.get(k) for k in PLAIN_BYTE_LEVEL} == PLAIN_BYTE_LEVEL
    ):
        from tiktoken import Encoding

        to_byte, names = byte_characters(), {t["content"]: t["id"] for t in special}
        ranks = {bytes(map(to_byte.__getitem__, token)): n for token, n in spec["model"]["vocab"].items() if token not in names}
        encoding = Encoding("vocabulary", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=names)
        return lambda text: len(encoding.encode_to_numpy(text, allowed_special="all"))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: id, ``n_bytes`` (UTF-8), ``n_tokens``, and ``over_limit`` where it has more than ``limit`` tokens.

    ``tokenizer`` is a vocabulary file that the Spark driver can open; its content travels with the
    tasks.  ``cache`` is a folder that every executor can reach; counts of texts seen before come
    from it, and new counts are appended.  A null text counts as empty.
    """
    kind = os.path.splitext(tokenizer)[1]
    with open(tokenizer, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(kind, model)
        for batch in batches:
            counts = pa.array([count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["digest"], counts], ["digest", "n_tokens"])

    result = T.StructType([T.StructField("n_tokens", T.LongType())])
    counted = with_results(docs, cache, version_of(kind, model), encode, result, id_col, text_col)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
