"""Alignment of two tokenizers equals that of whole texts, end by end."""

import functools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from equimetrics.llm import alignment
from equimetrics.llm.token_counts import byte_characters

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@functools.cache
def models():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(BYTE_LEVEL)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=PIECES)


def plain_groups(text):
    """[(A ids, B ids), ...] from whole texts, by comparing sets of ends."""
    a_model, b_model = models()
    to_byte = byte_characters()
    a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
    b = b_model.encode(text) if text else []
    bytes_a = [bytes(to_byte[c] for c in a_model.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends = [np.cumsum([len(x) for x in parts]).tolist() for parts in (bytes_a, bytes_b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [([i for i, e in zip(a, ends[0]) if low < e <= high], [i for i, e in zip(b, ends[1]) if low < e <= high]) for low, high in zip([0, *cuts], cuts)]


def plain_rows(texts):
    groups = [plain_groups(text) for text in texts]
    links = [Counter((a, b) for x, y in own for a in x for b in y) for own in groups]
    documents = Counter(pair for own in links for pair in own)
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    return [
        (
            sum(len(x) for x, _ in own),
            sum(len(y) for _, y in own),
            len(own),
            sum(pairs.values()),
            sum(n for pair, n in pairs.items() if documents[pair] == most[pair[0]]),
            sum(n * documents[pair] for pair, n in pairs.items()),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own),
        )
        for own, pairs in zip(groups, links)
    ]


def made_up_texts():
    rnd = random.Random(9)
    parts = ["the", "Unbelievably", "tokenizers", "  ", " ", "\n", "\t", "naïve", "数据", "ﬁ", "🙂", "<|endoftext|>", "<s>", "'s", "1234567", "　", "=" * 70, "é", "\x00", "\x1c", " "]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " ", " "]) for _ in range(rnd.randrange(1, 25))) for _ in range(300)]
    return [None, "", " ", "  a", "a  ", "▁", "a▁ b", "\n x", "x \n", "plain words", "plain words", "ab" * 3000, "数" * 500, *texts]


@pytest.mark.parametrize("known_pairs,slice_characters", [(1 << 20, 6_000_000), (20, 300), (0, 1)])
def test_equals_alignment_of_whole_texts(spark, known_pairs, slice_characters, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_CHARACTERS", slice_characters)
    monkeypatch.setattr(alignment, "SMALL_GROUP", 6)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, pairs string")
    aligned = alignment.align_texts(docs, BYTE_LEVEL, PIECES)
    rows = alignment.weigh_links(aligned, PIECES, known_pairs).orderBy("doc_id")
    found = rows.select("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    for text, row, expected in zip(texts, found, plain_rows(texts), strict=True):
        assert tuple(row) == expected, text


def test_shared_ends_of_far_apart_lists():
    rnd = np.random.default_rng(2)
    longer = np.cumsum(rnd.integers(1, 4, 5000))
    shorter = np.append(np.unique(rnd.integers(1, longer[-1], 300)), longer[-1])
    at, place = alignment.shared_ends(shorter, longer, np.zeros(len(shorter), np.int64))
    assert shorter[at].tolist() == longer[place].tolist() == np.intersect1d(shorter, longer).tolist()


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = alignment.weigh_links(alignment.align_texts(docs, BYTE_LEVEL, PIECES), PIECES).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    empty = alignment.align_texts(docs.where(F.lit(False)), BYTE_LEVEL, PIECES)
    assert alignment.weigh_links(empty, PIECES).collect() == []
