import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from equimetrics.llm import bpe

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merge_in_order(symbols, merges):
    for left, right in merges:
        i = 0
        while i < len(symbols) - 1:
            if symbols[i : i + 2] == [left, right]:
                symbols[i : i + 2] = [left + right]
            i += 1
    return symbols


def test_automaton_equals_merging_for_every_short_word():
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "aa"), ("ab", "ab"), ("aa", "aa")]
    tokens = ["a", "b", *dict.fromkeys(left + right for left, right in merges)]
    vocab = {token: i for i, token in enumerate(tokens)}
    automaton = bpe.MergeAutomaton(vocab, merges)
    for size in range(1, 10):
        for word in map("".join, itertools.product("ab", repeat=size)):
            assert [tokens[t] for t in automaton.encode_word(word)] == merge_in_order(list(word), merges)


def texts():
    rng = random.Random(7)
    odd = [None, "", " \n", "ΑΣ İ é é 日本 ４5", "a\x1cb", "<|endoftext|>x<|startoftext|>", "I'LL 'll we've!!", "ab" * 20_000]
    return odd + ["".join(rng.choice("abcinthersgo'!. \n<|>é") for _ in range(rng.randint(1, 60))) for _ in range(300)]


def test_encodes_and_decodes_as_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    docs = spark.createDataFrame([*enumerate(texts()), (1, "")], "doc_id long, text string")
    rows = bpe.decode_tokens(bpe.encode_texts(docs, WORDS), WORDS).collect()
    assert len(rows) == len(texts()) + 1
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    assert bpe.encode_texts(spark.createDataFrame([], "text string"), WORDS).count() == 0
