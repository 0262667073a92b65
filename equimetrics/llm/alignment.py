"""Which tokens of two tokenizers cover the same text, and how often they do across a corpus.

Both tokenizers cut a text into tokens, each with an end in bytes.  Ends that both share cut the tokens
into groups; tokens of one group are linked.  The shared ends come from a galloping intersection: every end
of the shorter list searches the longer one in steps that double, then by halving the last step.

Both tokenizers always cut before a word, so texts are aligned word by word: each distinct word of a slice of
text is encoded and aligned once, and all of them in the same few array operations.

How many documents hold a linked pair needs the whole corpus.  The counts of the most frequent pairs, a
bounded number, travel to the tasks; only the other pairs of each document are shuffled and joined.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equimetrics.llm.staging import staged
from equimetrics.llm.token_counts import BYTE_LEVEL_SPLIT, PLAIN_BYTE_LEVEL, byte_characters

WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")
ODD_SPACE = re.compile(r"^ | (?!\S)")
SLICE_CHARACTERS = 2_000_000
SMALL_GROUP = 256  # links of a group up to which they are listed one by one
KNOWN_PAIRS = 1 << 20  # pairs whose counts travel to the tasks
SPACE_MARK = "▁"


class Tokenizers:
    """Two tokenizers over the same texts: byte-level BPE (A) and sentencepiece (B), special strings as plain text."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        spec = json.loads(byte_level)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or {k: splitter.get(k) for k in PLAIN_BYTE_LEVEL} != PLAIN_BYTE_LEVEL:
            raise ValueError("the first tokenizer must be a plain byte-level BPE vocabulary")
        to_byte, special = byte_characters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, token)): n for token, n in spec["model"]["vocab"].items() if token not in special}
        self.encoding_a = Encoding("vocabulary", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, n in ranks.items():
            self.length_a[n] = len(token)
        model = SentencePieceProcessor(model_proto=pieces)
        self.encode_b = lambda texts: model.encode(texts, num_threads=1)
        names = [model.id_to_piece(n) for n in range(model.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:-1], 16)]) if model.is_byte(n) else name.replace(SPACE_MARK, " ").encode() for n, name in enumerate(names)]
        self.length_b = np.array(list(map(len, self.bytes_b)))
        # Every id as text with the sign that may follow it.
        self.written = {sign: np.array([f"{n}{sign}" for n in range(size)], object) for sign, size in ((",", max(len(self.length_a), len(names))), ("|", len(self.length_a)), (";", len(names)))}
        self.words_apart = not any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names)

    def words(self, text: str) -> list[str]:
        """Parts of a text that both encode by themselves; the space before each part is left out."""
        if not self.words_apart:
            return [text]
        return WORD_START.split(text) if ODD_SPACE.search(text) else text.split(" ")

    def encode_a(self, words: list[str]) -> np.ndarray:
        """A's ids of all words, each with a space before it.

        Words go through the encoder together, as it cuts before each; one that starts with white space would
        take that of the word before it along, so it starts anew.
        """
        starts = [n for n, word in enumerate(words) if n == 0 or not word or word[0].isspace()]
        parts = [self.encoding_a.encode_to_numpy(" " + " ".join(words[start:end])) for start, end in itertools.pairwise([*starts, len(words)])]
        return np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64)


@functools.lru_cache(maxsize=1)
def load_tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def shared_ends(shorter: np.ndarray, longer: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places, in both ascending lists, of the values they share.

    ``start`` has for each value of the shorter list a place in the longer one that is not behind it; the
    longer list's last value must be no less than the shorter one's.
    """
    low, high, last, step = start.copy(), start.copy(), len(longer) - 1, 1
    ahead = np.flatnonzero(longer[high] < shorter)
    while len(ahead):  # gallop: each step is twice the one before
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, last)
        ahead = ahead[longer[high[ahead]] < shorter[ahead]]
        step *= 2
    unsure = np.flatnonzero(low < high)
    while len(unsure):  # then halve the last step
        middle = (low[unsure] + high[unsure]) // 2
        behind = longer[middle] < shorter[unsure]
        low[unsure] = np.where(behind, middle + 1, low[unsure])
        high[unsure] = np.where(behind, high[unsure], middle)
        unsure = unsure[low[unsure] < high[unsure]]
    found = longer[low] == shorter
    return np.flatnonzero(found), low[found]


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(itertools.chain.from_iterable(ids), np.int64, sizes.sum()), sizes


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of several runs of these sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class AlignedWords:
    """Alignments of some words, by the word's number."""

    known: np.ndarray  # whether both tokenizers give the word's own bytes back
    sizes: np.ndarray  # rows: tokens of A, tokens of B, groups, links
    groups: list[str]  # a1,a2|b1;a3|b2
    first_pair: np.ndarray  # where each word's pairs begin below, and the end
    pairs: np.ndarray  # A's id * size of B's vocabulary + B's id
    times: np.ndarray  # how many links of the word have this pair


def align_words(words: list[str], t: Tokenizers) -> AlignedWords:
    """Align every word, with the space before it, by both tokenizers."""
    raw = [b" " + word.encode() for word in words]
    ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
    a = t.encode_a(words)
    n_a = np.diff(np.searchsorted(np.cumsum(t.length_a[a]), ends, side="right"), prepend=0)  # these tokens always give the text back
    ids_b = t.encode_b(words)
    b, n_b = _flat(ids_b)
    known = np.ones(len(words), bool)
    if b"".join(map(t.bytes_b.__getitem__, b.tolist())) != b"".join(raw) or not np.isin(ends, np.cumsum(t.length_b[b])).all():
        known = np.fromiter((b"".join(map(t.bytes_b.__getitem__, own)) == text for own, text in zip(ids_b, raw, strict=True)), bool, len(raw))
        a, b = a[np.repeat(known, n_a)], b[np.repeat(known, n_b)]
        n_a, n_b = n_a * known, n_b * known
    del raw, ids_b
    if not len(a):
        none = np.zeros(len(words) + 1, np.int64)
        return AlignedWords(known, np.zeros((4, len(words)), np.int64), [""] * len(words), none, none[:0], none[:0])

    word_a, word_b = np.repeat(np.arange(len(words)), n_a), np.repeat(np.arange(len(words)), n_b)
    ends_a, ends_b = np.cumsum(t.length_a[a]), np.cumsum(t.length_b[b])
    if len(a) <= len(b):
        cut_a, cut_b = shared_ends(ends_a, ends_b, (np.cumsum(n_b) - n_b)[word_a])
    else:
        cut_b, cut_a = shared_ends(ends_b, ends_a, (np.cumsum(n_a) - n_a)[word_b])
    p, q = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)  # tokens per group
    group_word = word_a[cut_a]
    sizes = np.stack([n_a, n_b, np.bincount(group_word, minlength=len(words)), np.bincount(group_word, p * q, len(words)).astype(np.int64)])
    texts = _written_groups(a, b, p, q, t.written)
    until = np.cumsum(n_a + n_b).tolist()
    groups = ["".join(texts[start:end])[:-1] for start, end in zip([0, *until], until)]
    word, pairs, times = _linked_pairs(a, b, p, q, group_word, len(t.bytes_b))
    return AlignedWords(known, sizes, groups, np.searchsorted(word, np.arange(len(words) + 1)), pairs, times)


def _written_groups(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray, written: dict[str, np.ndarray]) -> list[str]:
    """All ids as text, those of A before those of B in each group, each with the sign that follows it."""
    out = np.empty(len(a) + len(b), object)
    for ids, before, size, sign in ((a, np.cumsum(q) - q, p, "|"), (b, np.cumsum(p), q, ";")):
        place = np.arange(len(ids)) + np.repeat(before, size)
        last = np.cumsum(size) - 1
        out[place] = written[","][ids]
        out[place[last]] = written[sign][ids[last]]
    return out.tolist()


def _linked_pairs(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray, word: np.ndarray, size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, pair, times) of all links, by word.  A large group lists each pair once, so its size is bounded by the vocabularies."""
    first_a, first_b, links = np.cumsum(p) - p, np.cumsum(q) - q, p * q
    listed = np.where(links <= SMALL_GROUP, links, 0)
    within, wide = _within(listed), np.repeat(q, listed)
    pairs = a[np.repeat(first_a, listed) + within // wide] * size_b + b[np.repeat(first_b, listed) + within % wide]
    words, times = np.repeat(word, listed), np.ones(len(pairs), np.int64)
    for g in np.flatnonzero(links > SMALL_GROUP):
        own_a, count_a = np.unique(a[first_a[g] : first_a[g] + p[g]], return_counts=True)
        own_b, count_b = np.unique(b[first_b[g] : first_b[g] + q[g]], return_counts=True)
        pairs = np.append(pairs, np.add.outer(own_a * size_b, own_b))
        times = np.append(times, np.multiply.outer(count_a, count_b))
        words = np.append(words, np.full(len(own_a) * len(own_b), word[g]))
    order = np.argsort(words, kind="stable")
    return words[order], pairs[order], times[order]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def _align_slice(ids: pa.Array, texts: list[str], t: Tokenizers) -> pa.RecordBatch:
    numbers: dict[str, int] = {}
    places, until = [], [0]
    for text in texts:
        if text:
            places += [numbers.setdefault(word, len(numbers)) for word in t.words(text)]
        until.append(len(places))
    aligned = align_words(list(numbers), t)
    del numbers
    at, until = np.array(places, np.int64), np.array(until)
    doc = np.repeat(np.arange(len(texts)), np.diff(until))
    whole = np.bincount(doc[~aligned.known[at]], minlength=len(texts)) == 0
    sums = [np.bincount(doc, row[at], len(texts)).astype(np.int64) * whole for row in aligned.sizes]
    groups = [";".join(map(aligned.groups.__getitem__, places[start:end])) if good else "" for start, end, good in zip(until, until[1:], whole, strict=False)]
    # A pair's number and its document's make a key; keys come out in the order of the documents.
    counts = np.where(whole[doc], np.diff(aligned.first_pair)[at], 0)
    rows = np.repeat(aligned.first_pair[at], counts) + _within(counts)
    distinct, number = np.unique(aligned.pairs, return_inverse=True)
    keys = pa.array(np.repeat(doc, counts) * max(len(distinct), 1) + number[rows]).dictionary_encode()
    times = np.bincount(keys.indices.to_numpy(), aligned.times[rows], len(keys.dictionary)).astype(np.int64)
    key_doc, key_pair = np.divmod(keys.dictionary.to_numpy(), max(len(distinct), 1))
    offsets = pa.array(np.searchsorted(key_doc, np.arange(len(texts) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())) for values in (distinct[key_pair], times)]
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, sums), pa.array(groups, pa.string()), *lists], ["id", *re.findall(r"(\w+) \w+", ALIGNED)])


def align_texts(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times``.

    ``byte_level`` (a ``.json`` vocabulary, A) and ``pieces`` (a sentencepiece ``.model``, B) are files that the
    Spark driver can open.  ``groups`` is written ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the distinct linked ones,
    A's id times the size of B's vocabulary plus B's id, and ``times`` their numbers of links.  Null and empty texts,
    and texts that a tokenizer does not give back unchanged, have no tokens.
    """
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        files = a.read(), b.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(*files)
        for batch in batches:
            start, size, texts = 0, 0, []
            for text in batch["text"]:
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= SLICE_CHARACTERS:
                    yield _align_slice(batch["id"].slice(start, len(texts)), texts, tokenizers)
                    start, size, texts = start + len(texts), 0, []
            if texts:
                yield _align_slice(batch["id"].slice(start), texts, tokenizers)

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = chosen.mapInArrow(align, f"id {chosen.schema['id'].dataType.simpleString()}, {ALIGNED}")
    return aligned.withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, documents, best): how many documents link each pair, and whether none of its A id's pairs has more."""
    counts = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    of_a = F.floor(F.col("pair") / F.lit(size_b))
    most = counts.groupBy(of_a.alias("a")).agg(F.max("documents").alias("most"))
    return counts.join(most, of_a == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """All pairs above a count that at most ``limit`` pairs reach, by pair."""
    level = F.floor(F.log2("documents"))
    pairs, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # one row per power of two
        pairs += row["count"]
        if pairs > limit:
            break
        least = row["level"]
    found = counts.where(level >= least) if least is not None else counts.limit(0)
    return found.toArrow().sort_by("pair")


def weigh_links(aligned: DataFrame, pieces: str, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Add ``count_sum`` and ``n_best`` to aligned texts, in place of ``pairs`` and ``times``.

    A pair's count is the number of rows that link it.  ``count_sum`` adds it up over all links, and ``n_best``
    counts the links whose pair has the highest count of its A id, ties included.
    """
    from sentencepiece import SentencePieceProcessor

    spark = aligned.sparkSession
    rows = staged(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-texts")
    counts = staged(pair_counts(rows, SentencePieceProcessor(model_file=pieces).get_piece_size()), "pair-counts")
    known = _most_frequent(counts, known_pairs)
    shared = spark.sparkContext.broadcast([known[name].to_numpy() for name in ("pair", "documents", "best")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, documents, best = shared.value
        for batch in batches:
            lists = batch["pairs"]
            values, times = lists.flatten().to_numpy(), batch["times"].flatten().to_numpy()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            place = np.searchsorted(pair, values)
            found = place < len(pair)
            found[found] = pair[place[found]] == values[found]
            at, sure = place[found], times[found]
            sums = [np.bincount(row[found], weights, len(lists)).astype(np.int64) for weights in (sure * documents[at], sure * best[at])]
            offsets = pa.array(np.searchsorted(row[~found], np.arange(len(lists) + 1)), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~found], pa.int64())) for x in (values, times)]
            yield pa.RecordBatch.from_arrays([batch["__row"], *map(pa.array, sums), *rest], ["__weighed", "sum", "best", "pairs", "times"])

    weighed = staged(
        rows.select("__row", "pairs", "times").mapInArrow(weigh, "__weighed long, sum long, best long, pairs array<long>, times array<long>"), "link-weights"
    )
    rare = weighed.select("__weighed", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "links")).join(counts, "pair")
    sums = [F.sum("sum").alias("count_sum"), F.sum("best").alias("n_best")]
    rare = rare.select("__weighed", (F.col("links") * F.col("documents")).alias("sum"), (F.col("links") * F.col("best").cast("long")).alias("best"))
    totals = weighed.select("__weighed", "sum", "best").unionByName(rare).groupBy("__weighed").agg(*sums)
    return rows.join(totals, F.col("__row") == F.col("__weighed")).drop("__row", "__weighed", "pairs", "times")
