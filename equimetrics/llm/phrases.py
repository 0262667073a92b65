"""Phrase mining by Toivonen's method: a sample proposes phrases, full passes count them exactly.

A phrase can only be frequent if the two phrases inside it that lack its last or first word are.  A sample
of the texts proposes which words and shorter phrases may be frequent.  The full pass counts these and
their negative border exactly: every phrase whose two inner phrases were all proposed.  Where a phrase
of the border turns out frequent, longer ones may have been missed, so a further pass counts what the
new finds allow.  It ends when a pass finds nothing new, and then no frequent phrase is missing.

The proposals travel to the tasks as Bloom filters of bounded size.  A false alarm only adds a phrase to
the border.  Tasks count words by numbers within a slice of text and send one row per distinct phrase, so a
frequent phrase never gathers in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equimetrics.llm.staging import staged

SAMPLE_ONE_IN = 8
SAMPLE_COUNT = 2  # occurrences in the sample that propose a phrase
MOST_FILTER_BITS = 1 << 27  # 16 MB
FILTER_BITS_PER_PHRASE = 16
SLICE_BYTES = 1 << 20
UNKNOWN_LANGUAGE = "und"
IN_WORD, BETWEEN_WORDS, BETWEEN_PIECES = 0, 1, 2
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[list(b" \t")] = BETWEEN_WORDS
BYTE_CLASS[list(b".,;:!?\n\x0b\x0c\r")] = BETWEEN_PIECES
M1, M2 = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)
COUNTS = "lang string, size int, phrase string, n long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * M1
    return x ^ (x >> np.uint64(29))


class PhraseFilter:
    """A Bloom filter over phrase hashes with two bits per phrase, both in one 64-bit word."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @staticmethod
    def places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The word of each phrase in a filter of ``size`` words, and its bits there."""
        rest = _mixed(hashes * M2)
        bits = (np.uint64(1) << (rest & np.uint64(63))) | (np.uint64(1) << ((rest >> np.uint64(6)) & np.uint64(63)))
        return (rest >> np.uint64(12)) % np.uint64(size), bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place, bits = self.places(hashes, len(self.words))
        return self.words[place] & bits == bits


def held_by_any(filters: list[PhraseFilter], hashes: np.ndarray) -> np.ndarray:
    return reduce(np.logical_or, [f.holds(hashes) for f in filters], np.zeros(len(hashes), bool))


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), np.uint64, len(words))


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a phrase with one more word."""
    return _mixed(left * M2 + right)


def split_words(text: str) -> tuple[pa.Array, np.ndarray]:
    """The words of a text, A-Z in lower case, and which of them the next word follows in the same piece."""
    data = np.frombuffer(text.encode().lower(), np.uint8)  # on bytes this touches ASCII only
    kind = BYTE_CLASS[data]
    inside = kind == IN_WORD
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = data[inside]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    piece = np.searchsorted(np.flatnonzero(kind == BETWEEN_PIECES), starts)
    return words, piece[:-1] == piece[1:]


def _numbered(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each value's number, the distinct values by number, and how often each occurs."""
    encoded = (values if isinstance(values, pa.Array) else pa.array(values)).dictionary_encode()
    numbers = encoded.indices.to_numpy(zero_copy_only=False)
    return numbers, encoded.dictionary, np.bincount(numbers, minlength=len(encoded.dictionary))


class Counting:
    """What one pass counts: phrases that the newest filter allows and no earlier one did."""

    def __init__(self, filters: list[PhraseFilter], max_words: int, proposing: bool = False) -> None:
        self.filters, self.max_words, self.proposing = filters, max_words, proposing
        self.first_pass = len(filters) <= 1

    def count(self, lang: str, text: str) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """(words per phrase, distinct phrases, their counts); size 0 stands for all words together."""
        words, follows = split_words(text)
        if not len(words):
            return
        number, phrases, counts = _numbered(words)
        if self.first_pass:
            yield 0, pa.array([b""], pa.large_binary()), np.array([len(words)])
            yield 1, phrases, counts
        word_names, word_hash = phrases, word_hashes(lang, phrases.to_pylist())
        hashes, words_at = word_hash, number
        at = np.arange(len(words))  # where the phrases of the present size start
        counted = np.ones(len(phrases), bool)  # which of them an earlier pass counted, or would have
        for size in range(2, self.max_words + 1):
            # A phrase of this size is two overlapping ones that start next to each other.
            pair = np.flatnonzero(np.diff(at) == 1)
            if size == 2:
                pair = pair[follows[at[pair]]]
            now, before = self._allowed(hashes)
            before &= counted
            left, right = number[pair], number[pair + 1]
            allowed = now[left] & now[right]
            pair, left, right = pair[allowed], left[allowed], right[allowed]
            at = at[pair]
            if not len(at):
                return
            last = words_at[at + size - 1]
            number, keys, counts = _numbered(left.astype(np.int64) * len(word_names) + last)
            left_of, last_of = np.divmod(keys.to_numpy(), len(word_names))
            one = np.zeros(len(keys), np.int64)
            one[number] = right  # the same for all occurrences
            counted = before[left_of] & before[one]
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(left_of)), word_names.take(pa.array(last_of)), pa.scalar(b" ", pa.large_binary()))
            hashes = joined_hashes(hashes[left_of], word_hash[last_of])
            yield size, phrases.filter(pa.array(~counted)), counts[~counted]

    def _allowed(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which phrases the filters hold now, and which they held before the newest one came."""
        if self.proposing:
            return np.ones(len(hashes), bool), np.zeros(len(hashes), bool)
        before = held_by_any(self.filters[:-1], hashes)
        return before | self.filters[-1].holds(hashes), before


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
    """The texts of a batch by language, joined to slices of some megabytes; a long text is a slice of its own."""
    texts: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
        text = text.as_py()
        texts.setdefault(lang, []).append(text)
        size[lang] = size.get(lang, 0) + len(text)
        if size[lang] >= SLICE_BYTES:
            yield lang, "\n".join(texts.pop(lang))
            size.pop(lang)
    for lang, some in texts.items():
        yield lang, "\n".join(some)


def count_phrases(texts: DataFrame, filters: list[PhraseFilter], max_words: int, least: int, proposing: bool = False) -> DataFrame:
    """(lang, size, phrase, n) for the phrases of one pass that occur at least ``least`` times, and all words under size 0."""
    shared = texts.sparkSession.sparkContext.broadcast([f.words for f in filters])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counting = Counting([PhraseFilter(words) for words in shared.value], max_words, proposing)
        for batch in batches:
            for lang, text in _slices(batch):
                for size, phrases, counts in counting.count(lang, text):
                    n = len(phrases)
                    columns = [pa.repeat(lang, n), pa.repeat(pa.scalar(size, pa.int32()), n), phrases.cast(pa.large_string()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], ["lang", "size", "phrase", "n"])

    counted = texts.mapInArrow(count, COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("size") == 0))


def _phrase_hashes(batch: pa.RecordBatch) -> np.ndarray:
    out = []
    for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True):
        words = word_hashes(lang, phrase.encode().split(b" "))
        out.append(reduce(joined_hashes, [words[i : i + 1] for i in range(1, len(words))], words[:1]))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def phrase_filter(phrases: DataFrame) -> PhraseFilter:
    """A filter that holds these phrases; it has about 16 bits for each, and 16 MB at most."""
    bits = 64
    while bits < min(MOST_FILTER_BITS, FILTER_BITS_PER_PHRASE * phrases.count()):
        bits *= 2
    size = bits // 64

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, value = PhraseFilter.places(_phrase_hashes(batch), size)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array(value.view(np.int64))], ["place", "bits"])

    filled = phrases.select("lang", "phrase").mapInArrow(places, "place long, bits long").groupBy("place").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    words = np.zeros(size, np.uint64)
    words[filled["place"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return PhraseFilter(words)


def not_held(phrases: DataFrame, filters: list[PhraseFilter]) -> DataFrame:
    """The phrases that no filter holds: border phrases that turned out frequent."""
    shared = phrases.sparkSession.sparkContext.broadcast([f.words for f in filters])

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [PhraseFilter(words) for words in shared.value]
        for batch in batches:
            yield batch.filter(pa.array(~held_by_any(known, _phrase_hashes(batch))))

    return phrases.select("lang", "phrase").mapInArrow(test, "lang string, phrase string")


def frequent_phrases(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, text_col: str = "text", lang_col: str = "lang", sample_one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs at least ``min_count`` times in its language, with its exact count.

    Columns: lang, size (words), phrase (words joined by spaces) and n.  Size 0 has the number of all words.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(sample_one_in)) == 0)
    proposed = staged(count_phrases(sample, [], max_words - 1, SAMPLE_COUNT, proposing=True).where("size > 0"), "proposed-phrases")
    filters = [phrase_filter(proposed)]
    counted = [staged(count_phrases(texts, filters, max_words, min_count), "phrase-counts")]
    while True:
        failed = staged(not_held(counted[-1].where(F.col("size").between(1, max_words - 1)), filters), "border-failures")
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, counted)
        filters = [*filters, phrase_filter(failed)]
        counted.append(staged(count_phrases(texts, filters, max_words, min_count), "phrase-counts"))


def _part(first: Column | int, words: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def scored_phrases(counts: DataFrame, max_words: int = 3, inner_percent: int = 50) -> DataFrame:
    """The phrases that hang together by their weakest cut: (lang, phrase, a, l, r, n, score).

    A phrase with count ``a`` is cut into two parts with counts ``l`` and ``r``; the cut's score is
    ``floor(1000000 * a * a / (l * r))``, and the lowest one counts, of equal ones the first.  Phrases are
    left out if a longer one that contains them has at least ``inner_percent`` percent of their count.
    """
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    parts = counts.where(F.col("size").between(1, max_words - 1)).select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", _part(1, F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.col("size") - F.col("k")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts, (F.col("lang") == F.col("of")) & (F.col(side) == F.col("part"))).drop("of", "part", side).withColumnRenamed("part_n", count)
    exact = {name: f"cast({name} AS decimal(15, 0))" for name in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000BD) div ({exact['l']} * {exact['r']})")
    weakest = cuts.withColumn("score", score).groupBy("lang", "size", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1)))
    containing = phrases.where("size > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    whole = weakest.join(containing, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inner_percent * F.col("a"), F.lit(True)))
    totals = counts.where("size = 0").select("lang", "n")
    return whole.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(scored: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` phrases of each language by score, then count, then phrase, with their rank from 1.

    Each of many parts of a language is cut to its own first ones before they meet.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    rank = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    first = scored.withColumn("part", part).withColumn("rank", rank).where(F.col("rank") <= limit)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= limit).drop("part")


def mine_phrases(
    docs: DataFrame, limit: int = 2000, min_count: int = 10, max_words: int = 3, text_col: str = "text", lang_col: str = "lang", sample_one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Phrases have 2 to ``max_words`` words, do not cross punctuation or line breaks and are counted with
    A-Z in lower case, overlapping occurrences included.  Null and empty texts have none, and texts
    without a language count as ``und``.
    """
    counts = frequent_phrases(docs, min_count, max_words, text_col, lang_col, sample_one_in)
    best = top_phrases(scored_phrases(counts, max_words), limit)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
