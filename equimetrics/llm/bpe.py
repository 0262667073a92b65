"""BPE by automaton: merges compiled into a deterministic automaton over tokens.

A BPE vocabulary applies its merges in order.  The automaton accepts exactly the token sequences
that this produces.  It starts with one state that every base symbol leads back to.  Each merge
(u, v) then adds a gadget: where u can be read, the merged token can be read too and leads to
where v leads, and u itself now leads to a copy of its state from which v cannot be read.

A copy differs from its original by one arc.  So a state is known by the token that leads to it
and by the number of merges compiled so far, and the whole automaton fits a table of the arcs taken
away, each with the merge that took it.  Arcs that come up are resolved once and then looked up.

Every prefix of a word has exactly one accepted tokenization, so encoding walks the word once and
keeps one arc per position.  Decoding emits the labels of the arcs.  This holds for vocabularies
whose merges build on earlier merges only, as trained ones do, with or without word-end marks.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics.llm.token_counts import byte_characters

BASE = -1
START = -1  # the state before a word's first token
END = "\n"  # stands for the word-end mark; no token holds a line break
# Each task starts with empty caches and leaves none behind.
CACHED_STRINGS = 100_000
CACHED_TRANSITIONS = 250_000
# White space that separates words; Python's str.split() also splits at these four separators.
OTHER_SEPARATORS = re.compile("[\x1c-\x1f]")
CHUNK = re.compile(r"(?:\S|[\x1c-\x1f])+")


class MergeAutomaton:
    """Accepts the token sequences that applying ``merges`` in order can give."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = "") -> None:
        self.word_end = word_end
        self.label = {token_id: token for token, token_id in vocab.items()}
        self.made_by = dict.fromkeys(vocab.values(), BASE)  # the merge that makes a token
        self.parts: dict[int, tuple[int, int]] = {}
        self.taken_away: dict[tuple[int, int], int] = {}  # (token before, token): the merge that removed the arc
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, vocab[left], vocab[right], vocab[left + right])
        self.transitions = _Transitions(self)
        # The word-end mark counts as one character, so that no token can end within it.
        names = {token_id: token[: -len(word_end)] + END if word_end and token.endswith(word_end) else token for token, token_id in vocab.items()}
        self.length = {token_id: len(name) for token_id, name in names.items()}
        ids = {name: token_id for token_id, name in names.items()}
        self.longest: dict[str, int | None] = {}  # by beginning of a token: the longest token in it
        self.shorter: dict[int, int | None] = {}  # the next shorter token that a token begins with
        for name in sorted(ids, key=len):
            inner = None
            for end in range(1, len(name)):
                inner = ids.get(name[:end], inner)
                self.longest.setdefault(name[:end], inner)
            self.longest[name] = ids[name]
            self.shorter[ids[name]] = inner
        self.symbols = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)  # reads as far as any token goes
        for name in ids:
            self.symbols.add_word(name)
        self.reach = max(map(len, ids), default=0)

    def _add_gadget(self, rank: int, left: int, right: int, merged: int) -> None:
        self.made_by[merged], self.parts[merged] = rank, (left, right)
        self.taken_away[left, right] = rank

    def has_arc(self, before: int, token: int) -> bool:
        """Whether ``token`` can be read in the state that ``before`` leads to."""
        compiled = len(self.taken_away)  # the state is the one that this many merges had made
        while self.taken_away.get((before, token), compiled) >= compiled:
            state_made, arc_made = self.made_by[before], self.made_by[token]
            if state_made == arc_made == BASE:
                return True
            if arc_made > state_made:  # the arc was added where its left part could be read
                token, compiled = self.parts[token][0], min(compiled, arc_made + 1)
            else:  # the state was then that of its right part
                before, compiled = self.parts[before][1], min(compiled, state_made)
        return False

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one pre-split word; the word-end mark belongs to its last symbol.

        Takes the longest arc first and steps back where a position leads nowhere.  A position that
        led nowhere once is never tried again, so the walk stays linear.
        """
        text = word + END if self.word_end else word
        size, longest, shorter, length = len(text), self.longest, self.shorter, self.length
        transitions, readable, reach = self.transitions, self.symbols.longest_prefix, self.reach
        tokens = [START]
        before = START
        nowhere: set[int] = set()
        at = 0
        while at < size:
            rest = text[at : at + reach]
            token = transitions[before, longest.get(rest[: readable(rest)])]
            while token is None or (nowhere and at + length[token] in nowhere):
                if token is None:
                    if before == START:
                        raise ValueError(f"the vocabulary has no symbol for a part of {word[:40]!r}")
                    nowhere.add(at)
                    token = tokens.pop()
                    at -= length[token]
                    before = tokens[-1]
                token = transitions[before, shorter[token]]
            tokens.append(token)
            before = token
            at += length[token]
        return tokens[1:]


class _Transitions(dict):
    """By state and longest token ahead: the longest arc that the state has there, or None."""

    def __init__(self, automaton: MergeAutomaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, step: tuple[int, int | None]) -> int | None:
        before, token = step
        while token is not None and before != START and not self.automaton.has_arc(before, token):
            token = self.automaton.shorter[token]
        if len(self) >= CACHED_TRANSITIONS:
            self.clear()
        self[step] = token
        return token


BYTE_NAMES = {byte: character for character, byte in byte_characters().items()}
# How lower-case word vocabularies split a text, and the same for lower-case Latin-1 text.
LOWER_CASE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS, NUMBERS, SPACE = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_WORD = re.compile(f"[{LETTERS}]+|[{NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^{SPACE}{LETTERS}{NUMBERS}]+")


class _Packed(dict):
    """Packed token ids by string, filled by ``encode`` as strings come up.

    When it is full, what it holds becomes the older half, and only strings that come up again move on.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, string: str) -> bytes:
        if len(self) >= CACHED_STRINGS:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(string) or self.encode(string)
        if len(string) <= 100:
            self[string] = packed
        return packed


class Codec:
    """Encodes and decodes texts as the tokenizers library does with the same vocabulary file.

    The file must split words at white space at least.  The library's own normalizer and word
    splitter prepare each new chunk; the automaton does the rest.
    """

    def __init__(self, spec_text: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(spec_text)
        model = spec["model"]
        if spec.get("decoder"):
            raise ValueError("vocabularies with a decoder of their own are not supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        library = Tokenizer.from_str(json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}))
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.labels = self.automaton.label | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special_string = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.packed = {token_id: token_id.to_bytes(4, "little") for token_id in self.automaton.label}
        self.chunks = _Packed(lambda chunk: b"".join([self.encode_word(word) for word, _ in self.split(self.normalize(chunk))]))
        self.latin_words = _Packed(lambda word: self.encode_word(word.translate(self.byte_names)))
        splitter = spec["pre_tokenizer"]["pretokenizers"][0] if spec["pre_tokenizer"].get("pretokenizers") else {}
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.plain_words = steps == ["NFC", "Replace", "Lowercase"] and splitter.get("pattern", {}).get("Regex") == LOWER_CASE_SPLIT
        self.byte_names = {c: "".join(BYTE_NAMES[b] for b in chr(c).encode()) for c in range(256)}

    def forget(self) -> None:
        """Drop what was cached for the texts read so far; the vocabulary stays."""
        for cache in (self.chunks, self.latin_words):
            cache.clear()
            cache.older = {}
        self.automaton.transitions.clear()

    def encode_word(self, word: str) -> bytes:
        """The packed ids of one word in byte-level characters."""
        return b"".join([self.packed[token] for token in self.automaton.encode_word(word)])

    def encode_plain(self, text: str) -> bytes:
        """The packed ids of a text without special strings."""
        if self.plain_words and (text.isascii() or max(text) < "\u0100"):
            return b"".join(map(self.latin_words.__getitem__, LATIN_WORD.findall(text.lower())))  # needs no general rules
        chunks = CHUNK.findall(text) if OTHER_SEPARATORS.search(text) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if not any(s in text for s in self.special):
            return self.encode_plain(text)
        return b"".join([self.special.get(part) or self.encode_plain(part) for part in self.special_string.split(text)])

    def decode(self, packed: bytes) -> str:
        """The labels of the ids' arcs, special tokens included."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def load_codec(spec_text: str) -> Codec:
    return Codec(spec_text)


def _read(vocabulary: str) -> str:
    with open(vocabulary, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", packed_col: str = "token_ids") -> DataFrame:
    """The documents with their token ids packed as little-endian unsigned 32-bit integers (binary).

    ``vocabulary`` is a ``.json`` file that the Spark driver can open.  No special tokens are added;
    their strings inside a text become special tokens.  A null text counts as empty.
    """
    spec = _read(vocabulary)

    @F.pandas_udf(T.BinaryType())
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_codec(spec)
        for texts in batches:
            yield texts.fillna("").map(codec.encode)
        codec.forget()

    return docs.withColumn(packed_col, encode(F.col(text_col)))


def decode_tokens(encoded: DataFrame, vocabulary: str, packed_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """The inverse column: the text that the packed token ids stand for.  Null ids give an empty text."""
    spec = _read(vocabulary)

    @F.pandas_udf(T.StringType())
    def decode(ids):
        return ids.map(lambda packed: load_codec(spec).decode(packed or b""))

    return encoded.withColumn(text_col, decode(F.col(packed_col)))
