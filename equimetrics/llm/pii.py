"""Personal data: fixed formats as seeds, and contexts learned from them that reveal more.

E-mail and IP addresses, card and phone numbers are found by format.  They are the seeds: the
words next to a seed on both sides are a lexical pattern, whatever stands between them.  Patterns
and the strings they surround (instances) form a graph.  A pattern is trusted as far as its
instances are known to be personal data.  Strings with digits that no format covers, such as local
account or phone notations, are reported where a trusted pattern surrounds them.

Scoring goes round by round.  What a trusted pattern reveals can help other patterns, but counts for
less than a seed and never for the pattern itself, and a pattern that has few seeds of its own needs
strings that at least two others revealed.  As each step away from the seeds counts for less, trust
runs out after a few rounds, and scoring ends.

Scores are sums per pattern, so frequent contexts are summed before they move.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equimetrics.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
FOUND = "context"
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so these never look at a long run twice.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# A word with a digit, and the words with digits that follow it on the line, as in "0171 234 567".
# It begins where a word begins, so that a long word is looked at once.
NUMBERED = r"(?=[^\x20\x09-\x0D,;]*?[0-9])[^\x20\x09-\x0D,;]++"
NUMBERS = re.compile(rf"(?<![^\x20\x09-\x0D,;]){NUMBERED}(?:(?<![.:!?])[\x20\t]++(?:[-/\u2013][\x20\t]++)?{NUMBERED})*+")
OUTER = re.compile(r"[\W_]*+")
NEIGHBOUR = re.compile(r"\w+")
NEIGHBOUR_CHARACTERS = 60  # how far from a string its neighbours are sought; a longer word is cut there
LEAST_KNOWN = 3  # different known instances a pattern needs
LEAST_TRUST = 0.8  # their share among its different instances
REVEALED = 0.9  # what a revealed string counts for, times the trust of its pattern; a seed counts 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0  # no address begins before this, so no part of the text is looked at twice
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _is_byte(number: str) -> bool:
    digits = number.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_formats(text: str) -> list[tuple[str, int, int]]:
    """All spans by kind in the order of ``KINDS``, then by start; code points, end exclusive."""
    found = [("email", start, end) for start, end in _emails(text)]
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Words and grouped numbers with digits between two positions, without the punctuation around them."""
    for match in NUMBERS.finditer(text, start, end):
        first = OUTER.match(text, *match.span()).end()
        last = match.end()
        while not text[last - 1].isalnum():
            last -= 1
        if text[first - 1 : first] == "(" and first > match.start() and ")" in text[first:last]:
            first -= 1
        if last - first >= 6:
            yield first, last


def mentions(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """The found spans and all other strings with digits, each with its instance and pattern."""
    spans = sorted({(start, end, kind) for kind, start, end in found})
    if DIGIT.search(text):
        done = 0
        for start, end, _ in [*spans, (len(text), len(text), "")]:
            if start > done:
                spans += [(*span, "") for span in _numbers(text, done, start)]
            done = max(done, end)
    out = []
    for start, end, kind in spans:
        before = NEIGHBOUR.findall(text, max(0, start - NEIGHBOUR_CHARACTERS), start)
        after = NEIGHBOUR.search(text, end, end + NEIGHBOUR_CHARACTERS)
        pattern = f"{before[-1].lower() if before else '^'} {after[0].lower() if after else '$'}"
        out.append({"start": start, "end": end, "kind": kind, "pattern": pattern, "instance": text[start:end]})
    return out


SCANNED = (
    "formats array<struct<kind: string, start: int, end: int>>, "
    "mentions array<struct<start: int, end: int, kind: string, pattern: string, instance: string>>"
)


def _trusted_patterns(edges: DataFrame, known: DataFrame) -> DataFrame:
    """(pattern, trust) of the patterns whose instances are known well enough."""
    unseen = ~F.col("seed")
    return (
        edges.join(known, "instance", "left")
        .groupBy("pattern")
        .agg(
            F.count("*").alias("instances"),
            F.count_if("seed").alias("seeds"),
            F.count_if(F.col("seed") | F.col("score").isNotNull()).alias("known"),
            (F.sum(F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))) / F.count("*")).alias("trust"),
            (F.min(F.when(unseen, F.col("source"))) < F.max(F.when(unseen, F.col("source")))).alias("several_sources"),
        )
        .where((F.col("known") >= LEAST_KNOWN) & (F.col("trust") >= LEAST_TRUST) & ((F.col("seeds") >= LEAST_KNOWN) | F.col("several_sources")))
        .select("pattern", "trust")
    )


def trusted_pairs(seen: DataFrame) -> DataFrame:
    """The (pattern, instance) pairs beyond the known formats that trusted patterns reveal.

    ``seen`` has one row per mention: pattern, instance and kind, which is empty for unknown strings.
    """
    edges = staged(seen.groupBy("pattern", "instance").agg(F.max(F.col("kind") != "").alias("seed")), "pattern-graph")
    known = edges.sparkSession.createDataFrame([], "instance string, score double, source string")
    revealed = edges.sparkSession.createDataFrame([], "pattern string, instance string")
    trusted = revealed.select("pattern")
    while True:
        fresh = staged(_trusted_patterns(edges, known).join(trusted, "pattern", "left_anti"), "trusted-patterns")
        if fresh.isEmpty():
            return revealed
        found = staged(edges.where("NOT seed").join(fresh, "pattern"), "revealed-strings")
        best = found.groupBy("instance").agg(F.max(F.struct((REVEALED * F.col("trust")).alias("score"), F.col("pattern").alias("source"))).alias("best"))
        known = staged(known.unionByName(best.select("instance", "best.*").join(known, "instance", "left_anti")), "known-strings")
        revealed = revealed.unionByName(found.select("pattern", "instance"))
        trusted = trusted.unionByName(fresh.select("pattern"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``formats`` (found by format) and ``contexts`` (found by learned patterns).

    Both are arrays of (kind, start, end).  A null or empty text has none.  Repeated rows and null ids
    keep a row each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.int32()
        formats = pa.list_(pa.struct([("kind", pa.string()), ("start", whole), ("end", whole)]))
        words = pa.list_(pa.struct([("start", whole), ("end", whole), ("kind", pa.string()), ("pattern", pa.string()), ("instance", pa.string())]))
        for batch in batches:
            found, seen = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = find_formats(text)
                found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
                seen.append(mentions(text, spans))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, formats), pa.array(seen, words)], ["id", "formats", "mentions"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    scanned = staged(chosen.mapInArrow(scan, f"id {kind}, {SCANNED}").withColumn("row", F.monotonically_increasing_id()), "format-spans")
    seen = scanned.select("row", F.inline("mentions"))
    span = F.struct(F.lit(FOUND).alias("kind"), "start", "end")
    revealed = (
        seen.where("kind = ''").join(trusted_pairs(seen), ["pattern", "instance"]).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("contexts"))
    )
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return scanned.join(revealed, "row", "left").select(F.col("id").alias(id_col), "formats", F.coalesce("contexts", none).alias("contexts"))
