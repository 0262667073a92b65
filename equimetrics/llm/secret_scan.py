"""Find credentials in every version of every file, scanning each distinct content once.

A ledger remembers the findings per content digest and rule version.  A run scans only contents
the ledger has not seen under the current rules, and joins findings back to all rows that hold
the content, however many paths and revisions share it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimetrics.llm.ledger import version_of, with_results

# A private key reaches to its END line.  Without one it ends with the key text: encryption headers,
# long base64 chunks and a short last line, with line breaks as they are or escaped.
LINE_BREAK = r"(?:\s|\\[nr])++"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{LINE_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{LINE_BREAK}[A-Za-z0-9+/=]{{16,}}+)++(?:(?:[\r\n]|\\[nr])++[A-Za-z0-9+/]++=*+(?=[\x20\t]*(?:[\r\n\\\"']|\Z)))?)?)"
)
# Where a header has no payload and signature behind it, it is matched without the group and so not
# reported.  No part of a text is then tried again from each of its hyphens.
WEB_TOKEN = r"\beyJ[A-Za-z0-9_-]{8,}+(\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+)?"

# (kind, pattern, group that must be long enough, its least length, strings one of which a match contains)
RULES = [
    (
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        ("passw", "secret", "token", "api"),
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    ("hex", r"[0-9a-f]{24,}", 0, 24, ()),
    ("private_key", PRIVATE_KEY, 0, 1, ("private key-----",)),
    ("forge_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}+", 0, 40, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    ("web_token", WEB_TOKEN, 1, 1, ("eyj",)),
]
BASE_KINDS = ("assign", "access", "hex")
KINDS = tuple(rule[0] for rule in RULES)

FINDINGS = T.StructType(
    [
        T.StructField(
            "findings",
            T.ArrayType(
                T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
            ),
        )
    ]
)


def find_secrets(text: str, compiled: list) -> list[dict]:
    """All findings by start, then by the order of the rules; positions are code points, end exclusive."""
    lowered = text.encode().lower()
    found = [
        (match.start(), order, match.end(), kind)
        for order, (kind, pattern, group, least, hints) in enumerate(compiled)
        if not hints or any(hint in lowered for hint in hints)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def scan_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules: list = RULES) -> DataFrame:
    """Per row: id and ``findings``, an array of (kind, start, end) in text order.

    ``ledger`` is a folder that every executor can reach.  A null text counts as empty and has no
    findings; repeated rows share theirs.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(kind, re.compile(pattern), group, least, [h.encode() for h in hints]) for kind, pattern, group, least, hints in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            findings = pa.array([find_secrets(text.as_py(), compiled) for text in batch["text"]], kind)
            yield pa.RecordBatch.from_arrays([batch["digest"], findings], ["digest", "findings"])

    found = with_results(docs, ledger, version_of(repr(rules)), scan, FINDINGS, id_col, text_col)
    return found.select(F.col("id").alias(id_col), "findings")
