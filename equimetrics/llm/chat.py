"""Chat formatting with any template, locating every turn by rendering prefixes.

The template is a black box from messages to a string.  Rendering one more turn at a time and
comparing consecutive outputs tells which part each turn added.  A template whose output for more
turns does not continue its output for fewer has rewritten history; then the place of earlier
turns cannot be trusted, and the conversation is marked instead of masked.  A second rendering with
a marker in place of the newest text tells where the text itself lies, without its decoration.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict]], str]
MARKER = "turn"
CONTROL = ("[SYSTEM]", "[/SYSTEM]", "[INST]", "[/INST]", "<s>", "</s>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
FORMATTED = "text string, rewritten_at int, turns array<struct<role: string, start: int, end: int>>"


def escape(text: str) -> str:
    r"""Break up control strings with a backslash after their first character; backslashes double."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(messages: list[dict]) -> str:
    """``[INST]`` around user turns, ``</s>`` after assistant turns; texts cannot fake either."""
    parts = ["<s>"]
    for message in messages:
        text = escape(message["content"])
        if message["role"] == "assistant":
            parts.append(f" {text}</s>")
        else:
            mark = "INST" if message["role"] == "user" else "SYSTEM"
            parts.append(f"[{mark}] {text} [/{mark}]")
    return "".join(parts)


def format_conversation(messages: list[dict], template: Template) -> dict:
    """The rendered text with the span of each message's text, or the turn at which the template rewrote history."""
    before, turns = "", []
    for n, message in enumerate(messages, 1):
        text = template(messages[:n])
        if not text.startswith(before):
            return {"text": template(messages), "rewritten_at": n - 1, "turns": []}
        marked = template([*messages[: n - 1], message | {"content": MARKER}])
        start = marked.index(MARKER, len(before))
        end = len(text) - (len(marked) - start - len(MARKER))
        turns.append({"role": message["role"], "start": start, "end": end})
        before = text
    return {"text": before, "rewritten_at": None, "turns": turns}


def format_conversations(turns: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One row per conversation: conv_id, text, rewritten_at (null if all went well), and the turns' text spans.

    ``turns`` has conv_id, turn, role and text.  Turns are put in order, ties by role and then text; a
    null text counts as empty and a null role as user.  Rows with a null conv_id form one conversation.
    Spans are code points, end exclusive.  A conversation becomes one training text, so one task holds it.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        schema = pa.schema([("text", pa.string()), ("rewritten_at", pa.int32()), ("turns", pa.list_(turn))])
        for batch in batches:
            rows = [format_conversation([{"role": m["role"], "content": m["text"]} for m in c.as_py()], template) for c in batch["messages"]]
            done = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *done.columns], ["conv_id", *done.schema.names])

    message = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(render, f"conv_id {kind}, {FORMATTED}")


def text_of(turn: dict, text: str) -> str:
    """The original text of one turn, read back from the formatted conversation."""
    return unescape(text[turn["start"] : turn["end"]])
