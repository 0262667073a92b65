"""WARC archives: a writer that stores repeated payloads once, and a reader that splits files.

An archive is a series of gzip members with one record each, so reading can start anywhere: a
task scans its byte range for the gzip magic, takes a member as a record only if it decodes to a
WARC header, and reads every record that starts inside the range to its end.  A record therefore
belongs to exactly one task, wherever the ranges are cut.

Files are opened through Arrow's file systems, so local and shared folders, S3, GCS and HDFS work.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
MOST_TASKS = 10_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 1000) -> DataFrame:
    """The rows with ``refers_to``: the largest id among rows with an equal payload, null for that row itself.

    Payloads shorter than ``least_bytes`` and those that occur once refer to nothing.  Rows with a null
    id refer to the largest id.
    """
    columns = [c for c in pages.columns if c != "refers_to"]
    long = F.coalesce(F.octet_length(payload_col) >= least_bytes, F.lit(False))
    same = pages.where(long).select(F.col(id_col).alias("id"), F.sha2(F.col(payload_col), 256).alias("__same"))
    repeated = same.groupBy("__same").agg(F.max("id").alias("__stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col(id_col).eqNullSafe(F.col("__stored")), F.col("__stored")).alias("refers_to")
    compared = pages.where(long).join(repeated, F.sha2(F.col(payload_col), 256) == F.col("__same"), "left").select(*columns, refers_to)
    # Short payloads refer to nothing and take no part in the shuffle.
    return compared.union(pages.where(~long).select(*columns, F.lit(None).cast(pages.schema[id_col].dataType).alias("refers_to")))


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(text: str | None) -> str:
    return " ".join((text or "").split())


def record_member(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the record holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_one_line(uri)}",
        f"WARC-Payload-Digest: {_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> int:
    """Write rows of (record_id, target_uri, payload, refers_to) as ``.warc.gz`` files; returns how many records.

    Each task writes one file under a hidden name and renames it when complete, so a task that is run
    again replaces its own file.  ``refers_to`` is the id of the record that holds the payload, or null.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        part, n = f"{root}/.part-{task.partitionId():05d}-{task.taskAttemptId()}", 0
        with system.open_output_stream(part) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(record_member(row["record_id"], row["target_uri"], date, row["payload"] or b"", row["refers_to"]))
                    n += 1
        system.move(part, f"{root}/part-{task.partitionId():05d}.warc.gz")
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    rows = records.select("record_id", "target_uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return rows.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


class _Window:
    """Bytes of an open file from a moving position on, fetched as needed."""

    def __init__(self, file: pa.NativeFile, size: int) -> None:
        self.file, self.size, self.start, self.data = file, size, 0, b""

    def at(self, position: int, length: int) -> bytes:
        """At most ``length`` bytes from ``position`` on; fewer at the end of what was fetched, none at the file's end."""
        if not self.start <= position < self.start + len(self.data) or position + length > self.start + len(self.data) < self.size:
            self.file.seek(position)
            self.start, self.data = position, self.file.read(max(READ_BYTES, length))
        return self.data[position - self.start : position - self.start + length]


def _parse(content: bytes) -> dict | None:
    """A record's fields, or None for records that hold no page (warcinfo, request, metadata)."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size, payload = int(sizes[0]) if sizes else None, None
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if "warc-payload-digest" in fields else None
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _member(window: _Window, position: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``position`` and where it ends, or None if it is no WARC record."""
    unpack, content = zlib.decompressobj(31), []
    at = position
    try:
        while not unpack.eof:
            data = window.at(at, READ_BYTES // 16)
            if not data:
                return None
            content.append(unpack.decompress(data))
            at += len(data)
            if len(content) == 1 and not content[0].startswith(b"WARC/"[: len(content[0])]):
                return None
    except zlib.error:
        return None
    whole = b"".join(content)
    return (whole, at - len(unpack.unused_data)) if whole.startswith(b"WARC/") else None


def records_between(file: pa.NativeFile, size: int, start: int, end: int) -> Iterator[dict]:
    """The page records whose gzip member starts at a byte from ``start`` up to ``end``."""
    window, position = _Window(file, size), start
    while position < end:
        data = window.at(position, READ_BYTES // 16)
        found = data.find(GZIP_MAGIC)
        if found < 0:
            if len(data) < len(GZIP_MAGIC):
                return
            position += len(data) - len(GZIP_MAGIC) + 1
            continue
        position += found
        if position >= end:
            return
        member = _member(window, position)
        if member is None:
            position += 1
            continue
        content, position = member
        record = _parse(content)
        if record:
            yield record


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The response and revisit records of all ``.warc.gz`` files under ``path``.

    Size and digest (lower-case hex SHA-1) are those of the full payload; for a revisit they come from
    its header, and its payload is null.  No files give an empty result.  A stored payload that is
    itself an uncompressible WARC archive could be mistaken for records.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").load(path)
    splits = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    tasks = min(max(splits.count(), 1), MOST_TASKS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORD.split(", "))])
        for batch in batches:
            for split in batch.to_pylist():
                system, name = fs.FileSystem.from_uri(split["path"])
                with system.open_input_file(name) as file:
                    rows, held = [], 0
                    for record in records_between(file, split["length"], split["start"], min(split["start"] + split_bytes, split["length"])):
                        rows.append(record)
                        held += record["payload_bytes"] or 0
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(tasks).mapInArrow(read, RECORD)
