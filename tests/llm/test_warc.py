import hashlib
import os

import pytest
from pyspark.sql import functions as F

from equimetrics.llm import warc

PAGES = [(i, f"http://x.example/{i}", os.urandom(200 + 37 * i)) for i in range(60)] + [
    (100, None, b"same" * 300),
    (101, "u\r\nv", b"same" * 300),
    (102, "u", b"same" * 300),
    (103, "u", b"short"),
    (104, "u", b"short"),
    (105, "u", b""),
    (106, "u", None),
    (107, "u", b"\x1f\x8b\x08WARC/1.1\r\n\r\n" * 9000),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, payload binary").repartition(3)
    records = warc.with_revisits(pages, "page_id", "payload").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        "payload",
        F.concat(F.lit("urn:page:"), "refers_to").alias("refers_to"),
    )
    folder = str(tmp_path_factory.mktemp("warc") / "archives")
    assert warc.write_archives(records, folder) == len(PAGES)
    return folder


@pytest.mark.parametrize("split_bytes", [500, 4096, 1 << 20])
def test_every_record_is_read_once_wherever_files_are_split(spark, archives, split_bytes):
    rows = {r.record_id: r for r in warc.read_archives(spark, archives, split_bytes).collect()}
    assert len(rows) == len(PAGES) == warc.read_archives(spark, archives, split_bytes).count()
    for page, _, payload in PAGES:
        r, payload = rows[f"urn:page:{page}"], payload or b""
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page in (100, 101):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:102", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_no_pages(spark, tmp_path):
    records = spark.createDataFrame([], "record_id string, target_uri string, payload binary, refers_to string")
    assert warc.write_archives(records, str(tmp_path / "none")) == 0
    os.makedirs(tmp_path / "none", exist_ok=True)
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
