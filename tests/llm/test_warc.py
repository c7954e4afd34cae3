import base64
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from boardtrend.llm.warc import read_archive, write_archive


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    rows = [(5, "http://a.test/", "<p>é</p>"), (2, "http://b.test/\r\nX: y", "<p>é</p>"), (9, None, None), (7, "u", ""), (8, "u", "abc"), (3, "u", "abc"), (8, "u", "abc")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as header", "2 as payload")
    write_archive(pages, f"{tmp_path}/archive", least)
    records = read_archive(spark, f"{tmp_path}/archive").collect()
    assert len(records) == len(rows)
    first = {}
    for page_id, _, html in sorted(rows):
        first.setdefault(html or "", page_id)
    for row in records:
        html = next(html for page_id, _, html in rows if page_id == row["page_id"]) or ""
        payload = html.encode()
        revisit = len(payload) >= least and first[html] != row["page_id"]
        assert (row["record_type"], row["refers_to"]) == (("revisit", first[html]) if revisit else ("response", None))
        assert row["payload"] == payload and row["payload_bytes"] == len(payload) and row["verified"]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, body = bytes(row["record"]).split(b"\r\n\r\n", 1)
        assert body == (b"" if revisit else payload) + b"\r\n\r\n"
        assert head.startswith(b"WARC/1.1\r\n") and f"Content-Length: {0 if revisit else len(payload)}".encode() in head
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3


def test_headers_that_every_record_needs(spark, tmp_path):
    """Made-up pages, the last without a time of its own."""
    rows = [(1, "u", "a", "2026-09-09 01:02:03"), (2, "u", "a", "2026-09-10 00:00:00"), (3, "u", "b", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, fetched string")
    write_archive(pages, f"{tmp_path}/archive", captured_at=F.to_timestamp("fetched"))
    heads = {row["page_id"]: bytes(row["record"]).split(b"\r\n\r\n")[0].decode() for row in read_archive(spark, f"{tmp_path}/archive").collect()}
    for head in heads.values():
        for name in ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"):
            assert len(re.findall(rf"\r\n{name}: \S+", head)) == 1
    assert "WARC-Date: 2026-09-09T01:02:03Z" in heads[1] and "WARC-Date: 2026-09-10T00:00:00Z" in heads[2]
    assert re.search(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", heads[3])
    assert ["Content-Type: text/html" in heads[page] for page in (1, 2, 3)] == [True, False, True]


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archive")
    assert read_archive(spark, f"{tmp_path}/archive").count() == 0
