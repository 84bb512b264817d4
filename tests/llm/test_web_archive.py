"""Pages come back from an archive as they were.  All pages here are made up for the tests."""

from __future__ import annotations

import base64
import glob
import hashlib
import re

import pytest
from pyspark.errors import PySparkException

from candlewick.llm import web_archive

PAGES = [
    (5, "http://a.example/x", "<p>one</p>"), (3, "http://b.example/", "<p>one</p>"), (9, None, "<p>one</p>"), (None, "http://c.example/", "<p>one</p>"),
    (4, "http://d.example/a\r\nWARC-Type: forged", "é\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", None), (7, "u", ""), (8, "u", "long " * 100_000), (None, "u", "alone"), (10, "", "x"), (11, "u", "x"), (11, "u", "x"),
]


def parsed(data: bytes) -> list[tuple[dict, bytes]]:
    """The records of a WARC file: header fields and block, cut by the stated lengths alone."""
    out = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1"
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert rest[length : length + 4] == b"\r\n\r\n"
        out.append((fields, rest[:length]))
        data = rest[length + 4 :]
    return out


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive") / "pages")
    pages = spark.createDataFrame([(*page, "x", "y") for page in PAGES], "page_id long, url string, html string, digest string, payload string")
    web_archive.write_archive(pages.repartition(4), folder)
    return folder


def test_each_payload_is_stored_once(spark, archive):
    stored = [bytes(row["payload"]) for row in web_archive.stored_payloads(spark, archive).collect()]
    assert sorted(stored) == sorted({(html or "").encode() for _, _, html in PAGES})


def test_records_come_back_whole(spark, archive):
    found = []
    for row in web_archive.read_records(spark, archive).collect():
        fields = dict(line.split(": ", 1) for line in row["header"].split("\r\n")[1:-2])
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
        found.append((fields["WARC-Record-ID"], fields.get("WARC-Target-URI"), bytes(row["payload"]).decode()))
    address = lambda url: url and url.replace("\r\n", "%0D%0A")
    text = lambda values: sorted(map(repr, values))
    assert text(found) == text((f"<urn:page:{'unknown' if page is None else page}>", address(url), html or "") for page, url, html in PAGES)


def test_warc_files_hold_responses_and_revisits(spark, archive, tmp_path):
    web_archive.write_warc(spark, archive, str(tmp_path / "warc"))
    records = [record for name in glob.glob(str(tmp_path / "warc" / "part-*")) for record in parsed(open(name, "rb").read())]
    assert len(records) == len(PAGES)
    kinds = {}
    for fields, block in records:
        http, _, payload = block.partition(b"\r\n\r\n")
        page = re.fullmatch("<urn:page:(.+)>", fields["WARC-Record-ID"])[1]
        kinds.setdefault(page, set()).add((fields["WARC-Type"], fields.get("WARC-Refers-To")))
        if fields["WARC-Type"] == "response":
            assert int(re.search(rb"Content-Length: (\d+)", http)[1]) == len(payload)
        else:
            assert payload == b"" and "WARC-Profile" in fields
    response = {("response", None)}
    assert kinds == {
        "3": response, "5": {("revisit", "<urn:page:3>")}, "9": {("revisit", "<urn:page:3>")}, "4": response, "6": response, "7": {("revisit", "<urn:page:6>")},
        "8": response, "10": response, "11": {("revisit", "<urn:page:10>")}, "unknown": {("revisit", "<urn:page:3>"), *response},
    }


def test_small_payloads_are_all_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "small"), least_bytes=3)
    rows = web_archive.read_records(spark, str(tmp_path / "small")).select(web_archive.field("header", "WARC-Type").alias("kind")).collect()
    assert sorted(row["kind"] for row in rows) == ["response"] * 3 + ["revisit"]


def test_damaged_payloads_are_an_error(spark, tmp_path):
    folder = str(tmp_path / "damaged")
    spark.createDataFrame([(bytearray(32), bytearray(b"x"))], "digest binary, payload binary").write.parquet(f"{folder}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        web_archive.stored_payloads(spark, folder).collect()


def test_archive_of_no_pages(spark, tmp_path):
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert web_archive.read_records(spark, str(tmp_path / "none")).count() == 0


def test_listed_pages_carry_digests(spark, tmp_path):
    rows = [(page, url, html) for page, url, html in PAGES[:8] if page is not None]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    first = {}
    for page, _, html in sorted(rows, key=lambda row: row[0]):
        first.setdefault(html or "", page)
    want = set()
    for page, _, html in rows:
        data, head = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.add((page, len(data), digest, "response" if page == head else "revisit", None if page == head else head))
    assert {tuple(row) for row in web_archive.archived_pages(spark, str(tmp_path)).collect()} == want
