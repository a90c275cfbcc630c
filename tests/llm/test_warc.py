"""Archives written and read back, with payloads that hold records of their own."""

import base64
import gzip
import hashlib
import pathlib
from collections import Counter

import pytest

from farebox.llm import warc

# Made-up pages; most hold bytes that look like the beginning of a record.
PAYLOADS = [
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nrest", "\r\nWARC/1.1\r\n",
    "x\r\n\r\nWARC/1.0\r\nContent-Length: 99999\r\n\r\nx", None, "", "plain é", "WARC/1.1\r\n" * 50, "\r\nWARC/1." * 3,
    "z" * 70_000 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" * 2 + "\r\n\r\n", "\r\n", "WARC/1."]
SCHEMA = "page_id long, url string, html string, payload string, file string"


@pytest.fixture(scope="module")
def pages():
    return [(20 * copy + number, "http://x.org/WARC/1.1" if number % 2 else None, html)
            for copy in range(9) for number, html in enumerate(PAYLOADS)]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "new")
    rows = spark.createDataFrame([(*page, "clash", "clash") for page in pages], SCHEMA)
    warc.archive_pages(rows.repartition(2), path, records_in_file=40)
    return path


def check(spark, path, pages):
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    records = warc.read_archives(spark, path)
    payloads = {r.record_id: bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()}
    assert payloads == {f"<urn:page:{page_id}>": html for html, page_id in largest.items()}
    expected = []
    for page_id, _, html in pages:
        data, original = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, *(("response", None) if page_id == original
                                                       else ("revisit", original))))
    assert sorted(map(tuple, warc.archived_pages(records).collect())) == sorted(expected)


def test_false_records_are_payload(spark, archive, pages):
    check(spark, archive, pages)


def test_plain_files_in_many_parts(spark, archive, pages, tmp_path):
    for number, file in enumerate(sorted(pathlib.Path(archive).glob("*.gz"))):
        (tmp_path / f"{number}.warc").write_bytes(gzip.decompress(file.read_bytes()))
    settings = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        check(spark, str(tmp_path), pages)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_pages_without_ids_repeated_pages_and_empty_tables(spark, tmp_path):
    rows = [(None, "u\r\nv", "same", "", ""), (2, "u", "same", "", ""), (2, "u", "same", "", ""), (1, "u", "same", "", "")]
    pages = spark.createDataFrame(rows, SCHEMA)
    warc.archive_pages(pages, str(tmp_path / "a"))
    records = warc.read_archives(spark, str(tmp_path / "a"))
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in warc.archived_pages(records).collect()) == {
        (None, "response", None): 1, (2, "response", None): 2, (1, "revisit", 2): 1}
    assert records.where("target_uri = 'u%0D%0Av'").count() == 1
    warc.archive_pages(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_damaged_and_cut_files(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    good = record.format(3, "one")
    (tmp_path / "a.warc").write_bytes((good + record.format("?", "two") + good).encode())
    (tmp_path / "b.warc").write_bytes((good + good + record.format(900, "cut")).encode())
    (tmp_path / "c.warc").write_bytes(b"no archive" + good.encode())
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert Counter((r.file[-6:], r.record_type, bytes(r.payload)) for r in records) == {
        ("a.warc", "resource", b"one"): 1, ("b.warc", "resource", b"one"): 2}
