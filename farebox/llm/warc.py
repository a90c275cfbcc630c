"""Web archives in the WARC format, written and read by many tasks at once.

Any payload may hold the bytes that begin a record.  A reader that starts in the middle of a file
can't tell such a false record from a real one, so each task only notes where the record that may
begin at a place would end.  From the start of a file, its real records follow one another; pointer
jumping along those ends finds them, and whatever it doesn't reach is payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.ranks import PARTS
from farebox.llm.storage import written

# No header field can begin like this, so a record's own header never holds it.
MAGIC = "WARC/1."
BOUNDARY = "\r\n" + MAGIC
BLANK_LINE = "\r\n\r\n"
LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|$)", re.I)
RECORDS_IN_FILE = 50_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(value: Column) -> Column:
    """The SHA-1 digest in base 32, as archives give it."""
    parts = (F.lpad(F.conv(F.substring(F.sha1(value), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """A record up to its last blank line; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit(MAGIC + "1"), *lines, length), F.lit(BLANK_LINE), block)


def archive_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", records_in_file: int = RECORDS_IN_FILE) -> None:
    """Write each page as a record of gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads, the one with the largest id is written whole, as a response; the
    others become revisits that refer to it and hold no payload.  A null payload is empty.  Pages
    without an id are responses, as are repeated rows of the largest id.  A page without an
    address has no target address; line breaks in addresses are percent-encoded.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"),
                        base32_sha1(html).alias("digest"))
    # Copies are dealt over parts, so that a payload shared by very many pages isn't one task's.
    parts = rows.select("id", "digest", F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part"))
    originals = (parts.groupBy("digest", "part").agg(F.max("id").alias("original"))
                 .withColumn("original", F.max("original").over(Window.partitionBy("digest"))))
    # Once written, the list of copies has a known size, and a short one spares a shuffle of payloads.
    copies = written(parts.join(originals, ["digest", "part"]).where("id < original")
                     .select("id", "digest", "original").distinct(), "copies")
    whole = F.col("original").isNull()

    def name(key: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BLANK_LINE))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = _record([
        ("WARC-Type", F.when(whole, "response").otherwise("revisit")),
        ("WARC-Record-ID", F.coalesce(name(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(~whole, name(F.col("original")))),
        ("WARC-Profile", F.when(~whole, SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
    ], F.concat(http, F.when(whole, F.col("html")).otherwise("")))
    (rows.join(copies, ["id", "digest"], "left").select(record.alias("record")).write
     .option("lineSep", BLANK_LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", records_in_file).text(path))


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place where a record may begin, with the text up to the next such place.

    ``span`` is the length that a record has by its header, or null if it has none.  Places are
    gathered in runs in which each record ends where the next begins; ``at`` is the place in the
    run, and runs are numbered within a block, the part of a file that one task reads.
    """
    blocks = spark.read.option("lineSep", BOUNDARY).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, run, at, end = None, 0, 0, None
        for batch in batches:
            columns: dict[str, list] = {"run": [], "at": [], "size": [], "span": [], "text": []}
            for file, block, text in zip(*(batch.column(name) for name in ("file", "block", "text"))):
                text, begins = text.as_py(), True
                if (file, block) != source:
                    source, run, at, end = (file, block), 0, 0, None
                    if block.as_py() == 0:
                        # No line break comes before the first record of a file.
                        begins, text = text.startswith(MAGIC.encode()), text[len(MAGIC):]
                elif at != end:
                    run, at = run + 1, 0
                header = text.find(b"\r\n\r\n")
                length = LENGTH.search(text, 0, header + 2) if begins and header >= 0 else None
                size = len(text) + len(BOUNDARY)
                span = len(MAGIC) + header + 8 + int(length[1]) if length else None
                for name, value in zip(columns, (run, at, size, span, text)):
                    columns[name].append(value)
                end = None if span is None else at + span
                at += size
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"),
                 *(pa.array(values, pa.binary() if name == "text" else pa.int64())
                   for name, values in columns.items())], names=["file", "block", *columns])

    return blocks.mapInArrow(
        measured, "file string, block long, run long, at long, size long, span long, text binary")


def _reached(spark: SparkSession, places: DataFrame) -> DataFrame:
    """All runs, and where the records of their file lead to: (file, block, run, start, entry).

    ``start`` is a run's place in the file and ``entry`` that of its first real record, if any.
    """
    before = Window.partitionBy("file").orderBy("block", "run").rowsBetween(Window.unboundedPreceding, -1)
    runs = written(places.groupBy("file", "block", "run").agg(
        F.sum("size").alias("size"), F.max_by(F.col("at") + F.col("span"), "at").alias("exit")).select(
        "file", "block", "run", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"), "exit"), "runs")
    successors = places.join(runs.drop("exit"), ["file", "block", "run"]).select(
        "file", F.col("start").alias("next"), (F.col("start") + F.col("at")).alias("entry"))
    jumps = written(runs.select("file", "start", (F.col("start") + F.col("exit")).alias("entry"))
                    .join(successors, ["file", "entry"]), "jumps")
    reached = runs.where("start = 0").select("file", "start", F.lit(0).cast("long").alias("entry"))
    while not jumps.isEmpty():
        onward = reached.select("file", "start").join(jumps, ["file", "start"]).select(
            "file", F.col("next").alias("start"), "entry")
        reached = written(reached.union(onward), "reached")
        # Twice as far in the next pass.
        second = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("last"),
                              F.col("entry").alias("last_entry"))
        jumps = written(jumps.join(second, ["file", "next"]).select(
            "file", "start", F.col("last").alias("next"), F.col("last_entry").alias("entry")), "jumps")
    return runs.drop("exit").join(reached, ["file", "start"], "left")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, plain or gzipped.

    Returns file and offset (in the unpacked file), record_type, record_id, target_uri, refers_to,
    payload_digest (as the header gives it), http_header and payload.  The payload of an HTTP
    response is what follows its own header.  A field that a record lacks is null.  Records that
    begin inside a payload are part of it.  A file's records end at the first damaged header, and
    a record that the file's end cuts off is left out.
    """
    lines = written(_candidates(spark, path), "places")
    chain = written(_reached(spark, lines.drop("text")), "chain")
    offset = F.col("start") + F.col("at")
    found = lines.join(chain, ["file", "block", "run"]).select(
        "file", offset.alias("offset"), F.coalesce(offset >= F.col("entry"), F.lit(False)).alias("real"),
        "size", "span", F.col("text").cast("string").alias("text"))
    whole = F.col("real") & (F.col("size") >= F.col("span"))
    # Payloads with false records are in pieces, which follow the real record that they belong to.
    last_real = F.max(F.when(F.col("real"), F.col("offset"))).over(Window.partitionBy("file").orderBy("offset"))
    joined = (found.where(~F.coalesce(whole, F.lit(False))).withColumn("offset_of", last_real)
              .groupBy("file", F.col("offset_of").alias("offset")).agg(
                  F.min_by("span", "offset").alias("span"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", "text"))),
                                           lambda piece: piece["text"]), BOUNDARY).alias("text")))
    return _parsed(found.where(whole).select("file", "offset", "span", "text").union(
        joined.where("offset is not null")))


def _parsed(records: DataFrame) -> DataFrame:
    """Split whole records into header fields, HTTP header and payload."""

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))

    header = F.substring_index("text", BLANK_LINE, 1)
    block = F.substring(F.col("text").cast("binary"), F.octet_length("header") + 5,
                        (F.col("span") - F.octet_length("header") - len(MAGIC) - 8).cast("int"))
    http = F.when(F.coalesce(field("Content-Type"), F.lit("")).startswith("application/http"),
                  F.substring_index(F.col("block").cast("string"), BLANK_LINE, 1))
    payload = F.when(F.col("http_header").isNull(), F.col("block")).otherwise(
        F.substring("block", F.octet_length("http_header") + 5, F.length("block")))
    return (records.withColumn("header", header)
            .where(F.octet_length("text") >= F.col("span") - len(MAGIC) - 4)
            .withColumn("block", block).withColumn("http_header", http)
            .select("file", "offset", field("WARC-Type").alias("record_type"),
                    field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("target_uri"),
                    field("WARC-Refers-To").alias("refers_to"),
                    field("WARC-Payload-Digest").alias("payload_digest"), "http_header",
                    payload.alias("payload")))


def archived_pages(records: DataFrame) -> DataFrame:
    """What the records of archived pages say of each page.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to (a page_id).  The
    digest of a response is computed from its payload; a revisit holds none, so its header's
    digest and length stand for the payload that it shares.  Pages archived without an id have none.
    """

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1), F.lit("")).cast("long")

    revisit = F.col("record_type") == "revisit"
    length = F.regexp_extract("http_header", r"(?im)^Content-Length:[ \t]*(\d+)", 1)
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.nullif(length, F.lit("")).cast("long")).otherwise(F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(
            base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
