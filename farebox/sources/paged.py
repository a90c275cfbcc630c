"""Paged JSON resources: REST endpoints that return a JSON array per page and an
empty array after the last page, with no total given.

``fetch_pages`` downloads a resource on the executors, in ranges of pages that double in
length until one holds an empty page; ``PagedJsonSource`` is the data source behind it.
``records_of_pages`` turns landed page bodies (one row per page) into one row per record, and
``land_records`` gives them inferred types and snake_case names.
"""

from __future__ import annotations

import json
import re
import urllib.request
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from farebox.session import path_exists, subfolders


def snake_case(name: str) -> str:
    """``PULocationID`` -> ``pu_location_id``, ``Payment_Type`` -> ``payment_type``."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z\d])([A-Z])", r"\1_\2", s)
    return re.sub(r"_+", "_", s).lower()


def http_fetcher(endpoint: str, page_param: str = "page", timeout: float = 60.0) -> Callable[[int], list]:
    """Fetch one page as a list of records.  ``endpoint`` is either a URL that gets
    ``?page=N`` appended, or a template with ``{page}`` (any scheme urllib reads,
    including ``file://`` for pages saved to shared storage)."""

    def fetch(page: int) -> list:
        if "{page}" in endpoint:
            url = endpoint.format(page=page)
        else:
            url = f"{endpoint}{'&' if '?' in endpoint else '?'}{page_param}={page}"
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    return fetch


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("paged_json")`` available in this session."""
    spark.dataSource.register(PagedJsonSource)


class _PageRange(InputPartition):
    def __init__(self, start: int, stop: int):
        super().__init__((start, stop))
        self.start, self.stop = start, stop


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        first = int(self.options.get("first", 1))
        stop = int(self.options["stop"])
        per = int(self.options.get("pages_per_partition", 10))
        return [_PageRange(p, min(p + per, stop)) for p in range(first, stop, per)]

    def read(self, partition):
        fetch = http_fetcher(self.options["endpoint"], self.options.get("page_param", "page"))
        for page in range(partition.start, partition.stop):
            records = fetch(page)
            for record in records:
                yield (page, json.dumps(record))
            if not records:
                # Later pages do not count, so this task asks for none of them.
                yield (page, None)
                return


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json").option("endpoint", url)`` with ``first``, ``stop`` (the
    page after the last one), ``page_param`` and ``pages_per_partition``.  Rows are
    ``(page, record)`` with the record's JSON text; an empty page gives one row without a record."""

    @classmethod
    def name(cls):
        return "paged_json"

    def schema(self):
        return "page int, record string"

    def reader(self, schema: StructType):
        return _PagedReader(dict(self.options))


def fetch_pages(spark: SparkSession, endpoint: str, path: str, first: int = 1, first_range: int = 16,
                longest_range: int = 100_000, page_param: str = "page") -> DataFrame:
    """Download a paged resource into the folder ``path`` and return its records: (page, record).

    Executors fetch ranges of pages, each twice as long as the one before; the driver sees no page,
    only the number of the first empty one.  Each range is kept once it is complete.  A later call
    with the same folder goes on where the last one ended, whether that was interrupted or the
    resource has grown since: from the first page that was empty or is still missing.
    """
    register(spark)
    tasks = spark.sparkContext.defaultParallelism
    at, size, ended = first, first_range, False
    kept: list[tuple[str, int, int]] = []  # folder, its first page, the page after its last full one
    for name in sorted(subfolders(spark, path), key=lambda name: int(name.split("-")[1])):
        folder, start, stop = f"{path}/{name}", *map(int, name.split("-")[1:3])
        if start == at and path_exists(spark, f"{folder}/_SUCCESS"):
            at = _first_empty(spark, folder) or stop
            if at > start:
                kept.append((folder, start, at))
    while not ended:
        stop = at + size
        # The last part keeps the folders of an interrupted and a complete run apart.
        folder = f"{path}/pages-{at}-{stop}-{uuid.uuid4().hex[:8]}"
        (spark.read.format("paged_json").options(endpoint=endpoint, page_param=page_param, first=at, stop=stop,
                                                 pages_per_partition=-(-size // tasks)).load()
         .write.parquet(folder))
        empty = _first_empty(spark, folder)
        kept.append((folder, at, empty or stop))
        at, size, ended = stop, min(size * 2, longest_range), empty is not None
    records = None
    for folder, start, end in kept:
        rows = spark.read.schema("page int, record string").parquet(folder).where(
            F.col("page").between(start, end - 1) & F.col("record").isNotNull())
        records = records.union(rows) if records else rows
    return records


def _first_empty(spark: SparkSession, folder: str) -> int | None:
    rows = spark.read.schema("page int, record string").parquet(folder)
    return rows.where("record is null").agg(F.min("page")).first()[0]


def records_of_pages(pages: DataFrame, first: int = 1) -> DataFrame:
    """One row per record of a resource's pages, read from ``first`` up to (not
    including) the first page whose body is an empty array; later pages are
    ignored.  Records keep their JSON text; repeats across pages are kept."""
    stops = pages.where(F.json_array_length("body") == 0).groupBy("resource").agg(F.min("page").alias("_stop"))
    kept = pages.where(F.col("page") >= first).join(stops, "resource", "left").where(
        F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))
    )
    records = F.from_json(F.col("body"), "array<string>")
    return kept.select("resource", "page", F.posexplode(records).alias("position", "record"))


def land_records(spark: SparkSession, records: DataFrame, path: str, expected: StructType | None = None) -> DataFrame:
    """Write record texts as JSON lines and read them back with inferred types:
    integers as bigint, other numbers as double, times as text, missing fields as
    NULL.  Columns take snake_case names, ordered as in the first record with
    fields seen only later appended by name.  Columns of ``expected`` come first,
    with its types, even when no record carries them."""
    records.select("record").write.mode("errorifexists").text(path)
    data = spark.read.json(path)
    first = records.orderBy("resource", "page", "position").select(F.json_object_keys("record")).first()
    order = list(first[0]) if first and first[0] else []
    names = [c for c in order if c in data.columns] + sorted(c for c in data.columns if c not in order)
    landed = data.select(*[F.col(f"`{c}`").alias(snake_case(c)) for c in names])
    if expected is None:
        return landed
    fixed = [
        (F.col(f.name) if f.name in landed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in expected.fields
    ]
    return landed.select(*fixed, *[c for c in landed.columns if c not in expected.names])
