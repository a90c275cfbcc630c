"""Tables that go on over many loads, and folders of CSV files; all rows are made up for the tests."""

import gzip
from collections import Counter

import pytest

from farebox.jobs import loads as load_jobs
from farebox.operators.tables import NO_VALUE, Warehouse
from farebox.plans import history, loads
from farebox.session import configure, subfolders
from farebox.sources.trips import month_range, trips


def test_buckets_keep_their_size_while_the_table_grows(spark, small):
    configure(spark)
    wh = Warehouse.for_run(spark, "growing")
    raw, most, buckets = trips(spark, small, "yellow"), 12_000, []
    for month in month_range("2024-01", "2024-12"):
        loads.load_month(wh, "t", raw, "yellow", month, 2, most)
        buckets.append(int(wh.described("t", "Num Buckets")))
    assert buckets[0] == 2 and buckets[-1] >= 8 and buckets == sorted(buckets)
    expected = load_jobs.backfill_year(spark, small)
    assert wh.table("t").exceptAll(expected).isEmpty() and wh.table("t").count() == expected.count()
    # Rows lie where the lookup of a fingerprint expects them, so a repeated load adds nothing.
    before = wh.table("t").count()
    loads.load_month(wh, "t", raw, "yellow", "2024-06", 2, most)
    assert wh.table("t").count() == before


def lookup(spark, **rows):
    return spark.createDataFrame([(key, value) for key, value in rows.items()], "id string, name string")


def versions(wh):
    return Counter((r.id, r.name, str(r.valid_from)[:4], r.valid_to and str(r.valid_to)[:4])
                   for r in wh.table("h").collect())


def test_history_continues_with_each_snapshot(spark, monkeypatch):
    wh = Warehouse.for_run(spark, "history")

    def take(year, **rows):
        history.extend_history(wh, "h", lookup(spark, **rows), "id", ["name"], f"{year}-01-01 00:00:00")

    take(2021, a="x", b=None, gone="g")
    take(2022, a="y", b=None, c="new")
    expected = [("a", "x", "2021", "2022"), ("a", "y", "2022", None), ("b", None, "2021", None),
                ("c", "new", "2022", None), ("gone", "g", "2021", None)]
    assert versions(wh) == Counter(expected)
    take(2022, a="y", b=None, c="new")
    assert versions(wh) == Counter(expected)
    with pytest.raises(ValueError, match="after 2021"):
        take(2021, a="z")
    with pytest.raises(ValueError, match="repeats id"):
        history.extend_history(wh, "h", lookup(spark, a="y").union(lookup(spark, a="z")), "id", ["name"],
                               "2023-01-01 00:00:00")

    # A run lost between its two publications is made good by running it again.
    publish = Warehouse.publish_partitions

    def lost(self, table, folder, values):
        if NO_VALUE in values:
            raise RuntimeError("lost")
        publish(self, table, folder, values)

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "publish_partitions", lost)
        with pytest.raises(RuntimeError, match="lost"):
            take(2023, a="y", b="named", c="new")
    take(2023, a="y", b="named", c="new")
    expected.remove(("b", None, "2021", None))
    assert versions(wh) == Counter(expected + [("b", None, "2021", "2023"), ("b", "named", "2023", None)])


def csv(folder, name, text):
    data = text.encode()
    (folder / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
