"""Revenue corrected by the changes of merges, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators.tables import Warehouse
from farebox.plans import loads, models, totals
from farebox.schemas import MONEY_COLUMNS

SCHEMA = ("trip_id string, pickup_datetime timestamp_ntz, service_type string, pickup_zone string, passenger_count int, "
          "trip_distance decimal(38,9), " + ", ".join(f"{c} decimal(38,9)" for c in MONEY_COLUMNS))


def fact(spark, *rows):
    """Trips given as (id, month, zone, amount, passengers)."""
    return spark.createDataFrame([
        (trip, dt.datetime(2024, month, 5), "Green", zone, passengers, None if amount is None else Decimal(amount),
         *[None if c == "ehail_fee" or amount is None else Decimal(amount) for c in MONEY_COLUMNS])
        for trip, month, zone, amount, passengers in rows], SCHEMA)


def rows_of(frame):
    return sorted(map(str, (r.asDict() for r in frame.select(*sorted(frame.columns)).collect())))


def test_totals_equal_a_full_rebuild_after_every_merge(spark):
    wh = Warehouse.for_run(spark, "totals")
    merges = [
        fact(spark, ("a", 1, "X", "1.10", 1), ("b", 1, None, "0.1", None), ("c", 2, "Y", "-5", 2), ("e", 3, "X", None, None)),
        # b changes its amount, c moves to another zone and leaves its old group empty.
        fact(spark, ("b", 1, None, "0.2", 3), ("c", 2, "Z", "7.35", 2), ("d", 2, "Unknown Zone", "4", 1)),
        fact(spark, ("a", 1, "X", None, None), ("d", 2, None, "4", 1)),
        fact(spark).limit(0),
    ]
    for batch in merges:
        totals.merge_into_revenue(wh, "fact", "totals", batch)
        assert rows_of(totals.zone_revenue(wh.table("totals"))) == rows_of(models.monthly_zone_revenue(wh.table("fact")))
    assert wh.table("totals").where("pickup_zone = 'Y'").isEmpty()


def test_only_touched_months_are_replaced(spark):
    wh = Warehouse.for_run(spark, "totals")
    totals.merge_into_revenue(wh, "fact", "totals", fact(spark, ("a", 1, "X", "1", 1), ("b", 2, "X", "1", 1)))
    files = lambda month: {r[0] for r in wh.table("totals").where(F.month("revenue_month") == month)
                           .select(F.input_file_name()).collect()}
    january, february = files(1), files(2)
    totals.merge_into_revenue(wh, "fact", "totals", fact(spark, ("c", 2, "X", "1", 1)))
    assert files(1) == january and not files(2) & february


def test_a_rejected_merge_changes_neither_rows_nor_columns(spark):
    wh = Warehouse.for_run(spark, "totals")
    loads.merge_upsert(wh, "fact", fact(spark, ("a", 1, "X", "1", 1)))
    before = wh.table("fact").schema, rows_of(wh.table("fact"))
    repeated = fact(spark, ("a", 1, "X", "2", 1), ("a", 1, "X", "3", 1)).withColumn("new_fee", F.lit(1))
    with pytest.raises(ValueError, match="repeats trip_id"):
        loads.merge_upsert(wh, "fact", repeated)
    assert (wh.table("fact").schema, rows_of(wh.table("fact"))) == before
    loads.merge_upsert(wh, "fact", repeated.limit(1))
    assert [r.new_fee for r in wh.table("fact").collect()] == [1]


def by_file(spark, *files):
    """Trips of files, each given as its month and its trips."""
    frames = [fact(spark, *rows).withColumn("file_month", F.lit(dt.date(2024, month, 1))) for month, rows in files]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def test_a_run_after_an_interrupted_one_gives_the_same_log(spark, monkeypatch):
    first = (1, [("a", 1, "X", "1", 1), ("b", 1, "X", "2", 1)]), (2, [("b", 1, "X", "3", 1), ("c", 2, "X", "5", 1)])
    later = (3, [("b", 1, "X", "10", 1), ("c", 2, "X", "5", 1), ("d", 3, "X", None, 1)])
    expected = [(1, 1, 2, 0, 3.0, 3.0), (2, 1, 0, 1, 1.0, 4.0), (2, 2, 1, 0, 5.0, 5.0), (3, 1, 0, 1, 7.0, 11.0),
                (3, 2, 0, 1, 0.0, 5.0), (3, 3, 1, 0, 0.0, 0.0)]
    for interrupted in (False, True):
        wh = Warehouse.for_run(spark, "restatements")
        with monkeypatch.context() as broken:
            if interrupted:
                broken.setattr(totals, "_keep_last", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
                with pytest.raises(RuntimeError, match="lost"):
                    totals.merge_files(wh, "trips", "log", by_file(spark, *first))
            else:
                totals.merge_files(wh, "trips", "log", by_file(spark, *first))
        for _ in range(2):
            totals.merge_files(wh, "trips", "log", by_file(spark, *first, later))
        log = totals.restatements(wh.table("log")).collect()
        assert sorted((r.file_month.month, r.revenue_month.month, *r[3:]) for r in log) == expected
        assert {r.trip_id: r.total_amount for r in wh.table("trips").collect()} == {
            "a": 1, "b": 10, "c": 5, "d": None}
