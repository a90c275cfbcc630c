"""Small hand-built inputs for the semantic traps of each operator."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import duration_minutes, row_fingerprint, safe_int, strict_int
from farebox.operators import lookups, quality, transforms
from farebox.operators.tables import Warehouse
from farebox.plans import history, interval, loads, models, staging
from farebox.schemas import GREEN_CSV, YELLOW_RAW
from farebox.session import configure, new_run_dir

TS = dt.datetime


def yellow(spark, rows):
    """Yellow raw rows from dicts; absent fields are NULL."""
    schema = T.StructType(YELLOW_RAW.fields + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def green(spark, rows):
    schema = T.StructType(GREEN_CSV.fields + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def trip(**kw):
    base = {
        "VendorID": 1, "tpep_pickup_datetime": TS(2024, 1, 1, 10, 0), "tpep_dropoff_datetime": TS(2024, 1, 1, 10, 20),
        "PULocationID": 1, "DOLocationID": 2, "fare_amount": 10.0, "trip_distance": 2.0, "improvement_surcharge": 0.3,
        "source_file": "yellow_tripdata_2024-01.parquet",
    }
    base.update(kw)
    return base


def test_positional_union_swaps_surcharge_into_ehail_fee(spark):
    configure(spark)
    y = staging.stage_yellow(yellow(spark, [trip()]))
    by_name = y.collect()[0]
    assert float(by_name.improvement_surcharge) == 0.3 and float(by_name.ehail_fee) == 0.0
    g = staging.stage_green(green(spark, []))
    swapped = transforms.union_positional(g, staging.yellow_in_original_order(y)).collect()[0]
    assert float(swapped.ehail_fee) == 0.3 and float(swapped.improvement_surcharge) == 0.0


def test_fingerprint_separator_keeps_locations_apart(spark):
    df = yellow(spark, [trip(PULocationID=1, DOLocationID=23), trip(PULocationID=12, DOLocationID=3)])
    types = {f.name: f.dataType for f in df.schema.fields if f.name in loads.fingerprint_columns("yellow")}
    plain = {r[0] for r in df.select(row_fingerprint(types)).collect()}
    piped = {r[0] for r in df.select(row_fingerprint(types, "|")).collect()}
    assert len(plain) == 1 and len(piped) == 2


def test_fingerprint_prints_numbers_plainly(spark):
    df = spark.createDataFrame([(7.0, 1.0e7, 12.5)], "a double, b double, c double")
    types = {f.name: f.dataType for f in df.schema.fields}
    import hashlib

    got = df.select(row_fingerprint(types, "|")).first()[0]
    assert got == hashlib.md5(b"7|10000000|12.5").hexdigest()


def test_insert_only_load_keeps_file_duplicates_and_rerun_adds_nothing(spark):
    configure(spark)
    wh = Warehouse.for_run(spark, "test_load")
    raw = yellow(spark, [trip(), trip(), trip(VendorID=2)])
    loads.load_month(wh, "t", raw, "yellow", "2024-01", 4)
    assert wh.table("t").count() == 3
    loads.load_month(wh, "t", raw, "yellow", "2024-01", 4)
    assert wh.table("t").count() == 3


def test_high_water_mark_is_strict_and_empty_target_admits_all(spark):
    src = yellow(spark, [trip(tpep_pickup_datetime=TS(2024, 1, 1, 9, 59)), trip(tpep_pickup_datetime=TS(2024, 1, 1, 10, 0)),
                         trip(tpep_pickup_datetime=TS(2024, 1, 1, 10, 1))])
    target = yellow(spark, [trip(tpep_pickup_datetime=TS(2024, 1, 1, 10, 0))])
    kept = transforms.after_high_water_mark(src, target, "tpep_pickup_datetime").collect()
    assert [r.tpep_pickup_datetime for r in kept] == [TS(2024, 1, 1, 10, 1)]
    assert transforms.after_high_water_mark(src, target.limit(0), "tpep_pickup_datetime").count() == 3


def test_dedup_survivor_does_not_depend_on_partitioning(spark):
    configure(spark)
    rows = [trip(fare_amount=f) for f in (12.0, 10.0, 11.0)]
    staged = staging.stage_yellow(yellow(spark, rows))
    picks = set()
    for n in (1, 3, 7):
        kept = transforms.dedup_keep_first(staged.repartition(n), ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"], "dropoff_datetime")
        picks.add(float(kept.first().fare_amount))
    assert picks == {10.0}


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame([(TS(2024, 1, 1, 10, 0, 50), TS(2024, 1, 1, 10, 1, 10)), (TS(2024, 1, 1, 10, 5), TS(2024, 1, 1, 10, 0))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(duration_minutes("s", "e")).collect()] == [1, -5]


def test_unknown_zone_and_shared_names_form_one_group(spark):
    configure(spark)
    zones = spark.createDataFrame([(1, "B", "Unknown Zone", None), (2, "B", "NA", "x"), (3, "B", "NA", "y")],
                                  "locationid int, borough string, zone string, service_zone string")
    payments = spark.createDataFrame([(1, "Card")], "payment_type int, description string")
    raw = yellow(spark, [trip(PULocationID=1), trip(PULocationID=99, VendorID=2), trip(PULocationID=2, VendorID=4),
                         trip(PULocationID=3, VendorID=4, tpep_pickup_datetime=TS(2024, 1, 2))])
    fact = models.fact_trips(models.clean_trips(green(spark, []), raw, payments), zones)
    rev = {r.pickup_zone: r.total_monthly_trips for r in models.monthly_zone_revenue(fact).collect()}
    assert rev == {"Unknown Zone": 2, "NA": 2}


def test_between_keeps_only_midnight_of_last_day(spark):
    df = yellow(spark, [trip(tpep_dropoff_datetime=TS(2024, 3, 15, 0, 0, 0)), trip(tpep_dropoff_datetime=TS(2024, 3, 15, 0, 0, 1))])
    assert transforms.filter_between(df, "tpep_dropoff_datetime", "2024-03-01", "2024-03-15").count() == 1


def test_duplicate_check_counts_null_tuples_as_values(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (1, None)], "a int, b int")
    report = quality.run_checks(df, [quality.no_duplicates(["a", "b"], "dups")]).first()
    assert report.violations == 1 and not report.passed


def test_payment_joins_treat_missing_and_unknown_codes_differently(spark):
    trips_df = spark.createDataFrame([(None,), (0,), (7,)], "payment_type int")
    desc = spark.createDataFrame([(0, "Unknown"), (1, "Card")], "payment_type int, description string")
    names = spark.createDataFrame([(0, "flex_fare"), (1, "credit_card")], "payment_type_id int, payment_type_name string")
    j2 = sorted((r.payment_type, r.payment_type_description) for r in lookups.join_payment_default(trips_df, desc).collect())
    assert j2 == [(0, "Unknown"), (0, "Unknown"), (7, "Unknown")]
    j3 = {r.payment_type: r.payment_type_name for r in lookups.join_payment_name(trips_df, names).collect()}
    assert j3 == {None: None, 0: "flex_fare", 7: None}


def test_code_casts(spark):
    df = spark.createDataFrame([("1.0",), ("2.7",), (" 2",), ("-1",), ("",), ("x",), (None,), ("99999999999",)], "t string")
    assert [r[0] for r in df.select(safe_int("t")).collect()] == [1, 3, 2, -1, None, None, None, None]
    with pytest.raises(Exception):
        df.where(F.col("t") == "x").select(strict_int("t")).collect()


def test_freshness_levels(spark):
    now = "2024-01-03 00:00:00"
    frames = {h: spark.createDataFrame([(TS(2024, 1, 3) - dt.timedelta(hours=h),)], "t timestamp_ntz") for h in (23, 25, 49)}
    report = quality.check_freshness({f"s{h}": df for h, df in frames.items()}, {f"s{h}": "t" for h in frames}, now)
    assert {r.source: r.status for r in report.collect()} == {"s23": "pass", "s25": "warn", "s49": "error"}


def test_replace_window_with_no_new_rows_leaves_that_part_empty(spark):
    configure(spark)
    from farebox.jobs.interval import replace_window

    wh = Warehouse.for_run(spark, "test_window")
    rows = spark.createDataFrame([(TS(2024, 1, d, 12),) for d in range(1, 31)], "pickup_datetime timestamp_ntz")
    replace_window(wh, "s", rows, "2024-01-01", "2024-02-01")
    replace_window(wh, "s", rows.limit(0), "2024-01-16", "2024-02-01")
    days = sorted(r.pickup_datetime.day for r in wh.table("s").collect())
    assert days == list(range(1, 16))


def test_merge_upsert_rejects_repeated_source_keys_and_keeps_target(spark):
    configure(spark)
    wh = Warehouse.for_run(spark, "test_merge")
    t = spark.createDataFrame([("a", TS(2024, 1, 1), 1), ("b", TS(2024, 2, 1), 2)], "trip_id string, pickup_datetime timestamp_ntz, v int")
    loads.merge_upsert(wh, "m", t)
    s = spark.createDataFrame([("a", TS(2024, 1, 1), 10), ("c", TS(2024, 3, 1), 3)], "trip_id string, pickup_datetime timestamp_ntz, v int")
    loads.merge_upsert(wh, "m", s)
    loads.merge_upsert(wh, "m", s)
    assert sorted((r.trip_id, r.v) for r in wh.table("m").collect()) == [("a", 10), ("b", 2), ("c", 3)]
    with pytest.raises(ValueError):
        loads.merge_upsert(wh, "m", s.unionByName(s))
    assert wh.table("m").count() == 3


def test_failed_replace_leaves_previous_table_readable(spark):
    configure(spark)
    wh = Warehouse.for_run(spark, "test_replace")
    wh.replace("t", spark.createDataFrame([("1",)], "a string"))
    bad = spark.createDataFrame([("x",)], "a string").select(F.col("a").cast("int").alias("a"))
    with pytest.raises(Exception):
        wh.replace("t", bad)
    assert [r.a for r in wh.table("t").collect()] == ["1"]


def test_zone_history_skips_unchanged_revisions(spark):
    zones = spark.createDataFrame([(1, "B", "Z", None)], "locationid int, borough string, zone string, service_zone string")
    revs = spark.createDataFrame(
        [(1, "B", "Z", None, TS(2024, 1, 1)), (1, "B", "Z2", None, TS(2024, 2, 1)), (1, "B", "Z", None, TS(2024, 3, 1)),
         (2, "C", "N", "s", TS(2024, 4, 1)), (2, "C", "N", "s", TS(2024, 4, 1))],
        "locationid int, borough string, zone string, service_zone string, revised_at timestamp_ntz")
    out = sorted((r.locationid, r.zone, r.valid_from, r.valid_to) for r in history.snapshot_history(zones, revs, "locationid", ["borough", "zone", "service_zone"], "2023-01-01 00:00:00").collect())
    assert out == [(1, "Z", TS(2023, 1, 1), TS(2024, 2, 1)), (1, "Z", TS(2024, 3, 1), None),
                   (1, "Z2", TS(2024, 2, 1), TS(2024, 3, 1)), (2, "N", TS(2024, 4, 1), None)]


def _events(spark, times, loc=1):
    return spark.createDataFrame([(t, loc, 1.0) for t in times], "event_time timestamp, PULocationID int, tip_amount double")


def test_report_keeps_negative_totals_and_check_fails(spark):
    staged = spark.createDataFrame([(TS(2024, 1, 1, 1), "green", None, 1.0, 1.0, 5.0, -7.0)],
                                   "pickup_datetime timestamp_ntz, taxi_type string, payment_type_name string, "
                                   "passenger_count double, trip_distance double, fare_amount double, total_amount double")
    report = interval.daily_payment_report(staged)
    assert report.first().payment_type_name == "unknown" and report.first().total_amount == -7.0
    checks = quality.run_checks(report, interval.REPORT_CHECKS)
    with pytest.raises(quality.CheckFailed):
        quality.enforce(checks)


def test_number_text_never_uses_an_exponent(spark):
    from farebox.functions import number_text

    df = spark.createDataFrame([(0.0,), (-0.5,), (100.0,), (1e-7,), (1e21,), (-12.30,)], "x double")
    got = [r[0] for r in df.select(number_text("x")).collect()]
    assert got == ["0", "-0.5", "100", "0.0000001", "1000000000000000000000", "-12.3"]


def test_anti_join_keeps_every_new_copy_in_a_join_that_can_be_split(spark):
    # made-up rows: key "h" is hot in the source, "g" is hot but already loaded
    src = spark.createDataFrame([("h", i) for i in range(6)] + [("g", i) for i in range(5)] + [("a", 1), ("b", 2)],
                                "k string, v int")
    target = spark.createDataFrame([("g",), ("b",), ("b",)], "k string")
    new = transforms.anti_join_new_rows(src, target, "k")
    assert sorted(r.k for r in new.collect()) == ["a"] + ["h"] * 6
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    # The side looked up has one row for each key, and no window or aggregate needs a key's rows together.
    assert plan.index("Join LeftAnti") < plan.index("Join LeftSemi") < plan.index("Aggregate [k")


def test_merge_upsert_keeps_rows_without_a_partition_value(spark):
    wh = Warehouse.for_run(spark, "merge_null")
    schema = "trip_id string, pickup_datetime timestamp_ntz, fare double"
    for trip in [("a", None, 1.0), ("b", None, 2.0), ("a", None, 3.0)]:
        loads.merge_upsert(wh, "m", spark.createDataFrame([trip], schema))
    assert sorted((r.trip_id, r.fare) for r in wh.table("m").collect()) == [("a", 3.0), ("b", 2.0)]


def test_run_window_holds_trips_of_any_monthly_file(spark, small, tmp_path):
    """A January trip delivered in the February file belongs to January's window."""
    from farebox.jobs import interval

    for service, pickup in (("yellow", "tpep_pickup_datetime"), ("green", "lpep_pickup_datetime")):
        rows = spark.read.parquet(f"{small}/{service}_trips.parquet").limit(1)
        rows.withColumns({
            pickup: F.lit("2024-01-31 23:00:00").cast("timestamp_ntz"), "fare_amount": F.lit(5.0),
            "source_file": F.lit(f"{service}_tripdata_2024-02.parquet"),
        }).write.parquet(f"{tmp_path}/{service}_trips.parquet")
    spark.read.parquet(f"{small}/payment_names.parquet").write.parquet(f"{tmp_path}/payment_names.parquet")
    assert sorted(r.taxi_type for r in interval.stage_interval(spark, str(tmp_path)).collect()) == ["green", "yellow"]


def test_green_months_load_and_get_common_names(spark, small):
    from farebox.jobs import interval, loads
    from farebox.sources.trips import of_file, trips

    month = of_file(trips(spark, small, "green"), "green", "2024-01")
    loaded = loads.load_month_insert_only(spark, small, "green", ("2024-01", "2024-01"))
    assert loaded.count() == month.count() > 0
    named = interval.normalize_names(spark, small, "green").columns
    assert {"pickup_datetime", "vendor_id", "pu_location_id", "ehail_fee"} <= set(named)
    assert "airport_fee" not in named and "lpep_pickup_datetime" not in named


def test_a_failed_check_fails_the_build_after_its_report_is_stored(spark):
    configure(spark)
    path = new_run_dir(spark, "checks")
    totals = spark.createDataFrame([(1, 12.5), (2, -3.0)], "day int, total_amount double")
    report = quality.run_checks(totals, [quality.not_null("day"), quality.non_negative("total_amount")])
    with pytest.raises(quality.CheckFailed, match="total_amount"):
        quality.publish_report(report, path)
    assert {(r.column, r.violations, r.passed) for r in spark.read.parquet(path).collect()} == {
        ("day", 0, True), ("total_amount", 1, False)}
