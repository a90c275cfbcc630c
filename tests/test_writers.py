"""Writers: file counts, existing outputs, reruns that change nothing."""

import os

import pytest

from farebox.jobs import interval, models
from farebox.operators.tables import Warehouse
from farebox.operators.writers import convert_months
from farebox.plans.models import monthly_zone_revenue
from farebox.session import configure, new_run_dir
from farebox.sources.trips import read_table, trips


def parquet_files(path):
    out = []
    for folder, _, names in os.walk(path):
        out += [os.path.join(folder, n) for n in names if n.endswith(".parquet")]
    return out


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_month_conversion_writes_four_files_per_month_and_refuses_existing_output(spark, small):
    configure(spark)
    out = new_run_dir(spark, "test_convert")
    convert_months(spark, small, "green", [2024], out)
    months = [d for d in os.listdir(os.path.join(local(out), "year=2024")) if d.startswith("month=")]
    assert len(months) == 12
    assert all(len(parquet_files(os.path.join(local(out), "year=2024", m))) == 4 for m in months)
    with pytest.raises(FileExistsError):
        convert_months(spark, small, "green", [2024], out)


def rows_of(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_model_build_rerun_changes_no_table(spark, small):
    configure(spark)
    payments, zones = read_table(spark, small, "payment_descriptions"), read_table(spark, small, "taxi_zones")
    wh = Warehouse.for_run(spark, "test_models")
    args = (trips(spark, small, "green"), trips(spark, small, "yellow"), trips(spark, small, "fhv"), payments, zones)
    models.build_all(wh, *args)
    before = {t: rows_of(wh.table(t)) for t in ("clean_trips", "fact_trips", "dim_vendors", "monthly_zone_revenue")}
    models.build_all(wh, *args)
    after = {t: rows_of(wh.table(t)) for t in before}
    assert before == after


def test_window_refresh_twice_gives_the_same_report(spark, small):
    configure(spark)
    wh = Warehouse.for_run(spark, "test_refresh")
    first = rows_of(interval.refresh_window(wh, spark, small, ("yellow", "green"), "2024-01-01", "2024-02-01", "2024-02-01 06:00:00"))
    second = rows_of(interval.refresh_window(wh, spark, small, ("yellow", "green"), "2024-01-01", "2024-02-01", "2024-02-02 06:00:00"))
    assert first == second and first


def test_revenue_on_odd_tables_matches_fact_totals(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    fact = models.fact_trips(spark, odd)
    revenue = monthly_zone_revenue(fact)
    assert revenue.agg({"total_monthly_trips": "sum"}).first()[0] == fact.count()


def test_failed_staging_test_skips_dependants_but_builds_the_rest(spark, small):
    from pyspark.sql import functions as F

    from farebox.operators.quality import CheckFailed

    configure(spark)
    payments, zones = read_table(spark, small, "payment_descriptions"), read_table(spark, small, "taxi_zones")
    # a made-up defect: one green trip loses its pickup time
    green = trips(spark, small, "green")
    broken = green.unionByName(
        green.limit(1).withColumn("VendorID", F.lit(1)).withColumn("lpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    )
    wh = Warehouse.for_run(spark, "test_failed_build")
    with pytest.raises(CheckFailed):
        models.build_all(wh, broken, trips(spark, small, "yellow"), trips(spark, small, "fhv"), payments, zones)
    assert wh.exists("dim_zones") and wh.exists("model_tests")
    assert not wh.exists("clean_trips") and not wh.exists("monthly_zone_revenue")
    failing = wh.table("model_tests").where(~F.col("passed")).collect()
    assert [(r.model, r.column) for r in failing] == [("stg_green_tripdata", "pickup_datetime")]
