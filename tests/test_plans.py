"""Physical plans: broadcasts, pushed filters, pruned partitions, bucketed reads,
and no Python evaluation in the hot path."""

import contextlib
import io

import pytest

from farebox.jobs import models
from farebox.operators.tables import Warehouse
from farebox.operators.transforms import anti_join_new_rows, dedup_keep_first
from farebox.plans import loads, totals
from farebox.plans import models as star
from farebox.session import configure
from farebox.sources.trips import of_file, read_table, trips


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_broadcasts_lookups_limits_groups_early_and_stays_in_the_jvm(spark, small):
    plan = plan_of(models.monthly_zone_revenue(spark, small))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3
    # One limit, over shuffled rows: a second one before the shuffle would sort all that a scan delivers.
    assert tree.count("WindowGroupLimit") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("congestion_surcharge" in line for line in schemas)


def test_rows_are_dealt_by_key_before_they_are_sorted(spark):
    rows = spark.range(9).selectExpr("id % 3 AS key", "id AS version", "id AS value")
    tree = plan_of(dedup_keep_first(rows, ["key"], "version")).split("\n\n")[0].splitlines()
    shuffles = [at for at, line in enumerate(tree) if "Exchange" in line]
    sorts = [at for at, line in enumerate(tree) if "Sort" in line]
    assert len(shuffles) == 1 and sorts and max(sorts) < shuffles[0]  # the tree begins with the last step


def test_trips_for_monthly_tables_are_shuffled_once(spark, small):
    configure(spark)
    raw = [trips(spark, small, service) for service in ("green", "yellow")]
    clean = star.clean_trips(*raw, read_table(spark, small, "payment_descriptions"), by_time=True)
    plan = plan_of(clean)
    assert sum(" Exchange" in line or "-Exchange" in line for line in plan.split("\n\n")[0].splitlines()) == 1
    assert "rangepartitioning(pickup_datetime" in plan


def test_gathered_rows_are_written_where_they_are(spark):
    wh = Warehouse.for_run(spark, "test_gathered")
    rows = spark.range(0, 8, 1, 4).selectExpr("id AS trip_id", "CAST(id DIV 4 AS int) AS part")
    wh.create("t", rows.schema, partition_by=["part"])
    files = {gathered: len(spark.read.parquet(wh.write_partitions("t", rows, gathered=gathered)).inputFiles())
             for gathered in (False, True)}
    assert files == {False: 2, True: 4}


def test_logged_files_are_left_out_before_the_shuffle(spark):
    rows = spark.range(9).selectExpr("'Green' AS service_type", "date_add(DATE'2024-01-01', CAST(id AS int)) AS file_month",
                                     "id AS version")
    first = dedup_keep_first(rows, ["service_type", "file_month"], "version")
    unlogged = first.where(~totals._of_files(rows.where("version < 3")))
    assert unlogged.count() == 6
    tree = plan_of(unlogged).split("\n\n")[0].splitlines()
    assert any("Filter" in line for line in tree[next(at for at, line in enumerate(tree) if "Exchange" in line):])


def test_monthly_file_filter_reaches_the_scan(spark, small):
    configure(spark)
    plan = plan_of(of_file(trips(spark, small, "yellow"), "yellow", "2024-01"))
    assert "EqualTo(source_file,yellow_tripdata_2024-01.parquet)" in plan


def test_insert_only_target_is_read_bucketed_without_a_shuffle(spark, small):
    configure(spark)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse.for_run(spark, "test_bucketed")
        raw = trips(spark, small, "yellow")
        loads.load_month(wh, "t", raw, "yellow", "2024-01", 8)
        staged = loads.merge_layout(of_file(raw, "yellow", "2024-02"), "yellow")
        plan = plan_of(anti_join_new_rows(staged, wh.table("t"), "unique_row_id"))
        assert "Bucketed: true" in plan
        tree = plan.split("\n\n")[0]
        assert "SortMergeJoin" in tree
        # The month's rows are hashed on the key, once for their distinct keys and once to remove
        # what is loaded; the bucketed table is not.
        assert plan.count("hashpartitioning(unique_row_id") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("job", [models.clean_trips, models.fact_trips])
def test_models_have_no_python_evaluation(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "EvalPython" not in plan
