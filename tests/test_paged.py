"""Paged JSON resources: finding the end without a total, names, landing."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from farebox.sources.paged import fetch_pages, land_records, records_of_pages, snake_case


def test_snake_case_names():
    assert [snake_case(n) for n in ["PULocationID", "DOLocationID", "Payment_Type", "lpep_pickup_datetime", "VendorID"]] == [
        "pu_location_id", "do_location_id", "payment_type", "lpep_pickup_datetime", "vendor_id"]


def test_pages_stop_at_first_empty_page_and_keep_repeats(spark, tmp_path):
    # made-up pages of a resource: page 3 is empty, page 4 must be ignored
    pages = spark.createDataFrame(
        [("r", 1, '[{"A": 1, "T": "2024-01-01 00:00:00"}, {"A": 2}]'),
         ("r", 2, '[{"A": 2}, {"A": 3.5, "Payment_Type": "Card"}]'),
         ("r", 3, "[]"),
         ("r", 4, '[{"A": 9}]')],
        "resource string, page int, body string")
    records = records_of_pages(pages)
    assert records.count() == 4
    landed = land_records(spark, records, str(tmp_path / "landed"))
    assert landed.columns == ["a", "t", "payment_type"]
    assert dict(landed.dtypes)["a"] == "double" and dict(landed.dtypes)["t"] == "string"
    assert landed.where(F.col("payment_type") == "Card").count() == 1


def saved(folder, pages, first=1):
    """Save made-up pages of one record each, given as numbers, or as None for an empty page."""
    for page, value in enumerate(pages, first):
        (folder / f"page-{page}.json").write_text(json.dumps([] if value is None else [{"A": value}]))
    return f"file://{folder}/page-{{page}}.json"


def values(records):
    return sorted(json.loads(r.record)["A"] for r in records.collect())


@pytest.mark.parametrize("last", [0, 1, 3, 4, 5, 40])
def test_pages_are_fetched_up_to_the_first_empty_one(spark, tmp_path, last):
    pages = [*range(last), None, 99, *[None] * 90]
    endpoint = saved(tmp_path, pages)
    assert values(fetch_pages(spark, endpoint, str(tmp_path / "landed"), first_range=4)) == list(range(last))


def test_a_later_run_goes_on_after_the_last_page(spark, tmp_path):
    out = str(tmp_path / "landed")
    # Page 8 is missing, so the second range fails; the first one, pages 1 to 4, is kept.
    endpoint = saved(tmp_path, range(7))
    with pytest.raises(Exception, match="page-[0-9]+.json"):
        fetch_pages(spark, endpoint, out, first_range=4)
    for page in range(1, 5):
        (tmp_path / f"page-{page}.json").unlink()  # would fail if it were fetched again
    saved(tmp_path, [*range(7, 9), *[None] * 90], first=8)
    assert values(fetch_pages(spark, endpoint, out, first_range=4)) == list(range(9))
    # The resource grows from its first empty page on.
    for page in range(5, 10):
        (tmp_path / f"page-{page}.json").unlink()
    saved(tmp_path, [9, 10, None], first=10)
    for _ in range(2):
        assert values(fetch_pages(spark, endpoint, out, first_range=4)) == list(range(11))


def test_saved_pages_of_the_tables(spark, small, tmp_path):
    rows = duckdb.connect().execute(
        f"SELECT page, body FROM read_parquet('{small}/api_pages.parquet') WHERE resource = 'rides/feed-000' ORDER BY page"
    ).fetchall()
    for page, body in [*rows, *((rows[-1][0] + more, "[]") for more in range(1, 40))]:
        (tmp_path / f"page-{page}.json").write_text(body)
    read = fetch_pages(spark, f"file://{tmp_path}/page-{{page}}.json", str(tmp_path / "landed"))
    pages = spark.createDataFrame([("r", p, b) for p, b in rows], "resource string, page int, body string")
    assert read.count() == records_of_pages(pages).count() > 0
