"""Dataset writers: fixed file counts, month conversion, date-partitioned layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import session as fs
from farebox.schemas import TRIP_FILES
from farebox.sources.monthly import read_csv_folder
from farebox.sources.trips import file_name, month_range, trips


def repartition_write(df: DataFrame, path: str, n: int = 4) -> None:
    """Overwrite a Parquet dataset with exactly ``n`` files (one per partition)."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def convert_months(
    spark: SparkSession,
    root: str,
    service: str,
    years: Sequence[int],
    out: str,
    files_per_month: int = 4,
) -> None:
    """Write each month of a service's files as ``files_per_month`` Parquet files
    under ``year=/month=`` folders named from the file, not from pickup times.

    Fails before writing anything when ``out`` exists.  Months are written one
    after another so each gets exactly its file count; each write reads only its
    month's rows.
    """
    if fs.path_exists(spark, out):
        raise FileExistsError(out)
    raw = trips(spark, root, service)
    data_cols = [c for c in raw.columns if c != "source_file"]
    for year in years:
        for month in month_range(f"{year}-01", f"{year}-12"):
            rows = raw.where(F.col("source_file") == file_name(service, month)).select(*data_cols)
            (
                rows.repartition(files_per_month)
                .withColumns({"year": F.lit(int(month[:4])), "month": F.lit(int(month[5:7]))})
                .write.mode("append")
                .partitionBy("year", "month")
                .parquet(out)
            )


def convert_csv_folder(spark: SparkSession, folder: str, out: str, files_per_month: int = 4) -> None:
    """Write a folder of monthly trip CSV files as one Parquet dataset by service, year and month.

    One job converts all files once their headers are known.  The lines of a file are dealt in turn to the
    ``files_per_month`` files of its month, each written by a task of its own.  Fails before writing
    anything when ``out`` exists.
    """
    if fs.path_exists(spark, out):
        raise FileExistsError(out)
    rows = read_csv_folder(spark, folder, TRIP_FILES)
    tasks = max(files_per_month, int(spark.conf.get("spark.sql.shuffle.partitions")))
    months = F.col("year") * 12 + F.col("month")
    task = F.pmod(months * files_per_month + F.col("line") % files_per_month, F.lit(tasks)).cast("int")
    (rows.repartitionById(tasks, task).drop("line").write.mode("errorifexists")
     .partitionBy("service", "year", "month").parquet(out))


def write_partitioned(df: DataFrame, path: str, date_of: str, date_col: str, cluster_by: str, tasks: int) -> None:
    """Write a dataset partitioned by the date of ``date_of`` with rows ordered by
    ``cluster_by`` inside every file, so range queries prune folders and skip row
    groups.

    Range partitioning on (date, cluster key, time) lets a very large date, and one
    key's rows of it, spread over several tasks instead of landing in one.
    """
    rows = df.withColumn(date_col, F.to_date(date_of))
    (
        rows.repartitionByRange(tasks, date_col, cluster_by, date_of)
        .sortWithinPartitions(date_col, cluster_by)
        .write.mode("errorifexists")
        .partitionBy(date_col)
        .parquet(path)
    )


def date_range(df: DataFrame, date_col: str, ts_col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= ts_col < hi``, with the matching date predicate added so a
    date-partitioned scan reads only the folders it covers."""
    lo_ts = F.lit(str(lo)).cast("timestamp_ntz")
    hi_ts = F.lit(str(hi)).cast("timestamp_ntz")
    return df.where(
        (F.col(date_col) >= F.to_date(lo_ts))
        & (F.col(date_col) <= F.to_date(hi_ts))
        & (F.col(ts_col) >= lo_ts)
        & (F.col(ts_col) < hi_ts)
    )
