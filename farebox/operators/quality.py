"""Data-quality checks.

A check is an aggregate that counts violating rows.  ``run_checks`` evaluates a
whole suite in one pass over the table and reports one row per check:
``(check, column, violations, passed)``.  ``enforce`` fails the build after the report
exists, the way a failed test stops everything downstream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "check string, column string, violations bigint, passed boolean"


class CheckFailed(RuntimeError):
    """Raised when a check suite finds violations."""


@dataclass(frozen=True)
class Check:
    """A named check; ``violations`` builds the aggregate that counts bad rows (built
    lazily, so suites can be declared before a session exists)."""

    check: str
    column: str
    violations: Callable[[], Column]


def not_null(column: str) -> Check:
    return Check("not_null", column, lambda: F.count_if(F.col(column).isNull()))


def unique(column: str) -> Check:
    """Non-NULL values minus distinct non-NULL values."""
    return Check("unique", column, lambda: F.count(column) - F.count_distinct(column))


def non_negative(column: str) -> Check:
    """Values below zero; NULL and zero pass."""
    return Check("non_negative", column, lambda: F.count_if(F.col(column) < 0))


def positive(column: str) -> Check:
    """Values at or below zero; NULL passes."""
    return Check("positive", column, lambda: F.count_if(F.col(column) <= 0))


def accepted_values(column: str, values: Sequence) -> Check:
    """Non-NULL values outside the accepted set."""
    accepted = list(values)
    return Check(
        "accepted_values", column, lambda: F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
    )


def no_duplicates(keys: Sequence[str], name: str = "no_duplicate_trips") -> Check:
    """Rows minus distinct key tuples.  A tuple with NULL parts is a value like any
    other, which is why the tuple is counted as one struct."""
    return Check(
        name, ", ".join(keys), lambda: F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check in one aggregate and report one row per check."""
    totals = df.agg(*[c.violations().cast("bigint").alias(f"_v{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.check).alias("check"),
                F.lit(c.column).alias("column"),
                F.col(f"_v{i}").alias("violations"),
            )
            for i, c in enumerate(checks)
        ]
    )
    report = totals.select(F.inline(rows))
    return report.withColumn("passed", F.col("violations") == 0)


def enforce(report: DataFrame) -> DataFrame:
    """Fail when any reported check did not pass; the report has one row per check."""
    failed = [r.asDict() for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise CheckFailed(f"checks failed: {failed}")
    return report


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Store a report of checks under ``path``, then fail if any of them did not pass.

    The checks run once, and the stored report tells afterwards what was wrong.
    """
    report.write.parquet(path)
    return enforce(report.sparkSession.read.schema(report.schema).parquet(path))


def check_custom(spark: SparkSession, name: str, query: str, expected: int | None = 0) -> DataFrame:
    """Run a check query and compare its one number with ``expected``.  With
    ``expected=None`` the query must return no rows instead."""
    result = spark.sql(query)
    if expected is None:
        n = result.limit(1).count()
        return spark.createDataFrame(
            [(name, n, 0, n == 0)], "check string, value bigint, expected bigint, passed boolean"
        )
    value = result.select(F.col(result.columns[0]).cast("bigint").alias("value"))
    return value.select(
        F.lit(name).alias("check"),
        "value",
        F.lit(expected).cast("bigint").alias("expected"),
        (F.col("value") == F.lit(expected)).alias("passed"),
    )


def check_freshness(
    sources: dict[str, DataFrame],
    column_of: dict[str, str],
    now: str | dt.datetime,
    warn_after_hours: float = 24,
    error_after_hours: float = 48,
) -> DataFrame:
    """Per source: newest event time, its age at ``now`` in hours, and a status of
    'pass', 'warn' (over ``warn_after_hours``) or 'error' (over ``error_after_hours``,
    or no rows).  ``now`` is an argument; the clock is never read."""
    now_col = F.lit(str(now)).cast("timestamp_ntz")
    frames = []
    for name, df in sources.items():
        frames.append(
            df.agg(F.max(column_of[name]).cast("timestamp_ntz").alias("max_loaded_at")).select(
                F.lit(name).alias("source"), "max_loaded_at"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = (F.unix_micros(now_col.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp"))) / F.lit(3.6e9)
    return out.withColumn("age_hours", age.cast("double")).withColumn(
        "status",
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_hours") > error_after_hours, "error")
        .when(F.col("age_hours") > warn_after_hours, "warn")
        .otherwise("pass"),
    )
