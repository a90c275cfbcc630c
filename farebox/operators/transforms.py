"""Row-level transforms: dedup by key, unions, filters, anti-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tie_break(df: DataFrame, keys: Sequence[str], leading: Sequence[Column], skip: Sequence[str]) -> list[Column]:
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys and c not in skip]
    return list(leading) + rest


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ranges: Sequence[str] = ()) -> DataFrame:
    """One row per key: the first under ``order``.

    Rows are dealt by key before any sort.  A task then sorts one shuffled partition, which
    adaptive execution keeps at a set size, and never all the rows that its scan delivers.
    With ``ranges``, some of the keys, each task gets a range of their values instead of a hash of
    all keys.  Finding the ranges takes one more scan, but the result lies in order.
    """
    dealt = df.repartitionByRange(*ranges) if ranges else df.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return dealt.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], first_by: str, ranges: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the smallest ``first_by`` per key; remaining ties go to the
    smallest values of the other columns in column order, NULL first.  The survivor
    does not depend on input order or partitioning.  See :func:`keep_one` for ``ranges``."""
    order = _tie_break(df, keys, [F.col(first_by).asc_nulls_first()], [first_by])
    return keep_one(df, keys, order, ranges)


def dedup_keep_latest(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the row with the greatest ``version`` per key (NULL keys equal); ties go to
    the smallest other columns in column order, NULL first."""
    order = _tie_break(df, keys, [F.col(version).desc_nulls_last()], [version])
    return keep_one(df, keys, order)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; absent columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_positional(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack by column position, keeping duplicates, named and typed as ``first``."""
    return first.union(second)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows missing any of the required values."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def preview(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows (``n = 0`` keeps only the schema); ordered first when
    ``order_by`` is given, so repeated previews agree."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def filter_interval(df: DataFrame, column: str, start, end) -> DataFrame:
    """Half-open window ``start <= column < end``."""
    c = F.col(column)
    return df.where((c >= F.lit(str(start)).cast("timestamp_ntz")) & (c < F.lit(str(end)).cast("timestamp_ntz")))


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Closed range ``lo <= column <= hi``; date bounds read as midnights."""
    c = F.col(column)
    return df.where(c.between(F.lit(str(lo)).cast("timestamp_ntz"), F.lit(str(hi)).cast("timestamp_ntz")))


def anti_join_new_rows(df: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key no target row has; every occurrence is kept.

    The distinct keys of ``df`` are looked up in the target first (a target bucketed on the key
    is read without a shuffle).  What is found has one row for each key, so adaptive execution
    can split a key that holds a large share of ``df`` over many tasks.
    """
    loaded = df.select(key).distinct().join(target.select(key), on=key, how="left_semi")
    return df.join(loaded, on=key, how="left_anti")


def after_high_water_mark(df: DataFrame, target: DataFrame, column: str, target_column: str | None = None) -> DataFrame:
    """Rows strictly newer than the target's greatest ``column``; an empty target
    admits every row with a value.

    The mark is one scalar, read first so that the comparison is a literal the scan
    can push down.
    """
    mark = target.agg(F.max(target_column or column).cast("string")).first()[0]
    if mark is None:
        return df
    column_type = dict(df.dtypes)[column]
    return df.where(F.col(column) > F.lit(mark).cast(column_type))
