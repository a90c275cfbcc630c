"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that each group is split into, so that one group's rows spread over many tasks.
PARTS = 1024


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's position in its group, from 0 without gaps.

    Every group is split into hashed parts.  Rows are numbered inside their part and moved
    on by the sizes of the parts before it, so no task needs a whole group.  ``rows`` is read
    twice; let it be a table or a cheap plan.  Rows equal in all ``order`` columns may swap
    places.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    keys = [*groups, "_part"]
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = parted.groupBy(*keys).agg(F.count("*").alias("_rows")).select(
        *(F.col(key).alias(f"_of{key}") for key in keys),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same: Column = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of{key}"))
    return (parted.withColumn("_inside", inside).join(sizes, same)
            .withColumn(name, (F.col("_before") + F.col("_inside")).cast("long"))
            .select(*rows.columns, name))
