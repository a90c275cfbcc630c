"""A small filter for joins of long texts with many keys.

Most texts have none of the keys.  The filter finds them where they lie, so that a join shuffles
only the texts that may match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import written

# 4 MB in all, however many keys there are.  More keys let more texts pass, and never hold one back.
BITS = 1 << 25


def _place(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BITS)).alias("_place")


def flag_keys(rows: DataFrame, columns: Sequence[str], keys: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the column ``may_match``: false only where no row of ``keys`` has the same values.

    NULL equals NULL.  A few rows without a match are true too, so an exact join has to follow.
    Both sides need the same column types.
    """
    bits = written(
        keys.select(_place(key_columns)).withColumn("_bucket", F.bitmap_bucket_number("_place"))
        .repartition("_bucket").groupBy("_bucket")
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")), "key-bits")
    placed = rows.withColumn("_place", _place(columns))
    found = placed.join(F.broadcast(bits), F.bitmap_bucket_number("_place") == F.col("_bucket"), "left")
    at = "bitmap_bit_position(_place)"
    byte = f"cast(conv(hex(substring(_bits, cast({at} div 8 as int) + 1, 1)), 16, 10) as int)"
    return found.select(*(rows[c] for c in rows.columns), F.expr(
        f"coalesce(getbit({byte}, cast({at} % 8 as int)) = 1, false)").alias("may_match"))
