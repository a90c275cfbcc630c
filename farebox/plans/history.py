"""Version history of a lookup whose attributes get overwritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.tables import NO_VALUE, Warehouse

# Partition of a stored history that a version is in: the time it was closed, or NULL while current.
CLOSED = "closed"


def snapshot_history(
    initial: DataFrame,
    revisions: DataFrame,
    key: str,
    tracked: Sequence[str],
    as_of: str,
    revised_at: str = "revised_at",
) -> DataFrame:
    """One row per version of each key, with ``valid_from`` and ``valid_to``.

    ``initial`` is the state at ``as_of``; each revision is the key's new state from
    its ``revised_at`` on.  A revision equal to the current state (NULLs equal) adds
    no version.  Keys first seen in a revision start there.  The window is per key,
    so the work spreads over keys.
    """
    first = initial.select(key, *tracked, F.lit(as_of).cast("timestamp_ntz").alias("valid_from"))
    later = revisions.dropDuplicates([key, revised_at]).select(
        key, *tracked, F.col(revised_at).cast("timestamp_ntz").alias("valid_from")
    )
    states = first.unionByName(later)
    w = Window.partitionBy(key).orderBy("valid_from")
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    versions = states.withColumn("_first", F.row_number().over(w) == 1).withColumn("_changed", changed)
    kept = versions.where(F.col("_first") | F.col("_changed")).drop("_first", "_changed")
    return kept.withColumn("valid_to", F.lead("valid_from").over(w))


def extend_history(wh: Warehouse, table: str, snapshot: DataFrame, key: str, tracked: Sequence[str],
                   taken_at: str) -> None:
    """Merge one more snapshot of a lookup, taken at ``taken_at``, into its stored history.

    A key that the history lacks gets a version from then on.  Where a tracked column differs
    from the current version (NULLs equal), that version ends and a new one begins.  Unchanged
    keys, and keys that the snapshot lacks, keep their version.  The same snapshot can be merged
    again without effect; one older than the current versions fails.

    Closed versions are never read or written again: those that a snapshot closes form a
    partition of their own, published before the current versions.  A run that stops in between
    writes the same partition again.
    """
    at = F.lit(taken_at).cast("timestamp_ntz")
    seen = snapshot.select(key, *tracked, at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                           F.lit(None).cast("string").alias(CLOSED))
    wh.create(table, seen.schema, partition_by=[CLOSED])
    current = wh.table(table).where(F.col(CLOSED).isNull())
    if not current.where(F.col("valid_from") > at).isEmpty():
        raise ValueError(f"{table} already holds versions from after {taken_at}")
    if not seen.groupBy(key).count().where("count > 1").isEmpty():
        raise ValueError(f"snapshot repeats {key}")
    same = F.lit(True)
    for column in tracked:
        same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    both = current.alias("old").join(seen.alias("new"), F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full")
    begun = F.col("new.valid_from").isNotNull() & (F.col("old.valid_from").isNull() | ~same)
    ended = begun & F.col("old.valid_from").isNotNull()
    old, new = F.struct("old.*"), F.struct("new.*")
    closing = F.struct(*(F.col(f"old.{c}") for c in (key, *tracked, "valid_from")), at.alias("valid_to"),
                       F.lit(taken_at).alias(CLOSED))
    versions = both.select(F.explode(F.array_compact(F.array(
        F.when(ended, closing), F.when(begun, new).otherwise(old)))).alias("version")).select("version.*")
    folder = wh.write_partitions(table, versions)
    for part in sorted(wh.partitions_in(table, folder), key=NO_VALUE.__eq__):
        wh.publish_partitions(table, folder, {part})
