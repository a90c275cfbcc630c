"""Catalog tables kept as Parquet folders, with the write strategies the loads need.

Built-in Parquet tables support neither ``MERGE`` nor ``DELETE``, and overwriting a
folder that the same plan reads destroys it.  Every strategy here therefore writes
new rows to a fresh folder first and only then publishes it by pointing the catalog
at it: a whole table through ``SET LOCATION``, a partition through a partition
location.  Readers see either the old or the new version.  Superseded folders are
left in place; nothing here deletes data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import session as fs

# Rows whose partition value is NULL lie in a folder of this name.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_text(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A database whose tables live under one folder.

    ``root`` should be on storage every executor sees (the cluster's shared work
    folder); see :func:`farebox.session.new_run_dir`.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_text(self.root + '/_managed')}")

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> Warehouse:
        root = fs.new_run_dir(spark, label)
        return cls(spark, root, f"farebox_{label}_{uuid.uuid4().hex[:8]}")

    # names and reads -------------------------------------------------------
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}"

    # creation --------------------------------------------------------------
    def create(
        self,
        table: str,
        schema: T.StructType,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
        buckets: int = 0,
    ) -> None:
        """Create an empty table unless it exists.  Partition columns go last."""
        if self.exists(table):
            return
        data = [f for f in schema.fields if f.name not in partition_by]
        parts = [f for f in schema.fields if f.name in partition_by]
        clauses = ""
        if parts:
            clauses += " PARTITIONED BY (" + ", ".join(f"`{p.name}`" for p in parts) + ")"
        if bucket_by:
            clauses += f" CLUSTERED BY (`{bucket_by}`) INTO {buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({_ddl(T.StructType(data + parts))}) USING parquet"
            f"{clauses} LOCATION {_sql_text(self._folder(table))}"
        )

    def external(self, table: str, location: str, file_format: str = "parquet") -> DataFrame:
        """Name files in place as a table, without copying them."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} USING {file_format} LOCATION {_sql_text(location)}"
        )
        return self.table(table)

    def drop(self, table: str) -> None:
        """Forget a table.  Its folders stay, since the tables are external."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    # writes ----------------------------------------------------------------
    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        target = self.table(table).schema
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows; existing rows are never touched.  Columns match by name."""
        self._aligned(table, df).write.insertInto(self.name(table))

    def append_bucketed(self, table: str, df: DataFrame, key: str, buckets: int) -> None:
        """Append to a table bucketed on ``key``: one file per bucket per load."""
        self.append(table, df.repartition(buckets, key))

    def described(self, table: str, name: str) -> str | None:
        """An entry of the table's description, such as its location or number of buckets."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return next((row[1] for row in rows if row[0] == name), None)

    def split_buckets(self, table: str, key: str, most_bytes: int) -> int:
        """Double the buckets of a table until each holds ``most_bytes`` or less on average.

        A bucket's rows go to the bucket of the same number or to its new twin.  The table is
        written anew, one file a bucket, which also gathers the small files of many loads.  It
        doubles before it is written again, so over time each row is rewritten about once.
        Returns the number of buckets.
        """
        buckets = before = int(self.described(table, "Num Buckets"))
        size = fs.stored_bytes(self.spark, self.described(table, "Location"))
        while size > buckets * most_bytes:
            buckets *= 2
        if buckets > before:
            grown = f"{table}_{uuid.uuid4().hex[:8]}"
            self.create(grown, self.table(table).schema, bucket_by=key, buckets=buckets)
            self.append_bucketed(grown, self.table(table), key, buckets)
            self.drop(table)
            self.spark.sql(f"ALTER TABLE {self.name(grown)} RENAME TO {self.name(table)}")
            self.spark.catalog.refreshTable(self.name(table))
        return buckets

    def add_columns(self, table: str, df: DataFrame) -> list[str]:
        """Add to the table schema the columns ``df`` brings; old rows read NULL."""
        have = set(self.columns(table))
        new = [f for f in df.schema.fields if f.name not in have]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({_ddl(T.StructType(new))})")
            self.spark.catalog.refreshTable(self.name(table))
        return [f.name for f in new]

    def replace(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create the table or replace all its rows.

        The rows are written to a new folder; an unpartitioned table with an unchanged
        schema then switches to it in one catalog update.  Any other table is first made
        complete under a name of its own; the old table is then dropped and the new one
        renamed, two catalog updates between which the table is absent.  A failed write
        leaves the previous version readable.
        """
        folder = self._folder(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        same_shape = (
            self.exists(table)
            and not partition_by
            and not self._partition_columns(table)
            and self.table(table).schema == self.spark.read.parquet(folder).schema
        )
        if same_shape:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_sql_text(folder)}")
        else:
            fresh = self.name(f"{table}_{uuid.uuid4().hex[:8]}")
            parts = ""
            if partition_by:
                parts = " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partition_by) + ")"
            self.spark.sql(
                f"CREATE TABLE {fresh} USING parquet{parts} LOCATION {_sql_text(folder)}"
            )
            if partition_by:
                self.spark.sql(f"ALTER TABLE {fresh} RECOVER PARTITIONS")
            self.drop(table)
            self.spark.sql(f"ALTER TABLE {fresh} RENAME TO {self.name(table)}")
        self.spark.catalog.refreshTable(self.name(table))

    def _partition_columns(self, table: str) -> list[str]:
        return [
            c.name
            for c in self.spark.catalog.listColumns(f"{self.database}.{table}")
            if c.isPartition
        ]

    def replace_partitions(self, table: str, rows: DataFrame, touched: Sequence) -> None:
        """Replace the listed partitions of a partitioned table with ``rows``.

        ``rows`` holds the complete new content of the touched partitions and nothing
        else.  Partitions not listed are not read or rewritten.
        """
        folder = self.write_partitions(table, rows)
        listed = {NO_VALUE if v is None else str(v) for v in touched}
        self.publish_partitions(table, folder, listed | self.partitions_in(table, folder))

    def write_partitions(self, table: str, rows: DataFrame, new_columns: Sequence[str] = (),
                         gathered: bool = False) -> str:
        """Write rows for a partitioned table to a new folder, which readers do not see yet.

        ``new_columns`` are written although the table still lacks them.
        Rows of one partition are gathered first, so that not every task adds a file to every
        partition; adaptive execution splits the partitions that are too large for a task.
        ``gathered`` rows lie together already and are written where they are.
        """
        (part,) = self._partition_columns(table)
        folder = self._folder(table)
        target = self.table(table).schema
        rows = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields),
                           *new_columns)
        if not gathered:
            rows = rows.hint("rebalance", F.col(part))
        rows.write.mode("errorifexists").partitionBy(part).parquet(folder)
        return folder

    def partitions_in(self, table: str, folder: str) -> set[str]:
        """Partition values, as text, that a folder from :meth:`write_partitions` holds."""
        (part,) = self._partition_columns(table)
        return {unquote(name[len(part) + 1:]) for name in fs.subfolders(self.spark, folder)
                if name.startswith(part + "=")}

    def partitions(self, table: str) -> set[str]:
        """Partition values of the table, as text."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return {unquote(r[0].split("=", 1)[1]) for r in rows}

    def in_partitions(self, table: str, values: set[str]) -> Column:
        """Condition for rows of the given partitions, which prunes the scan to them."""
        (part,) = self._partition_columns(table)
        kind = self.table(table).schema[part].dataType
        known = [F.lit(v).cast(kind) for v in sorted(values - {NO_VALUE})]
        return F.col(part).isin(known) | F.col(part).isNull() if NO_VALUE in values else F.col(part).isin(known)

    def publish_partitions(self, table: str, folder: str, values: set[str]) -> None:
        """Point the given partitions at their sub-folders of ``folder``; those that have none
        there are dropped from the table."""
        (part,) = self._partition_columns(table)
        written = {
            unquote(name[len(part) + 1:]): f"{folder}/{name}"
            for name in fs.subfolders(self.spark, folder)
            if name.startswith(part + "=")
        }
        name = self.name(table)
        existing = self.partitions(table)

        def spec(v: str) -> str:
            return f"PARTITION (`{part}` = {'NULL' if v == NO_VALUE else _sql_text(v)})"

        added = sorted(v for v in values if v in written and v not in existing)
        moved = sorted(v for v in values if v in written and v in existing)
        dropped = sorted(v for v in values if v not in written and v in existing)
        if added:
            clauses = " ".join(f"{spec(v)} LOCATION {_sql_text(written[v])}" for v in added)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        for v in moved:
            self.spark.sql(f"ALTER TABLE {name} {spec(v)} SET LOCATION {_sql_text(written[v])}")
        if dropped:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(spec(v) for v in dropped))
        self.spark.catalog.refreshTable(name)


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column of the rows to write.

    The result has one entry per touched partition (a date, a month or a file), so
    collecting it stays small however many rows there are.
    """
    return [r[0] for r in df.select(column).distinct().collect()]
