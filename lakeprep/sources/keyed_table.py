"""Upserts into a plain, partitioned Parquet warehouse table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted, text_literal
from lakeprep.operators.changes import latest_per_key
from lakeprep.operators.joins import lookup, semi_join
from lakeprep.sources import files
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.scratch import materialize
from lakeprep.sources.zone import Zone, write_partitions, write_table

STAGING = "_staging"
APPLIED_SUFFIX = ".applied"
KEPT, REMOVED, ADDED = "kept", "removed", "added"


@dataclass(frozen=True)
class PartitionChange:
    """Counts of the rows a merge kept, removed and added in one partition."""

    partition: int | str | None
    kept: int
    removed: int
    added: int

    @property
    def is_emptied(self) -> bool:
        return self.kept + self.added == 0


@dataclass(frozen=True)
class KeyedTable:
    """A table stored in a zone and registered in a warehouse, with support for upserts by key.

    Parquet overwrites are not atomic, so a merge first writes the full new contents of the affected
    partitions to a staging directory, then copies them into the table. A merge interrupted during
    staging leaves the table unchanged; one interrupted later is completed the next time the table
    is opened. Concurrent writers are not supported.

    Attributes:
        types: Mapping of column names to data types.
        key: Merge key column, used to match changes to existing rows.
        order: Ordering columns that determine which change is newer; null in the initial rows.
        partition_by: Partition column.
        partition_rule: Expression that derives the partition column, or None if the input has it.
    """

    warehouse: Warehouse
    zone: Zone
    name: str
    types: Mapping[str, str]
    key: str
    order: Sequence[str]
    partition_by: str
    partition_rule: Column | None = None

    def open(self, load_initial_rows: Callable[[], DataFrame]) -> Self:
        """Create the table if needed, register it in the catalog and recover interrupted merges."""
        spark = self.zone.spark
        path = self.zone.path(self.name)
        if not (
            files.is_complete(spark, path) or files.exists(spark, self._staging_root)
        ):
            rows = load_initial_rows().withColumns(
                {name: F.lit(None) for name in self.order}
            )
            write_table(self._conform(rows), path, self.partition_by)
        self.warehouse.declare(self.name, path, self.types, self.partition_by)
        self._finish_stopped_merges()
        return self

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name).select(*self.types)

    def merge(self, changes: DataFrame) -> list[PartitionChange]:
        """Upsert the latest change per key, replacing that key's rows across all partitions.

        A change is applied only if it is newer than the stored row, so out-of-order and replayed
        changes are safe. Changes with a null key are skipped. Only partitions that lose or gain a
        row are rewritten.
        """
        self._finish_stopped_merges()
        staging = files.ManagedFolder(self.zone.spark, self._staging_root, "merge")
        upserts = write_table(
            self.news(changes, self.read()), files.join(staging.path, "changes")
        )
        partition_changes = []
        if affected_partitions := self._touched_partitions(upserts):
            upsert_keys = upserts.select(self.key, F.lit(REMOVED).alias("_action"))
            existing = lookup(
                self._rows_in(affected_partitions), upsert_keys, [self.key]
            ).fillna({"_action": KEPT})
            rows = existing.unionByName(upserts.withColumn("_action", F.lit(ADDED)))
            write_table(rows, files.join(staging.path, "rows"))
            partition_changes = self._apply(staging.path)
        staging.remove()
        return partition_changes

    def news(self, changes: DataFrame, current: DataFrame) -> DataFrame:
        """Return the latest change per key, unless ``current`` has the same or a newer version."""
        latest = materialize(
            latest_per_key(self._conform(changes), self.key, self.order)
        )
        version = F.struct(*self.order)
        current_versions = current.filter(F.isnotnull(self.order[0])).select(
            self.key, version.alias("_held")
        )
        matched_versions = current_versions.join(
            latest.select(self.key), self.key, "left_semi"
        )
        joined = latest.join(matched_versions, self.key, "left")
        return joined.filter(F.isnull("_held") | (version > F.col("_held"))).select(
            *self.types
        )

    @property
    def _staging_root(self) -> str:
        return self.zone.section(STAGING).path(self.name)

    def _conform(self, rows: DataFrame) -> DataFrame:
        if self.partition_rule is not None:
            rows = rows.withColumn(self.partition_by, self.partition_rule)
        casts = (
            f"CAST({quoted(name)} AS {dtype})" for name, dtype in self.types.items()
        )
        return rows.selectExpr(*casts)

    def _touched_partitions(self, changes: DataFrame) -> list[int | str | None]:
        """Return the partitions that lose or gain a row, scanning only the table's key column."""
        column = self.partition_by
        matched_partitions = semi_join(
            self.read(), changes.select(self.key), [self.key]
        ).select(column)
        return [
            row[0]
            for row in matched_partitions.union(changes.select(column))
            .distinct()
            .collect()
        ]

    def _rows_in(self, partitions: Sequence[int | str | None]) -> DataFrame:
        column = F.col(self.partition_by)
        in_partitions = column.isin(
            [value for value in partitions if value is not None]
        )
        return self.read().filter(
            in_partitions | column.isNull() if None in partitions else in_partitions
        )

    def _finish_stopped_merges(self) -> None:
        entries = set(files.list_children(self.zone.spark, self._staging_root))
        folders = [entry.rstrip("/") for entry in entries if entry.endswith("/")]
        for folder in folders:
            staging_path = files.join(self._staging_root, folder)
            is_staged = files.is_complete(
                self.zone.spark, files.join(staging_path, "rows")
            )
            if is_staged and folder + APPLIED_SUFFIX not in entries:
                self._apply(staging_path)

    def _apply(self, staging_path: str) -> list[PartitionChange]:
        """Overwrite the affected partitions with the staged rows. This is idempotent."""
        spark = self.zone.spark
        path = self.zone.path(self.name)
        staged = spark.read.parquet(files.join(staging_path, "rows"))
        action_counts = staged.groupBy(self.partition_by).agg(
            *(
                F.count_if(F.col("_action") == action)
                for action in (KEPT, REMOVED, ADDED)
            )
        )
        partition_changes = [PartitionChange(*row) for row in action_counts.collect()]

        rows = staged.filter(F.col("_action") != REMOVED).select(*self.types)
        write_partitions(rows, path, self.partition_by)
        if empty_partitions := [
            change.partition for change in partition_changes if change.is_emptied
        ]:
            self._clear_partitions(empty_partitions)
        self.warehouse.sync_partitions(self.name)
        spark.catalog.refreshTable(self.warehouse.identifier(self.name))
        files.touch(spark, staging_path + APPLIED_SUFFIX)
        return partition_changes

    def _clear_partitions(self, partitions: Sequence[int | str | None]) -> None:
        """Truncate partitions explicitly, since a dynamic overwrite skips those with no new rows.

        Spark can target the null partition only for a string column, so this uses a temporary
        external table at the same location with the partition column declared as a string.
        """
        spark, column = self.zone.spark, self.partition_by
        temp_table = files.unique_name(self.name)
        column_types = {**self.types, column: "string"}
        self.warehouse.declare(
            temp_table, self.zone.path(self.name), column_types, column
        )
        empty_query = (
            f"SELECT {', '.join(['NULL'] * (len(column_types) - 1))} WHERE false"
        )
        for value in partitions:
            literal = "NULL" if value is None else text_literal(str(value))
            spark.sql(
                f"INSERT OVERWRITE {self.warehouse.identifier(temp_table)} "
                f"PARTITION ({quoted(column)} = {literal}) {empty_query}"
            )
        self.warehouse.drop(temp_table)
