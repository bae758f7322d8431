"""Merge-on-read upserts that write only changed rows, for tables too large to rewrite per load."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from lakeprep.functions.names import quoted
from lakeprep.sources import files
from lakeprep.sources.keyed_table import KeyedTable, PartitionChange
from lakeprep.sources.zone import Zone

# Compact once the ratio of change log rows to base table rows exceeds this threshold.
COMPACTION_RATIO = 0.2

BEGUN, ENDED = ".begun", ".ended"


@dataclass(frozen=True)
class LoggedChanges:
    """Number of rows that a merge appended to the change log."""

    added: int


@dataclass(frozen=True)
class LoggedTable:
    """A keyed table that appends changes to a log and periodically compacts them into its base.

    The warehouse contains ``<name>_base``, ``<name>_changes`` and a ``<name>`` view of the current
    rows. A logged change is never older than the base row with the same key, and duplicate log
    entries are harmless, so a merge can be safely interrupted at any point. Concurrent writers are
    not supported.
    """

    name: str
    zone: Zone
    base: KeyedTable

    @classmethod
    def open(
        cls, template: KeyedTable, load_initial_df: Callable[[], DataFrame]
    ) -> Self:
        """Create the table if needed, register it, and resume any interrupted compaction."""
        table_zone = replace(template.zone, root=template.zone.path(template.name))
        base = replace(template, zone=table_zone, name=f"{template.name}_base").open(
            load_initial_df
        )
        table = cls(template.name, template.zone, base)
        table._declare()
        markers = files.list_children(table_zone.spark, table._marks)
        for run_id in [
            marker.removesuffix(BEGUN) for marker in markers if marker.endswith(BEGUN)
        ]:
            if run_id + ENDED not in markers:
                table.compact(run_id)
        return table

    def read(self) -> DataFrame:
        return self.base.warehouse.read(self.name)

    def merge(self, updates_df: DataFrame) -> list[LoggedChanges | PartitionChange]:
        """Upsert like :meth:`KeyedTable.merge`, but defer file rewrites until compaction is due."""
        count_before = self._logged().count()
        changed_df = self.base.news(updates_df, self.read())
        if changed_df.isEmpty():
            return []
        changed_df.write.parquet(
            self.base.zone.path(self._log), mode="append", compression="snappy"
        )
        count_after = self._logged().count()
        needs_compaction = count_after > COMPACTION_RATIO * self.base.read().count()
        return [
            LoggedChanges(count_after - count_before),
            *(self.compact() if needs_compaction else []),
        ]

    def compact(self, run_id: str | None = None) -> list[PartitionChange]:
        """Rewrite the base partitions affected by the change log, then truncate the log."""
        marker_prefix = files.join(self._marks, run_id or files.unique_name("run"))
        files.touch(self.zone.spark, marker_prefix + BEGUN)
        partition_changes = self.base.merge(self._logged())
        self._empty_log()
        self._refresh_log()
        files.touch(self.zone.spark, marker_prefix + ENDED)
        return partition_changes

    @property
    def _log(self) -> str:
        return f"{self.name}_changes"

    @property
    def _marks(self) -> str:
        return files.join(self.base.zone.root, "_compactions")

    def _logged(self) -> DataFrame:
        self._refresh_log()
        return self.base.warehouse.read(self._log)

    def _refresh_log(self) -> None:
        """Refresh the log table, since the catalog does not detect file changes automatically."""
        self.zone.spark.catalog.refreshTable(self.base.warehouse.identifier(self._log))

    def _empty_log(self) -> None:
        self.base.zone.write(self._log, self.base.read().limit(0))

    def _declare(self) -> None:
        warehouse = self.base.warehouse
        log_path = self.base.zone.path(self._log)
        if not files.exists(warehouse.spark, log_path):
            self._empty_log()
        warehouse.declare(self._log, log_path, self.base.types)
        base_table, log_table = map(warehouse.identifier, (self.base.name, self._log))
        columns = ", ".join(map(quoted, self.base.types))
        key = quoted(self.base.key)
        order_by = ", ".join(map(quoted, self.base.order))
        latest_sql = f"max_by(struct({columns}), struct({order_by})) AS latest"
        warehouse.declare_view(
            self.name,
            f"SELECT {columns} FROM {base_table} ANTI JOIN {log_table} USING ({key}) "
            f"UNION ALL SELECT latest.* FROM (SELECT {latest_sql} FROM {log_table} GROUP BY {key})",
        )
