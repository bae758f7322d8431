"""Crash-safe overwrite of a table with data derived from that same table."""

from pyspark.sql import DataFrame

from lakeprep.sources import files
from lakeprep.sources.zone import Zone, write_compact, write_table

STAGED_TABLES = "_staged"
APPLIED_SUFFIX = ".applied"


def overwrite_table_via_staging(zone: Zone, name: str, rows: DataFrame) -> None:
    """Write all rows to a staging directory, then overwrite the table from the staged copy.

    After an interruption, :func:`recover_pending_overwrite` must run before the table is read.
    """
    staging_dir = files.ManagedFolder(
        zone.spark, zone.section(STAGED_TABLES).path(name), "rows"
    )
    write_compact(rows, staging_dir.path)
    _apply(zone, name, staging_dir.path)
    staging_dir.remove()


def recover_pending_overwrite(zone: Zone, name: str) -> None:
    """Retry the copy step of an interrupted :func:`overwrite_table_via_staging`, if any."""
    staging_root = zone.section(STAGED_TABLES).path(name)
    entries = files.list_children(zone.spark, staging_root)
    for folder in (entry.rstrip("/") for entry in entries if entry.endswith("/")):
        staging_path = files.join(staging_root, folder)
        if folder + APPLIED_SUFFIX not in entries and files.is_complete(
            zone.spark, staging_path
        ):
            _apply(zone, name, staging_path)


def _apply(zone: Zone, name: str, staging_path: str) -> None:
    """Overwrite the table with the staged data and write a completion marker.

    The marker is outside the staging directory, so a partially deleted directory is never mistaken
    for a pending overwrite.
    """
    write_table(
        zone.spark.read.parquet(staging_path), zone.locate().get(name, zone.path(name))
    )
    files.touch(zone.spark, staging_path + APPLIED_SUFFIX)
