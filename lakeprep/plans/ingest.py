"""Ingest job: load delivered files into string-typed raw tables, and report on those files."""

import logging
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.functions.delimited import count_fields
from lakeprep.operators.joins import lookup, union_all
from lakeprep.operators.reshape import COLUMN_KEY, create_literal_df
from lakeprep.operators.windows import with_group_aggregates
from lakeprep.sources import files
from lakeprep.sources.landing import (
    ACCEPTED,
    PACKED_TABLE,
    REJECTED_STATUSES,
    Landing,
    expected_layouts,
    read_packed_landing,
    extract_table_rows,
)
from lakeprep.sources.scratch import unique_scratch_path
from lakeprep.sources.zone import PARQUET_SUFFIX, Zone, write_table

log = logging.getLogger(__name__)

FILE_REPORT = "_files"
MALFORMED_RECORDS = "malformed_records"


class UnwrittenTableError(RuntimeError):
    """Raised when an ingest run could not write some of its tables."""


@dataclass(frozen=True)
class IngestResult:
    """The output of an ingest run: raw tables, the file report, and any quarantined records.

    ``failures`` maps each table that could not be written to its error.
    """

    tables: dict[str, DataFrame]
    files: DataFrame
    quarantined: DataFrame | None
    failures: dict[str, Exception]

    @property
    def rejected_files(self) -> DataFrame:
        return self.files.filter(F.col("status").isin(*REJECTED_STATUSES))

    def require(self, tables: Container[str] | None = None) -> Self:
        """Raise :class:`UnwrittenTableError` if any of ``tables`` (default: all) failed to write."""
        if failed := [
            name for name in self.failures if tables is None or name in tables
        ]:
            raise UnwrittenTableError(f"could not write {failed}") from self.failures[
                failed[0]
            ]
        return self


def run_ingest(
    spark: SparkSession,
    landing_zone: str,
    raw_zone: str,
    *,
    layouts: Mapping[str, Sequence[str]] | None = None,
    quarantine: str | None = None,
) -> IngestResult:
    """Load files from a landing folder or packed table, and overwrite their raw tables.

    A table's schema is the union of its files' columns, unless specified in ``layouts``; tables in
    ``layouts`` are written even if they have no files. Short records are padded with nulls and long
    ones truncated, unless a ``quarantine`` folder is given, in which case they go to its
    ``malformed_records`` table. Files that cannot be loaded do not fail the run: each file's status
    is reported in ``_files`` under the raw zone. A failed table write does not block other tables;
    see :meth:`IngestResult.require`. Each write is a full overwrite, so an interrupted run is safe
    to retry. Tables loaded by the previous run that have no files in this one are truncated. Other
    tables in the raw zone are left unchanged.
    """
    files.require_no_overlap(spark, landing_zone, raw_zone)
    landing = Landing.open(spark, landing_zone)
    zone = Zone(spark, raw_zone)
    _truncate_stale_tables(zone, landing)
    report = write_file_report(landing, files.join(raw_zone, FILE_REPORT))
    layouts = {**infer_table_layouts(report), **(layouts or {})}

    records, quarantined = landing.records(), None
    if quarantine:
        quarantined = Zone(spark, quarantine).write(
            MALFORMED_RECORDS, _find_malformed_records(landing.lines)
        )
        records = records.filter("is_well_formed")

    failures: dict[str, Exception] = {}

    def write_raw_table(table: str) -> DataFrame | None:
        try:
            return zone.write(table, extract_table_rows(records, table, layouts[table]))
        except (Py4JJavaError, PySparkException) as error:
            log.error(
                "table %s of %d columns was not written: %s",
                table,
                len(layouts[table]),
                error,
            )
            failures[table] = error
            return None

    write_results = run_concurrently(spark, write_raw_table, layouts)
    tables = {name: df for name, df in write_results.items() if name not in failures}
    return IngestResult(tables, report, quarantined, failures)


def write_file_report(landing: Landing, path: str) -> DataFrame:
    """Write each file's metadata and status, and log a warning if any file is rejected."""
    report = write_table(landing.files, path)
    if num_rejected := report.filter(F.col("status").isin(*REJECTED_STATUSES)).count():
        log.warning(
            "%d files are empty or have no delimiter or a hidden name; see %s",
            num_rejected,
            path,
        )
    return report


def infer_table_layouts(file_report: DataFrame) -> dict[str, list[str]]:
    """Infer each table's columns from its accepted files, ordered by average header position."""
    headers = file_report.select(
        "table_name", F.posexplode("column_names").alias("index", "name")
    )
    positions = headers.groupBy("table_name", "name").agg(F.avg("index").alias("place"))
    layouts: dict[str, list[str]] = {}
    for table, _, name in sorted(
        positions.select("table_name", "place", "name").collect()
    ):
        layouts.setdefault(table, []).append(name)
    return layouts


def packed_path(folder: str) -> str:
    return files.join(folder, PACKED_TABLE + PARQUET_SUFFIX)


def ingest_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files, and count the rows, non-null values and characters per column."""
    tables = (
        run_ingest(spark, packed_path(folder), unique_scratch_path(spark, "raw"))
        .require()
        .tables
    )
    # Unpivot before aggregating, since a file without a header can add thousands of columns.
    cell_dfs = [create_literal_df(spark, [], "table_name string, pos int, col string")]
    cell_dfs += (
        df.select(F.lit(name).alias("table_name"), F.posexplode(F.array("*")))
        for name, df in tables.items()
    )
    agg_exprs = {
        "row_count": "count(*)",
        "filled_count": "count(col)",
        "char_count": "sum(length(col))",
    }
    stats = union_all(cell_dfs).groupBy("table_name", "pos")
    stats = stats.agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
    columns = (
        (name, *column)
        for name, df in tables.items()
        for column in enumerate(df.columns)
    )
    columns = create_literal_df(
        spark, columns, "table_name string, pos int, column_name string"
    )
    return (
        lookup(columns, stats, ["table_name", "pos"])
        .select(*COLUMN_KEY, *agg_exprs)
        .fillna(0)
    )


def quarantine_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with quarantine enabled, and return the records with too few or too many fields."""
    raw_zone = unique_scratch_path(spark, "raw")
    quarantine = unique_scratch_path(spark, "quarantine")
    result = run_ingest(spark, packed_path(folder), raw_zone, quarantine=quarantine)
    return result.require().quarantined


def discover_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each delivered file with its table, size and layout, and whether it can be loaded.

    ``status`` is ``ok`` or the reason the file yields no records: ``ignored`` (the name does not
    end in ``.csv``), ``empty``, ``no_delimiter`` or ``header_only``.
    """
    landing = read_packed_landing(spark, folder)
    record_counts = landing.lines.groupBy("file_path").count()
    is_accepted = F.col("status") == ACCEPTED
    accepted_status = F.when(F.col("count") > 0, "ok").otherwise("header_only")
    return landing.files.join(record_counts, "file_path", "left").select(
        "file_path",
        "table_name",
        "size_bytes",
        F.when(is_accepted, accepted_status).otherwise(F.col("status")).alias("status"),
        "delimiter",
        F.array_size("column_names").alias("column_count"),
        F.when(is_accepted, F.zeroifnull("count")).alias("record_count"),
    )


def ingest_cliente_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered customer records in the raw schema, with source file and line number."""
    return (
        read_packed_landing(spark, folder)
        .deliveries(retail.CLIENTE)
        .drop("modified_at")
    )


def landing_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find files of known tables whose header has missing, extra, duplicate or reordered columns.

    These files load without errors, so this is the only sign of schema drift in a source.
    Differences in case, padding or delimiter do not count as drift.
    """
    layouts = expected_layouts(spark, retail.TABLES.values())
    actual = F.col("column_names")
    expected = F.col("expected")

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    known_files = read_packed_landing(spark, folder).files.join(layouts, "table_name")
    return known_files.filter(actual != expected).select(
        "file_path",
        "table_name",
        format_difference(expected, actual).alias("missing_columns"),
        format_difference(actual, expected).alias("extra_columns"),
        is_reordered.alias("reordered"),
    )


def resent_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find accepted files that duplicate an earlier file of the same table, each with its original.

    Merges keep the latest delivery, so a resent file reverts any corrections delivered since the
    original.
    """
    packed = Zone(spark, folder).read(PACKED_TABLE)
    digests = packed.select("file_path", F.sha2("content", 256).alias("digest"))
    accepted = Landing.from_packed(packed).files.filter(F.col("status") == ACCEPTED)
    earliest = F.min(F.struct("modified_at", "file_path"))
    with_digest = accepted.join(digests, "file_path")
    with_original = with_group_aggregates(
        with_digest, ["table_name", "digest"], original=earliest
    )
    return with_original.filter("file_path != original.file_path").selectExpr(
        "file_path",
        "table_name",
        "modified_at",
        "original.file_path AS original_path",
        "original.modified_at AS original_modified_at",
    )


def _truncate_stale_tables(zone: Zone, landing: Landing) -> None:
    """Truncate tables loaded by the previous run that have no accepted files in this one.

    Call this before overwriting the file report, so an interrupted run cannot lose track of them.
    """
    report_path = files.join(zone.root, FILE_REPORT)
    if not files.is_complete(zone.spark, report_path):
        return
    prev, curr = (
        report.filter(F.col("status") == ACCEPTED).select("table_name")
        for report in (zone.spark.read.parquet(report_path), landing.files)
    )
    for name in {
        row.table_name for row in prev.subtract(curr).collect()
    } & zone.locate().keys():
        zone.write(
            name, zone.spark.createDataFrame([], zone.read(name).schema).limit(0)
        )


def _find_malformed_records(lines: DataFrame) -> DataFrame:
    field_counts = lines.select(
        "file_path",
        "line_no",
        "table_name",
        F.size("column_names").alias("expected_fields"),
        count_fields(F.col("line"), F.col("delimiter")).alias("found_fields"),
        "line",
    )
    return field_counts.filter("found_fields != expected_fields")
