"""Read and parse delimited source files from the landing zone.

Files are processed as DataFrame rows rather than in a driver-side loop. The table name, delimiter
and header are derived as columns, so a single query plan parses a million files with any mix of
layouts. The input is either a directory or a packed Parquet table of ``file_path``,
``modified_at`` and ``content``, a common way to store large numbers of small files.

A file's table name is its base name up to the first dot. The first line is the header, and each
remaining non-empty line is a record.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions import delimited
from lakeprep.functions.names import quoted, text_array_literal, text_literal
from lakeprep.operators.joins import lookup
from lakeprep.operators.reshape import create_literal_df
from lakeprep.session import LARGE_FILE_BYTES
from lakeprep.sources import files
from lakeprep.sources.scratch import materialize
from lakeprep.sources.zone import PARQUET_SUFFIX, Zone
from lakeprep.spec import TableSpec

PACKED_TABLE = "landing_files"
PACKED_SCHEMA = "file_path string, modified_at timestamp_ntz, content string"

# These columns order records from oldest to newest delivery and uniquely identify each record.
DELIVERY_TYPES = {
    "modified_at": "timestamp_ntz",
    "file_path": "string",
    "line_no": "bigint",
}
DELIVERY_ORDER = tuple(DELIVERY_TYPES)

# File status values.
IGNORED = "ignored"
EMPTY = "empty"
NO_DELIMITER = "no_delimiter"
ACCEPTED = "accepted"
HIDDEN = "hidden"
REJECTED_STATUSES = (EMPTY, NO_DELIMITER, HIDDEN)

_FILE_METADATA_COLUMNS = (
    "file_path",
    "modified_at",
    "table_name",
    "delimiter",
    "column_names",
)


@dataclass(frozen=True)
class Landing:
    """Metadata and records for a set of landing files.

    Attributes:
        files: One row per file with ``file_path``, ``modified_at``, ``table_name``, ``size_bytes``
            and ``status``, plus ``delimiter`` and ``column_names`` for accepted files.
        lines: One row per record of an accepted file with ``line_no`` (counting the header and
            empty lines), the ``line`` text, and the file metadata except size and status.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load files from a directory, or from a packed table if the path ends in ``.parquet``."""
        if is_packed(path):
            return cls.from_packed(spark.read.parquet(str(path)), by_table=True)
        return cls.from_folder(spark, str(path))

    @classmethod
    def from_packed(cls, packed_df: DataFrame, *, by_table: bool = False) -> Self:
        """Unpack a table that stores one file per row.

        Set ``by_table`` when tables will be read one at a time. The files are then materialized
        sorted by table name, so each read can skip the Parquet pages of other tables.
        """
        size_bytes = F.octet_length("content").cast("bigint")
        contents_df = packed_df.withColumns(
            {"table_name": _table_name(), "size_bytes": size_bytes}
        )
        if by_table:
            contents_df = materialize(contents_df.sortWithinPartitions("table_name"))
        files_df = _describe_packed_files(contents_df)
        is_large = F.col("size_bytes") > LARGE_FILE_BYTES.of(packed_df.sparkSession)
        large_file_lines_df = _explode_lines(files_df.filter(is_large)).repartition(
            "file_path", "index"
        )
        return cls._of(
            files_df,
            _explode_lines(files_df.filter(~is_large)).union(large_file_lines_df),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read a directory recursively, including subdirectories named ``_*`` or ``.*``.

        Spark cannot read files whose names have those prefixes, so they are rejected as ``hidden``.
        """
        root = files.qualify_path(spark, folder)
        hidden_entries = list(files.list_hidden_entries(spark, root))
        paths = [root, *(entry.path for entry in hidden_entries if entry.is_folder)]
        binary_df = _read_binary_files(spark, paths)
        skipped_entries = [
            entry for entry in hidden_entries if not entry.is_folder
        ] + _find_empty_files(binary_df)
        return cls._read(binary_df, root, paths)._beside(
            cls._unread(spark, root, skipped_entries)
        )

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str, paths: Sequence[str]) -> Self:
        """Read the given files from a directory, skipping zero-byte files."""
        return cls._read(
            _read_binary_files(spark, paths), files.qualify_path(spark, folder), paths
        )

    @classmethod
    def from_empty_files(cls, spark: SparkSession, folder: str) -> Self:
        """Load a directory's zero-byte files, which Spark lists but omits from scans."""
        root = files.qualify_path(spark, folder)
        return cls._unread(
            spark, root, _find_empty_files(_read_binary_files(spark, [root]))
        )

    @classmethod
    def _read(cls, binary_df: DataFrame, root: str, paths: Sequence[str]) -> Self:
        """Parse files, reading those within the size limit whole to avoid a header-to-line join."""
        listing_df = binary_df.select(
            _relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            F.col("length").alias("size_bytes"),
            F.col("content").cast("string"),
        ).withColumn("table_name", _table_name())
        size_limit = LARGE_FILE_BYTES.of(binary_df.sparkSession)
        is_csv = _is_csv("file_path")
        csv_files_df = listing_df.filter(is_csv)
        ignored_df = listing_df.filter(~is_csv)
        small_files_df = _describe_packed_files(
            csv_files_df.filter(F.col("size_bytes") <= size_limit)
        )
        ignored_df = _describe_packed_files(ignored_df.withColumn("content", F.lit("")))
        landing = cls._of(
            small_files_df.unionByName(ignored_df), _explode_lines(small_files_df)
        )

        large_files_df = csv_files_df.filter(F.col("size_bytes") > size_limit).drop(
            "content"
        )
        if large_files_df.isEmpty():
            return landing
        patterns = list(map(files.literal_pattern, paths))
        text_df = binary_df.sparkSession.read.text(
            patterns, lineSep="\n", recursiveFileLookup=True
        )
        lines_df = _materialize_lines(
            text_df.filter(F.col("_metadata.file_size") > size_limit), root
        )
        return landing._beside(cls._in_blocks(large_files_df, lines_df))

    @classmethod
    def _in_blocks(cls, listing_df: DataFrame, lines_df: DataFrame) -> Self:
        """Parse large files split across tasks, using a block index to assign line numbers."""
        blocks_df = _index_blocks(lines_df)
        headers_df = blocks_df.filter("lines_before = 0").select(
            "file_path", "first_line"
        )
        files_df = _describe_files(
            listing_df.join(headers_df, "file_path"), F.col("first_line"), F.lit(False)
        )
        files_df = materialize(
            files_df.select(*_FILE_METADATA_COLUMNS, "size_bytes", "status")
        )
        accepted_df = files_df.filter(F.col("status") == ACCEPTED).drop("table_name")
        block_index_df = materialize(
            blocks_df.drop("first_line").join(accepted_df, "file_path")
        )
        joined_df = lookup(lines_df, block_index_df, ["file_path", "block"]).dropna(
            subset="delimiter"
        )
        line_index = F.expr("lines_before + ordinal - first_ordinal")
        return cls._of(files_df, joined_df.withColumn("index", line_index))

    @classmethod
    def _unread(
        cls, spark: SparkSession, root: str, entries: Iterable[files.Entry]
    ) -> Self:
        metadata_rows = (
            (entry.uri, entry.modified_millis, entry.size_bytes) for entry in entries
        )
        metadata_df = create_literal_df(
            spark, metadata_rows, "uri string, millis bigint, size_bytes bigint"
        )
        listing_df = metadata_df.select(
            _relative_path(F.col("uri"), root).alias("file_path"),
            F.timestamp_millis("millis").cast("timestamp_ntz").alias("modified_at"),
            "size_bytes",
            F.lit("").alias("content"),
        )
        files_df = _describe_packed_files(
            listing_df.withColumn("table_name", _table_name())
        )
        status = F.expr(
            f"if(status = '{EMPTY}' AND size_bytes > 0, '{HIDDEN}', status)"
        )
        # Spark evaluates local relations during planning, which is not thread-safe when the lines
        # are read concurrently. Derive the lines from a separate empty DataFrame instead.
        empty_df = spark.createDataFrame([], files_df.schema).limit(0)
        return cls._of(files_df.withColumn("status", status), _explode_lines(empty_df))

    @classmethod
    def _of(cls, files_df: DataFrame, lines_df: DataFrame) -> Self:
        return cls(
            files_df.select(*_FILE_METADATA_COLUMNS, "size_bytes", "status"),
            _filter_data_lines(lines_df),
        )

    def _beside(self, other: Self) -> Self:
        return type(self)(self.files.union(other.files), self.lines.union(other.lines))

    def records(self) -> DataFrame:
        """Split each line into ``fields`` and flag whether the field count matches the header."""
        fields = delimited.split_fields(F.col("line"), F.col("delimiter"))
        # Wrap the split in a generator so it is evaluated once instead of again in every filter.
        parsed_df = self.lines.select("*", F.explode(F.array(fields)).alias("fields"))
        return parsed_df.withColumn(
            "is_well_formed", F.size("fields") == F.size("column_names")
        )

    def deliveries(self, spec: TableSpec) -> DataFrame:
        """Return one table's records with the ``DELIVERY_ORDER`` columns, then its raw columns."""
        return extract_table_rows(
            self.records(), spec.name, spec.raw_names, *DELIVERY_ORDER
        )

    def stacked_records(self, specs: Iterable[TableSpec]) -> DataFrame:
        """Return multiple tables' records as ``table_name``, ``column_names`` and ``row_values``.

        Both arrays follow the table's raw column order, regardless of the source file's layout.
        """
        matched_df = self.records().join(
            expected_layouts(self.lines.sparkSession, specs), "table_name"
        )
        values_sql = (
            f"transform(expected, name -> {delimited.field_by_name_sql('name')})"
        )
        stacked_df = matched_df.selectExpr("table_name", "expected", values_sql)
        return stacked_df.toDF("table_name", "column_names", "row_values")


def is_packed(path: str) -> bool:
    """Return whether a landing path refers to a packed table rather than a directory of files."""
    return str(path).rstrip("/").endswith(PARQUET_SUFFIX)


def expected_layouts(spark: SparkSession, specs: Iterable[TableSpec]) -> DataFrame:
    """Return one row per ``table_name`` with its ``expected`` raw column names."""
    layouts = ((spec.name, spec.raw_names) for spec in specs)
    return create_literal_df(
        spark, layouts, "table_name string, expected array<string>"
    )


def read_packed_landing(spark: SparkSession, folder: str) -> Landing:
    """Load landing files from a zone's packed ``landing_files`` table."""
    return Landing.from_packed(Zone(spark, folder).read(PACKED_TABLE))


def with_delivery_types(records_df: DataFrame) -> DataFrame:
    """Cast the ``DELIVERY_ORDER`` columns to the same types for directory and packed sources."""
    return records_df.withColumns(
        {
            name: F.col(name).cast(data_type)
            for name, data_type in DELIVERY_TYPES.items()
        }
    )


def extract_table_rows(
    records_df: DataFrame, table_name: str, columns: Sequence[str], *leading_exprs: str
) -> DataFrame:
    """Select one table's records as ``leading_exprs`` followed by fields matched by header name.

    A single expression maps all fields, and the lookup is skipped if they are already in order.
    """
    columns_sql = text_array_literal(columns)
    is_aligned = f"column_names = {columns_sql} AND NOT array_contains(fields, '')"
    fields_sql = f"if({is_aligned}, fields, transform({columns_sql}, name -> {delimited.field_by_name_sql('name')}))"
    table_df = records_df.filter(f"table_name = {text_literal(table_name)}")
    column_exprs = (
        f"get(picked, {index}) AS {quoted(name)}" for index, name in enumerate(columns)
    )
    return table_df.selectExpr(
        "*", f"explode(array({fields_sql})) AS picked"
    ).selectExpr(*leading_exprs, *column_exprs)


def _table_name() -> Column:
    return F.lower(F.substring_index(F.substring_index("file_path", "/", -1), ".", 1))


def _is_csv(column_name: str) -> Column:
    return F.lower(column_name).endswith(".csv")


def _describe_files(
    listing_df: DataFrame, first_line: Column, is_empty: Column
) -> DataFrame:
    header = F.col("header")
    delimiter = F.col("delimiter")
    status = (
        F.when(~_is_csv("file_path"), IGNORED)
        .when(delimiter.isNotNull(), ACCEPTED)
        .when(is_empty, EMPTY)
        .otherwise(NO_DELIMITER)
    )
    return (
        listing_df.withColumn("header", delimited.clean_header(first_line))
        .withColumn(
            "delimiter",
            F.when(_is_csv("file_path"), delimited.detect_delimiter(header)),
        )
        .withColumns(
            {
                "status": status,
                "column_names": delimited.column_names(header, delimiter),
            }
        )
    )


def _describe_packed_files(packed_df: DataFrame) -> DataFrame:
    content = F.col("content")
    is_empty = content.isin("", delimited.BYTE_ORDER_MARK)
    return _describe_files(packed_df, F.substring_index(content, "\n", 1), is_empty)


def _explode_lines(files_df: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("content", "\n")).alias("index", "text")
    return files_df.filter(F.col("status") == ACCEPTED).select(
        *_FILE_METADATA_COLUMNS, lines
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((F.col("index") > 0) & ~F.col("text").isin("", "\r")).select(
        *_FILE_METADATA_COLUMNS,
        (F.col("index") + 1).alias("line_no"),
        delimited.strip_carriage_return(F.col("text")).alias("line"),
    )


def _materialize_lines(text_df: DataFrame, root: str) -> DataFrame:
    """Materialize lines with their block offsets, since ordinals are only valid within one scan."""
    lines_df = text_df.filter(_is_csv("_metadata.file_name")).select(
        _relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("ordinal"),
        F.col("value").alias("text"),
    )
    return materialize(lines_df.withColumn("table_name", _table_name()))


def _index_blocks(lines_df: DataFrame) -> DataFrame:
    """Return the first line, first ordinal and number of preceding lines for each file block."""
    blocks_df = lines_df.groupBy("file_path", "block").agg(
        F.count("*").alias("line_count"),
        F.min("ordinal").alias("first_ordinal"),
        F.min_by("text", "ordinal").alias("first_line"),
    )
    cumulative_lines = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    return materialize(
        blocks_df.withColumn("lines_before", cumulative_lines - F.col("line_count"))
    )


def _read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    patterns = list(map(files.literal_pattern, paths))
    return spark.read.load(patterns, format="binaryFile", recursiveFileLookup=True)


def _find_empty_files(binary_df: DataFrame) -> list[files.Entry]:
    scanned_df = binary_df.select(F.col("_metadata.file_path").alias("uri"))
    listed_df, scanned_df = (
        uris_df.withColumn("path", _relative_path(F.col("uri"), ""))
        for uris_df in (files.get_input_file_uris(binary_df), scanned_df)
    )
    unscanned_rows = listed_df.join(scanned_df, "path", "left_anti").toLocalIterator()
    return [
        files.get_file_status(binary_df.sparkSession, row.uri) for row in unscanned_rows
    ]


def _relative_path(uri: Column, root: str) -> Column:
    """Decode a percent-encoded file URI into a path relative to ``root``."""
    scheme_and_host = "^[^/]*(//[^/]*)?"
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    root_path = re.sub(scheme_and_host, "", root.rstrip("/"))
    return F.substr(
        F.regexp_replace(decoded, scheme_and_host, ""), F.lit(len(root_path) + 2)
    )
