"""Data lake zones: directories that contain one Parquet table per entry."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeprep.concurrency import run_concurrently
from lakeprep.sources import files

PARQUET_SUFFIX = ".parquet"
UNNAMED_TABLE_FOLDER = "(unnamed)"

# Lineage columns added by streaming jobs; they are metadata, not part of the source record.
FILE_MARK, BATCH_MARK = "_source_file", "_batch"


class MissingTableError(LookupError):
    """Raised when a requested table does not exist in a zone."""


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` as Snappy-compressed Parquet and read it back.

    Rows are rebalanced before a partitioned write, so a small partition gets one file and a skewed
    one is split across tasks. Existing partitions that receive no rows are deleted.
    """
    _overwrite(rows, path, partition_by, "static")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_compact(rows: DataFrame, path: str) -> DataFrame:
    """Write like :func:`write_table`, using Parquet v2 and zstd for data that only Spark reads."""
    writer = rows.write.option("parquet.writer.version", "v2")
    writer.parquet(path, mode="overwrite", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_by, "dynamic")


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an append-only table, returning an empty DataFrame until its first append commits."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def append_new_records(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys are not yet in the table at ``path``, and return the full table."""
    existing_df = read_or_empty(rows.sparkSession, path, rows.schema)
    new_df = rows.join(existing_df, list(keys), "left_anti")
    new_df.write.parquet(path, mode="append", compression="snappy")
    return read_or_empty(rows.sparkSession, path, rows.schema)


@dataclass(frozen=True)
class Zone:
    """A directory of tables, each a ``name`` directory or a ``name.parquet`` file or directory.

    Table names are lowercase. Table discovery skips entries that start with an underscore or a
    dot, so reports and working files can be stored alongside the tables.
    """

    spark: SparkSession
    root: str

    def locate(self, names: Iterable[str] | None = None) -> dict[str, str]:
        """Return the paths of the named tables, which must exist, or of all tables by default."""
        table_paths = self._discover()
        names = list(table_paths if names is None else names)
        if missing := [name for name in names if name not in table_paths]:
            raise MissingTableError(f"{self.root} has no table {', '.join(missing)}")
        return {name: table_paths[name] for name in names}

    def path(self, name: str) -> str:
        """Return the output path for a table."""
        return files.join(self.root, _encode_folder_name(name))

    def section(self, folder: str) -> Self:
        """Return a zone rooted at a subdirectory, whose name should start with an underscore."""
        return replace(self, root=files.join(self.root, folder))

    def read(self, name: str) -> DataFrame:
        return self.read_all([name])[name]

    def read_all(
        self, names: Iterable[str] | None = None, *, with_marks: bool = False
    ) -> dict[str, DataFrame]:
        """Read the named tables, or all tables, merging the schemas of each table's files."""
        paths = self.locate(names)
        return run_concurrently(
            self.spark, lambda name: self._load(paths[name], with_marks), paths
        )

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        return write_table(rows, self.path(name), partition_by)

    def _discover(self) -> dict[str, str]:
        table_paths: dict[str, str] = {}
        for entry in files.list_children(self.spark, self.root):
            if entry.startswith(("_", ".")) or not entry.endswith(
                ("/", PARQUET_SUFFIX)
            ):
                continue
            name = _decode_table_name(entry)
            path = files.join(self.root, entry.rstrip("/"))
            if name in table_paths:
                raise ValueError(
                    f"both {table_paths[name]} and {path} hold table {name}"
                )
            table_paths[name] = path
        return table_paths

    def _load(self, path: str, with_marks: bool) -> DataFrame:
        df = self.spark.read.parquet(path, mergeSchema=True)
        if (BATCH_MARK, "int") in df.dtypes and not with_marks:
            df = df.drop(FILE_MARK, BATCH_MARK)
        normalized_names = [name.strip(" ").lower() for name in df.columns]
        return df if normalized_names == df.columns else df.toDF(*normalized_names)


def _overwrite(
    rows: DataFrame, path: str, partition_by: str | None, partition_mode: str
) -> None:
    rebalanced_df = (
        rows.hint("rebalance", F.col(partition_by)) if partition_by else rows
    )
    writer = rebalanced_df.write.option("partitionOverwriteMode", partition_mode)
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression="snappy"
    )


def _encode_folder_name(table_name: str) -> str:
    """Escape a table name, which comes from a source file, as one non-hidden directory name."""
    escaped = quote(table_name, safe="").replace(".", "%2E")
    if escaped.startswith("_"):
        return "%5F" + escaped[1:]
    return escaped or UNNAMED_TABLE_FOLDER


def _decode_table_name(entry: str) -> str:
    folder = entry.rstrip("/").removesuffix(PARQUET_SUFFIX)
    return "" if folder == UNNAMED_TABLE_FOLDER else unquote(folder).lower()
