"""File and directory helpers for any Hadoop file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class OverlapError(ValueError):
    """Raised when a job's output path equals or contains its input path."""


class Entry(NamedTuple):
    """File or directory metadata, including its plain path and percent-encoded URI."""

    path: str
    uri: str
    modified_millis: int
    size_bytes: int
    is_folder: bool


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of direct children, with a trailing slash on directories."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() + ("/" if status.isDirectory() else "")
        for status in file_system.listStatus(hadoop_path)
    )


def list_hidden_entries(spark: SparkSession, folder: str) -> Iterator[Entry]:
    """Recursively yield entries prefixed with ``_`` or ``.``, which Spark readers skip."""
    file_system, _ = _resolve(spark, folder)

    def glob_status(pattern: str):
        return file_system.globStatus(_resolve(spark, pattern)[1]) or []

    parent_pattern = literal_pattern(folder)
    while len(glob_status(join(parent_pattern, "*"))):
        yield from map(_status_to_entry, glob_status(join(parent_pattern, "[_.]*")))
        parent_pattern = join(parent_pattern, "*")


def get_file_status(spark: SparkSession, uri: str) -> Entry:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return _status_to_entry(
        _resolve(spark, hadoop_path.toString())[0].getFileStatus(hadoop_path)
    )


def get_input_file_uris(source: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``uri`` of each input file, built entirely within the JVM."""
    spark = source.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and host."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``target`` equals or contains ``source``, as an overwrite could destroy the input."""
    source_folder, target_folder = (
        join(qualify_path(spark, path), "") for path in (source, target)
    )
    if source_folder.startswith(target_folder):
        raise OverlapError(f"cannot write to {target}, which holds the input {source}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex}"


class ManagedFolder:
    """A uniquely named directory created by this object. The library deletes no other kind."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = unique_name(label)
        self.path = join(parent, self.name)
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


def _status_to_entry(status) -> Entry:
    hadoop_path = status.getPath()
    metadata = status.getModificationTime(), status.getLen(), status.isDirectory()
    return Entry(hadoop_path.toString(), hadoop_path.toUri().toString(), *metadata)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
