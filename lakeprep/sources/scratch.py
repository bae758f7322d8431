"""Materialize intermediate tables on shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from lakeprep.sources import files
from lakeprep.sources.zone import write_compact, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SCRATCH_DATABASE_LABEL = "lakeprep_scratch"
_RUN_FOLDER_SETTING = "spark.lakeprep.runFolder"

type Store = Callable[[DataFrame], DataFrame]

_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing else uses."""
    return files.join(_get_run_dir(spark), files.unique_name(label))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch output to a new directory that is deleted when the context exits.

    Scratch databases located in it are also dropped. Lazily evaluated results may depend on its
    files, so they must be consumed inside the context.
    """
    previous_run_dir = spark.conf.get(_RUN_FOLDER_SETTING, "")
    run_dir = files.ManagedFolder(spark, _get_application_dir(spark), "run")
    spark.conf.set(_RUN_FOLDER_SETTING, run_dir.path)
    try:
        yield
    finally:
        spark.conf.set(_RUN_FOLDER_SETTING, previous_run_dir)
        for database in spark.catalog.listDatabases(f"{SCRATCH_DATABASE_LABEL}_*"):
            if run_dir.name in database.locationUri:
                spark.sql(f"DROP DATABASE {database.name} CASCADE")
        run_dir.remove()


def materialize(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and obtain size statistics.

    Set ``compact`` to reduce storage at a small extra processing cost.
    """
    return _materialize_to_path(_get_run_dir(rows.sparkSession), rows, compact)


@contextmanager
def working_tables(spark: SparkSession, *, compact: bool = False) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    work_dir = files.ManagedFolder(spark, _get_run_dir(spark), "work")
    try:
        yield lambda rows: _materialize_to_path(work_dir.path, rows, compact)
    finally:
        work_dir.remove()


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for repeated reads, unless it is already materialized.

    Also useful for an aggregate that is joined back to its source. The planner then knows the
    aggregate's size and can avoid shuffling the source when the aggregate is small.
    """
    return rows if rows in _materialized_dfs else materialize(rows)


def _materialize_to_path(folder: str, rows: DataFrame, compact: bool) -> DataFrame:
    write_fn = write_compact if compact else write_table
    materialized_df = write_fn(rows, files.join(folder, files.unique_name("step")))
    _materialized_dfs.add(materialized_df)
    return materialized_df


def _get_run_dir(spark: SparkSession) -> str:
    return spark.conf.get(_RUN_FOLDER_SETTING, None) or _get_application_dir(spark)


def _get_application_dir(spark: SparkSession) -> str:
    """Return the application's scratch directory; only local mode can default to the temp dir."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return files.join(shared_dir, "lakeprep", spark.sparkContext.applicationId)
