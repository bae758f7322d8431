"""Warehouse access: external Parquet tables in one database of the session catalog."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lakeprep.functions.names import quoted, text_literal
from lakeprep.sources import files
from lakeprep.sources.scratch import SCRATCH_DATABASE_LABEL, unique_scratch_path


@dataclass(frozen=True)
class Warehouse:
    """A database of external tables. Dropping a table does not delete its data files."""

    spark: SparkSession
    database: str

    @classmethod
    def create(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Self:
        """Create the database if it does not exist, by default in the warehouse directory."""
        location_clause = (
            f" LOCATION {text_literal(files.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a uniquely named database so a trial run cannot overwrite existing tables."""
        name = files.unique_name(SCRATCH_DATABASE_LABEL)
        return cls.create(spark, name, unique_scratch_path(spark, "database"))

    def identifier(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"

    def declare(
        self,
        table: str,
        location: str,
        column_types: Mapping[str, str],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Create or replace an external table at ``location`` and return it as a DataFrame."""
        qualified_name = self.identifier(table)
        schema_ddl = ", ".join(
            f"{quoted(column)} {dtype}" for column, dtype in column_types.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        self.drop(table)
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema_ddl}) USING PARQUET OPTIONS (compression 'snappy') "
            f"{partition_clause} LOCATION {text_literal(files.qualify_path(self.spark, location))}"
        )
        if partition_by:
            self.sync_partitions(table)
        return self.read(table)

    def declare_view(self, table: str, query: str) -> DataFrame:
        """Create a view, replacing any table or view of that name, and return it as a DataFrame."""
        self.drop(table)
        self.spark.sql(f"CREATE VIEW {self.identifier(table)} AS {query}")
        return self.read(table)

    def drop(self, table: str) -> None:
        qualified_name = self.identifier(table)
        catalog = self.spark.catalog
        if catalog.tableExists(qualified_name):
            object_type = (
                "VIEW"
                if catalog.getTable(qualified_name).tableType == "VIEW"
                else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {qualified_name}")

    def sync_partitions(self, table: str) -> None:
        """Sync partition metadata with the file system, which the catalog does not do itself."""
        self.spark.sql(f"MSCK REPAIR TABLE {self.identifier(table)} SYNC PARTITIONS")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.identifier(table))
