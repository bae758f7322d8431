"""End-to-end data lake pipeline: ingest, profile, clean and publish."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.operators.joins import lookup, union_all
from lakeprep.operators.reshape import Tables, create_literal_df
from lakeprep.plans.clean import run_clean
from lakeprep.plans.ingest import IngestResult, packed_path, run_ingest
from lakeprep.plans.profile import run_profile
from lakeprep.plans.publish import run_publish
from lakeprep.sources import files
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.landing import ACCEPTED
from lakeprep.sources.scratch import unique_scratch_path

# SQL expression for the per-row monetary amount of each fact table.
AMOUNTS = {
    "venta": "double(precio) * cantidad",
    "compra": "double(precio) * cantidad",
    "gasto": "double(monto)",
}


@dataclass(frozen=True)
class LakeRunResult:
    """Outputs of the ingest, profile and publish stages of a pipeline run."""

    ingested: IngestResult
    profile: Tables
    published: Tables

    def reconciliation(self) -> DataFrame:
        """Return each table's file count, raw and published row counts, and published amount."""
        accepted_df = self.ingested.files.filter(F.col("status") == ACCEPTED)
        stage_dfs = [
            accepted_df.selectExpr(
                "table_name AS source", "'file' AS stage", "NULL AS amount"
            )
        ]
        for name, spec in retail.TABLES.items():
            source_expr = f"'{name}' AS source"
            amount_expr = f"{AMOUNTS.get(name, 'NULL')} AS amount"
            raw_df = self.ingested.tables[name]
            published_df = self.published[spec.warehouse_name]
            stage_dfs.append(
                raw_df.selectExpr(source_expr, "'raw' AS stage", "NULL AS amount")
            )
            stage_dfs.append(
                published_df.selectExpr(
                    source_expr, "'warehouse' AS stage", amount_expr
                )
            )
        aliases = {
            "file": "file_count",
            "raw": "raw_rows",
            "warehouse": "warehouse_rows",
        }
        totals_df = (
            union_all(stage_dfs)
            .groupBy("source")
            .agg(
                *(
                    F.count_if(F.col("stage") == stage).alias(aliases[stage])
                    for stage in aliases
                ),
                F.sum("amount").alias("amount"),
            )
        )
        tables_df = create_literal_df(
            accepted_df.sparkSession,
            ((name, spec.warehouse_name) for name, spec in retail.TABLES.items()),
            "source string, table_name string",
        )
        return (
            lookup(tables_df, totals_df, ["source"])
            .fillna(0, list(aliases.values()))
            .drop("source")
        )


def run_lake(
    spark: SparkSession, lake_root: str, database: str, landing_zone: str | None = None
) -> LakeRunResult:
    """Build the warehouse from the landing zone, which defaults to ``<lake_root>/landing``.

    Also writes the ``raw``, ``profile`` and ``cleaned`` folders under ``lake_root``. Each stage
    reads upstream output and fully overwrites its own, so a run that fails at any point is safe
    to rerun. Files for unknown tables are ingested but not processed downstream.
    """
    landing_zone = landing_zone or files.join(lake_root, "landing")
    raw_zone = files.join(lake_root, "raw")
    cleaned_zone = files.join(lake_root, "cleaned")
    layouts = {name: spec.raw_names for name, spec in retail.TABLES.items()}

    ingest_result = run_ingest(spark, landing_zone, raw_zone, layouts=layouts).require(
        retail.TABLES
    )
    profile_tables = run_profile(
        spark, raw_zone, files.join(lake_root, "profile"), retail.TABLES
    )
    run_clean(spark, raw_zone, cleaned_zone, retail.TABLES)
    return LakeRunResult(
        ingest_result, profile_tables, run_publish(spark, cleaned_zone, database)
    )


def lake_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Build a scratch warehouse from the source files and reconcile source to target."""
    database = Warehouse.scratch(spark).database
    result = run_lake(
        spark, unique_scratch_path(spark, "lake"), database, packed_path(folder)
    )
    return result.reconciliation()
