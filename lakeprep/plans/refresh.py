"""Refresh job: upsert deliveries into the raw zone and propagate changes to the warehouse."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.functions.parsing import whole
from lakeprep.operators.bitmaps import split_by_hash
from lakeprep.operators.changes import latest_per_key
from lakeprep.operators.joins import union_all
from lakeprep.operators.repeats import count_occurrences_by_table, hash_rows
from lakeprep.plans.clean import run_clean
from lakeprep.plans.ingest import packed_path
from lakeprep.plans.lake import AMOUNTS
from lakeprep.plans.publish import run_publish
from lakeprep.sources import files
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.landing import (
    DELIVERY_ORDER,
    REJECTED_STATUSES,
    Landing,
    with_delivery_types,
)
from lakeprep.sources.replacement import (
    recover_pending_overwrite,
    overwrite_table_via_staging,
)
from lakeprep.sources.scratch import (
    Store,
    materialize,
    unique_scratch_path,
    working_tables,
)
from lakeprep.sources.zone import Zone, append_new_records, read_or_empty, write_compact
from lakeprep.spec import TableSpec

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
APPLIED_CHANGES = "applied"
REJECTED_FILES = "rejected_files"


@dataclass(frozen=True)
class RefreshResult:
    """Warehouse tables before and after a refresh, plus records and files rejected across all runs.

    The three mappings are keyed by warehouse name.
    """

    before: dict[str, DataFrame]
    after: dict[str, DataFrame]
    set_aside: dict[str, DataFrame]
    rejected_files: DataFrame

    def reconciliation(self) -> DataFrame:
        """Return before, after, unchanged and quarantined row counts and total amount per table."""
        return union_all(map(self._reconciled, retail.TABLES.values()))

    def _reconciled(self, spec: TableSpec) -> DataFrame:
        table = spec.warehouse_name
        before_df = self.before[table]
        after_df = self.after[table]
        counts_df = count_occurrences_by_table(
            rows_before=hash_rows(before_df), rows_after=hash_rows(after_df)
        )
        comparison_df = counts_df.selectExpr(
            "rows_before",
            "rows_after",
            "least(rows_before, rows_after) AS rows_unchanged",
        )
        amounts_df = after_df.selectExpr(
            f"double({AMOUNTS.get(spec.name, 'NULL')}) AS amount"
        )
        comparison_df = comparison_df.unionByName(amounts_df, allowMissingColumns=True)
        quarantined_df = self.set_aside[table].selectExpr("1L AS set_aside")
        count_columns = ["rows_before", "rows_after", "rows_unchanged", "set_aside"]
        return comparison_df.unionByName(quarantined_df, allowMissingColumns=True).agg(
            F.lit(table).alias("table_name"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.sum("amount").alias("amount"),
        )


def run_refresh(
    spark: SparkSession, lake_root: str, landing_zone: str, database: str
) -> RefreshResult:
    """Publish the lake's ``raw`` zone, upsert the delivered files and republish changed tables.

    The latest record for each key replaces all matching raw rows or is inserted. Ties are broken by
    file path, then line number, both descending. Changed tables are fully re-cleaned, since new
    sales can affect how older ones are repaired. Records without a parseable ID and the list of
    rejected files are appended to ``quarantine`` under the lake root.

    The ``applied`` directory tracks which delivery set each key, so out-of-order and duplicate
    files are safe. It is written last, so an interrupted run can simply be retried. No other
    process may write to the lake during a refresh.
    """
    raw, quarantine, applied = (
        Zone(spark, files.join(lake_root, name))
        for name in ("raw", QUARANTINE, APPLIED_CHANGES)
    )
    cleaned_zone = files.join(lake_root, "cleaned")

    def clean_and_publish(specs: dict[str, TableSpec]) -> dict[str, DataFrame]:
        run_clean(spark, raw.root, cleaned_zone, specs)
        return run_publish(spark, cleaned_zone, database, specs)

    run_concurrently(
        spark, lambda name: recover_pending_overwrite(raw, name), retail.TABLES
    )
    landing = Landing.open(spark, landing_zone)
    published_tables = clean_and_publish(retail.TABLES)
    rejected_files_df = _report_rejected(landing, quarantine)

    with working_tables(spark, compact=True) as store:

        def merge_table(name: str) -> bool:
            spec = retail.TABLES[name]
            incoming_df = store(with_delivery_types(landing.deliveries(spec)))
            append_new_records(
                incoming_df.filter(_key(spec).isNull()),
                quarantine.path(name),
                DELIVERY_ORDER,
            )
            return _merge(incoming_df, spec, raw, applied, store)

        has_changes = run_concurrently(spark, merge_table, retail.TABLES)

    changed_specs = {
        name: spec for name, spec in retail.TABLES.items() if has_changes[name]
    }
    stale_tables = [spec.warehouse_name for spec in changed_specs.values()]
    snapshots = run_concurrently(
        spark,
        lambda table: materialize(published_tables[table], compact=True),
        stale_tables,
    )
    before = published_tables | snapshots
    after = published_tables | (
        clean_and_publish(changed_specs) if changed_specs else {}
    )
    quarantined = {
        retail.TABLES[name].warehouse_name: df
        for name, df in quarantine.read_all(retail.TABLES).items()
    }
    return RefreshResult(before, after, quarantined, rejected_files_df)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a copy of the stored tables with the delivered files and return the reconciliation.

    ``rows_unchanged`` counts warehouse rows that are identical before and after, and ``set_aside``
    counts delivered records without a parseable ID. ``amount`` is the post-refresh monetary total.
    """
    lake_root = unique_scratch_path(spark, "lake")
    source_tables = Zone(spark, folder).read_all(retail.TABLES)
    raw = Zone(spark, files.join(lake_root, "raw"))
    run_concurrently(
        spark,
        lambda name: write_compact(source_tables[name], raw.path(name)),
        source_tables,
    )
    database = Warehouse.scratch(spark).database
    return run_refresh(spark, lake_root, packed_path(folder), database).reconciliation()


def _key(spec: TableSpec) -> Column:
    """Return the merge key for a raw row, or null if its ID cannot be parsed."""
    row_id = whole(spec.raw_names[0])
    return F.when(row_id.isNotNull(), F.struct(row_id.alias("id"), *spec.told_apart_by))


def _merge(
    incoming_df: DataFrame, spec: TableSpec, raw: Zone, applied: Zone, store: Store
) -> bool:
    """Upsert records newer than the last applied change per key; return whether there were any."""
    latest_df = latest_per_key(
        incoming_df.withColumn("_key", _key(spec)), "_key", DELIVERY_ORDER
    )
    delivery_order = F.struct(*DELIVERY_ORDER)
    log_columns = F.col("_key").alias("row_key"), delivery_order.alias("delivery")
    change_log_df = read_or_empty(
        raw.spark, applied.path(spec.name), latest_df.select(*log_columns).schema
    )
    is_superseded = (F.col("_key") == F.col("row_key")) & (
        delivery_order <= F.col("delivery")
    )
    changes_df = store(latest_df.join(change_log_df, is_superseded, "left_anti"))
    if changes_df.isEmpty():
        return False

    key_hashes_df = changes_df.select(F.xxhash64("_key"))
    candidates_df, unmatched_df = split_by_hash(
        raw.read(spec.name), [F.xxhash64(_key(spec))], key_hashes_df
    )
    false_positives_df = candidates_df.join(
        changes_df.select("_key"), _key(spec) == F.col("_key"), "left_anti"
    )
    unchanged_df = unmatched_df.union(false_positives_df)
    merged_df = unchanged_df.unionByName(
        changes_df.select(spec.raw_names), allowMissingColumns=True
    )
    overwrite_table_via_staging(raw, spec.name, merged_df)
    changes_df.select(*log_columns).write.parquet(
        applied.path(spec.name), mode="append"
    )
    return True


def _report_rejected(landing: Landing, quarantine: Zone) -> DataFrame:
    rejected_df = landing.files.filter(F.col("status").isin(*REJECTED_STATUSES))
    rejected_df = rejected_df.select(
        "file_path", F.col("modified_at").cast("timestamp_ntz"), "status"
    )
    path = quarantine.path(REJECTED_FILES)
    report_df = append_new_records(rejected_df, path, rejected_df.columns)
    if count := report_df.count():
        log.warning(
            "%d delivered files have been rejected so far, as listed in %s", count, path
        )
    return report_df
