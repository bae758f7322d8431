"""Incremental loads: upsert delivered records into stored tables, and compare the two."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.functions.parsing import missing_condition, parse_double, whole
from lakeprep.operators import profiling
from lakeprep.operators.changes import value_as_of, versions
from lakeprep.operators.cleaning import standardize
from lakeprep.operators.distributions import ks_distance
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.joins import lookup, semi_join, deduplicate_dimension
from lakeprep.operators.reshape import (
    COLUMN_KEY,
    explode_cells,
    create_literal_df,
    stack_rows,
)
from lakeprep.plans.inputs import read_cleaned, read_distinct, read_measures
from lakeprep.sources import files
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.keyed_table import KeyedTable, PartitionChange
from lakeprep.sources.landing import (
    DELIVERY_ORDER,
    DELIVERY_TYPES,
    Landing,
    read_packed_landing,
    with_delivery_types,
)
from lakeprep.sources.logged_table import LoggedChanges, LoggedTable
from lakeprep.sources.scratch import materialize, reusable, unique_scratch_path
from lakeprep.sources.zone import Zone, append_new_records
from lakeprep.spec import TableSpec

QUARANTINE = "_quarantine"
ADDRESS = ("provincia", "localidad", "domicilio")
DRIFT_POINTS = 5
BUCKET_ROWS = 1_000_000


def open_sales_table(
    warehouse: Warehouse, target_zone: str, raw_zone: str
) -> LoggedTable:
    """Open the sales table, initialized from deduplicated raw sales, typed but not repaired.

    Deliveries go to a change log, and compaction rewrites only the affected ``anio`` partitions.
    """
    spark, spec = warehouse.spark, retail.VENTA
    table = _create_keyed_table(
        warehouse, target_zone, raw_zone, spec, "anio", F.year("fecha")
    )
    return LoggedTable.open(
        table, lambda: standardize(read_distinct(spark, raw_zone, "venta"), spec)
    )


def open_expense_table(
    warehouse: Warehouse, target_zone: str, raw_zone: str
) -> KeyedTable:
    """Open the expense table, initialized from cleaned expenses and partitioned by expense type."""
    table = _create_keyed_table(
        warehouse, target_zone, raw_zone, retail.GASTO, "idtipogasto"
    )
    return table.open(lambda: read_cleaned(warehouse.spark, raw_zone, "gasto"))


def open_catalog_table(
    warehouse: Warehouse,
    target_zone: str,
    raw_zone: str,
    bucket_rows: int = BUCKET_ROWS,
) -> LoggedTable:
    """Open the product catalog table, initialized from the cleaned products.

    Deliveries go to a change log, and compaction rewrites only the affected hash buckets, each of
    about ``bucket_rows`` rows. The number of buckets may change between runs.
    """
    spark = warehouse.spark
    num_buckets = Zone(spark, raw_zone).read("producto").count() // bucket_rows + 1
    bucket = F.pmod(F.xxhash64("idproducto"), F.lit(num_buckets))
    table = _create_keyed_table(
        warehouse, target_zone, raw_zone, retail.PRODUCTO, "bucket", bucket
    )
    return LoggedTable.open(table, lambda: read_cleaned(spark, raw_zone, "producto"))


def run_sales_upsert(
    table: LoggedTable, landing: Landing
) -> list[LoggedChanges | PartitionChange]:
    """Upsert the latest delivered record of each sale into the table.

    Records without a parseable id are appended, as delivered, to ``_quarantine`` next to the table.
    The append is idempotent: each line of a delivered file is quarantined only once across merges.
    """
    delivered = reusable(landing.deliveries(retail.VENTA))
    invalid_df = with_delivery_types(delivered.filter(whole("idventa").isNull()))
    append_new_records(
        invalid_df, table.zone.section(QUARANTINE).path(table.name), DELIVERY_ORDER
    )
    return table.merge(standardize(delivered, retail.VENTA))


def run_expense_refresh(table: KeyedTable, landing: Landing) -> list[PartitionChange]:
    """Upsert the latest delivered record of each expense; rows may move between partitions."""
    return table.merge(standardize(landing.deliveries(retail.GASTO), retail.GASTO))


def run_catalog_upsert(
    table: LoggedTable, landing: Landing
) -> list[LoggedChanges | PartitionChange]:
    """Upsert the latest delivered record of each product into the catalog."""
    return table.merge(
        standardize(landing.deliveries(retail.PRODUCTO), retail.PRODUCTO)
    )


def upsert_venta_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected sales, and return all sales with their source file.

    For each id, the latest delivered record fully replaces all stored rows. Ties go to the greater
    file path and then the later line. Rows unaffected by any delivery have a null ``source_file``.
    """
    table = open_sales_table(
        Warehouse.scratch(spark), unique_scratch_path(spark, "merged"), folder
    )
    run_sales_upsert(table, read_packed_landing(spark, folder))
    return table.read().selectExpr(
        *retail.VENTA.cleaned_types, "file_path AS source_file"
    )


def refresh_gasto_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert delivered expenses, and report row count changes and total amount per partition."""
    table = open_expense_table(
        Warehouse.scratch(spark), unique_scratch_path(spark, "merged"), folder
    )
    merge_result = run_expense_refresh(table, read_packed_landing(spark, folder))
    changes = create_literal_df(
        spark,
        ((change.partition, change.removed, change.added) for change in merge_result),
        "idtipogasto bigint, rows_removed bigint, rows_added bigint",
    )
    stored = table.read().selectExpr("idtipogasto", "1L AS rows_after", "monto")
    count_cols = ["rows_removed", "rows_added", "rows_after"]
    totals = (
        stored.unionByName(changes, allowMissingColumns=True)
        .fillna(0, count_cols)
        .groupBy("idtipogasto")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.sum("monto").alias("monto_after"),
        )
    )
    rows_before_expr = "rows_after + rows_removed - rows_added AS rows_before"
    return totals.selectExpr(
        "idtipogasto", rows_before_expr, *count_cols, "monto_after"
    )


def run_address_history(
    customers: DataFrame, landing: Landing, target_zone: str
) -> DataFrame:
    """Write the SCD Type 2 history of customer addresses from raw customers and all deliveries.

    A late-arriving file can split or merge versions at any point in the past, so the history is
    fully rebuilt on each run. This also makes reapplying the same files idempotent.
    """
    stored = (
        standardize(customers, retail.CLIENTE)
        .groupBy("idcliente")
        .agg(F.min(F.struct(*ADDRESS)).alias("address"))
        .select("idcliente", "address.*")
    )
    delivered = standardize(landing.deliveries(retail.CLIENTE), retail.CLIENTE)
    records = delivered.unionByName(stored, allowMissingColumns=True).dropna(
        subset="idcliente"
    )
    history = versions(records, "idcliente", ADDRESS, DELIVERY_ORDER)
    return Zone(customers.sparkSession, target_zone).write(
        "cliente_address_history", history
    )


def cliente_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's addresses as numbered versions with validity periods.

    The stored address is the first version and has a null ``valid_from``. A delivered record that
    changes the address starts a new version, effective from when its file landed.
    """
    customers = Zone(spark, folder).read("cliente")
    landing = read_packed_landing(spark, folder)
    return run_address_history(
        customers, landing, unique_scratch_path(spark, "history")
    )


def delivery_missing_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored and delivered missing-value rates per column to detect a faulty source.

    A column is flagged as ``drifted`` if the rates differ by more than five percentage points.
    """
    stored_stats = profiling.profile_missing_values(
        Zone(spark, folder).read_all(retail.TABLES)
    )
    is_missing = F.expr(missing_condition("text"))
    delivered_stats = (
        explode_cells(
            read_packed_landing(spark, folder).stacked_records(retail.TABLES.values())
        )
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("delivered"), F.count_if(is_missing).alias("lacking"))
    )
    missing_rates = lookup(stored_stats, delivered_stats, COLUMN_KEY).selectExpr(
        *COLUMN_KEY,
        "row_count AS stored_rows",
        "coalesce(delivered, 0) AS delivered_rows",
        "try_divide(100 * missing_count, row_count) AS stored_pct",
        "try_divide(100 * lacking, delivered) AS delivered_pct",
    )
    # Round so that floating-point error cannot flag a difference exactly at the threshold.
    rate_diff = F.round(F.abs(F.col("stored_pct") - F.col("delivered_pct")), 12)
    return missing_rates.withColumn(
        "drifted", F.coalesce(rate_diff > DRIFT_POINTS, F.lit(False))
    )


def delivery_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KS distance between stored and delivered values per non-empty measure column.

    A ``distance`` near 1 suggests a change of unit or currency, which causes no parsing errors.
    """
    specs = [retail.TABLES[table] for table in retail.MEASURES]
    measures = [
        f"{table}.{name}" for table, names in retail.MEASURES.items() for name in names
    ]
    cells = explode_cells(read_packed_landing(spark, folder).stacked_records(specs))
    delivered = cells.filter(F.concat_ws(".", *COLUMN_KEY).isin(measures))
    distances = ks_distance(
        read_measures(spark, folder),
        delivered.withColumn("value", parse_double("text")),
        COLUMN_KEY,
    )
    return distances.toDF(*COLUMN_KEY, "stored_count", "delivered_count", "distance")


def delivered_change_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered records by table and change type, to preview a merge.

    A record is ``unchanged`` if the table has an identical row, a ``correction`` if only its id
    matches, and ``new`` otherwise. A record without a parseable id is ``no_id``.
    """
    join_keys = ["table_name", "id"]

    def with_id(df: DataFrame) -> DataFrame:
        raw_id_df = df.selectExpr("table_name", "row_values[0] AS id", "row_values")
        return raw_id_df.withColumn("id", whole("id"))

    records = read_packed_landing(spark, folder).stacked_records(retail.TABLES.values())
    delivered = materialize(with_id(records).groupBy(*join_keys, "row_values").count())
    stored = with_id(stack_rows(Zone(spark, folder).read_all(retail.TABLES)))
    delivered_ids = drop_nulls(delivered.select(*join_keys)).distinct()
    stored_matches = materialize(
        semi_join(stored, reusable(delivered_ids), join_keys).distinct()
    )
    known_rows = stored_matches.withColumn("same_row", F.lit("unchanged"))
    known_ids = stored_matches.select(
        *join_keys, F.lit("correction").alias("same_id")
    ).distinct()
    joined = lookup(
        lookup(delivered, known_rows, [*join_keys, "row_values"]), known_ids, join_keys
    )
    change_type = F.expr(
        "coalesce(same_row, same_id, if(id IS NULL, 'no_id', 'new')) AS kind"
    )
    return joined.groupBy("table_name", change_type).agg(
        F.sum("count").alias("record_count")
    )


def delivered_price_vs_list(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each delivered sale's price with the list price as of the time its file landed.

    The list price is the product's latest delivered price, falling back to its lowest stored one.
    """
    landing = read_packed_landing(spark, folder)

    def parse_list_prices(raw_df: DataFrame) -> DataFrame:
        return standardize(raw_df, retail.PRODUCTO, precise=True).filter("precio > 0")

    sales = standardize(landing.deliveries(retail.VENTA), retail.VENTA, precise=True)
    price_updates = parse_list_prices(landing.deliveries(retail.PRODUCTO))
    priced_sales = value_as_of(
        sales.select(*DELIVERY_ORDER, "idproducto", "precio"),
        price_updates.withColumnRenamed("precio", "delivered"),
        "idproducto",
        "delivered",
        DELIVERY_ORDER,
    )
    catalog = parse_list_prices(Zone(spark, folder).read("producto"))
    stored_prices = deduplicate_dimension(catalog, "idproducto", stored="precio")
    list_price = F.coalesce("delivered", "stored")
    source = F.when(F.isnotnull("delivered"), "delivered").when(
        F.isnotnull("stored"), "stored"
    )
    return lookup(priced_sales, stored_prices, ["idproducto"]).select(
        "file_path",
        "line_no",
        "idproducto",
        "precio",
        list_price.alias("list_price"),
        source.otherwise("none").alias("price_source"),
        (F.col("precio") / list_price).alias("price_ratio"),
    )


def _create_keyed_table(
    warehouse: Warehouse,
    target_zone: str,
    raw_zone: str,
    spec: TableSpec,
    partition_by: str,
    partition_rule: Column | None = None,
) -> KeyedTable:
    """Create a table keyed by the spec's id column, with lineage columns for each delivery."""
    files.require_no_overlap(warehouse.spark, raw_zone, target_zone)
    column_types = spec.cleaned_types | DELIVERY_TYPES
    column_types.setdefault(partition_by, "int")
    return KeyedTable(
        warehouse,
        Zone(warehouse.spark, target_zone),
        spec.name,
        column_types,
        key=spec.id_column,
        order=DELIVERY_ORDER,
        partition_by=partition_by,
        partition_rule=partition_rule,
    )
