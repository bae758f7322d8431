"""Publishing job: register the cleaned zone as external warehouse tables."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.functions.names import quoted
from lakeprep.operators.cleaning import require_columns
from lakeprep.operators.joins import union_all
from lakeprep.operators.reshape import (
    COLUMN_KEY,
    filled_count,
    create_literal_df,
    aggregate_columns,
)
from lakeprep.plans.clean import run_clean
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.scratch import unique_scratch_path
from lakeprep.sources.zone import Zone
from lakeprep.spec import ColumnSpec, TableSpec

RELAID_TABLES = "_published"

# Maximum directory name length on most file systems, in bytes.
LONGEST_FOLDER_NAME = 255
DIGEST_PREFIX = "sha256-"
WHOLE_VALUE = "_whole_value"

LINEAGE_SCHEMA = (
    "table_name string, column_name string, position int, raw_type string, nullable boolean, "
    "clean_column string, clean_type string, "
    "warehouse_table string, warehouse_column string, warehouse_type string"
)


def run_publish(
    spark: SparkSession,
    cleaned_zone: str,
    database: str,
    specs: Mapping[str, TableSpec] = retail.TABLES,
) -> dict[str, DataFrame]:
    """Register a warehouse table for each spec and return the tables keyed by warehouse name.

    Parquet columns are resolved by name and type, so a schema mismatch yields nulls or a read
    error. A table therefore points at its cleaned directory only if the schemas match. Tables that
    need column renames, casts or partitioning are first rewritten under ``_published``.
    No table is registered unless every declared column exists in the data.

    A partition value too long for a directory name is stored in full in a data column, and its hash
    names the directory. The table is then a view over ``<table>_folders`` that restores the value.
    """
    zone = Zone(spark, cleaned_zone)
    paths = zone.locate(specs)
    cleaned_tables = zone.read_all(specs)
    for name, spec in specs.items():
        require_columns(cleaned_tables[name], spec.cleaned_types, name)
    warehouse = Warehouse.create(spark, database)
    published_zone = zone.section(RELAID_TABLES)

    def publish_table(name: str) -> DataFrame:
        spec, path = specs[name], paths[name]
        table = spec.warehouse_name
        types = _get_warehouse_types(spec)
        partition_column = spec.partition_by
        if _matches_warehouse_schema(cleaned_tables[name], spec):
            return warehouse.declare(table, path, types)
        df = _apply_warehouse_schema(cleaned_tables[name], spec)
        path = published_zone.path(table)
        if (
            types.get(partition_column) != "string"
            or df.filter(_is_partition_name_too_long(partition_column)).isEmpty()
        ):
            published_zone.write(table, df, partition_column)
            return warehouse.declare(table, path, types, partition_column)
        published_zone.write(
            table, _hash_long_partition_values(df, partition_column), partition_column
        )
        base_table = f"{table}_folders"
        warehouse.declare(
            base_table, path, types | {WHOLE_VALUE: "string"}, partition_column
        )
        return warehouse.declare_view(
            table,
            _restore_partition_values_sql(
                warehouse.identifier(base_table), types, partition_column
            ),
        )

    published_tables = run_concurrently(spark, publish_table, specs)
    return {specs[name].warehouse_name: df for name, df in published_tables.items()}


def trace_column_lineage(
    raw_zone: Zone,
    cleaned_zone: Zone,
    warehouse: Warehouse,
    specs: Mapping[str, TableSpec] = retail.TABLES,
) -> DataFrame:
    """Trace each raw column through the cleaned zone to the warehouse without reading any rows.

    The specs supply only the name mappings. Types come from the stored schemas, and a column
    missing from a layer has a null name and type for that layer.
    """
    raw_tables = raw_zone.read_all(specs)
    cleaned_tables = cleaned_zone.read_all(specs)

    def find_column(rows: DataFrame, name: str) -> tuple[str | None, str | None]:
        return next(
            (column for column in rows.dtypes if column[0] == name), (None, None)
        )

    def trace_table(spec: TableSpec) -> Iterator[tuple]:
        published_df = warehouse.read(spec.warehouse_name)
        column_specs = {column.raw_name: column for column in spec.columns}
        for position, field in enumerate(raw_tables[spec.name].schema, start=1):
            column_spec = column_specs.get(field.name, ColumnSpec(field.name))
            source = (
                spec.name,
                field.name,
                position,
                field.dataType.simpleString(),
                field.nullable,
            )
            target = spec.warehouse_name, *find_column(
                published_df, column_spec.warehouse_name
            )
            yield *source, *find_column(
                cleaned_tables[spec.name], column_spec.name
            ), *target

    lineage_rows = (row for spec in specs.values() for row in trace_table(spec))
    return create_literal_df(warehouse.spark, lineage_rows, LINEAGE_SCHEMA)


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and publish all eleven tables, returning counts to verify each column is readable."""
    published_tables = _clean_and_publish(spark, folder, retail.TABLES)
    partition_columns = [
        f"{spec.warehouse_name}.{spec.partition_by}"
        for spec in retail.TABLES.values()
        if spec.partition_by
    ]
    return aggregate_columns(published_tables, filled_count=filled_count).select(
        *COLUMN_KEY,
        "data_type",
        F.concat_ws(".", *COLUMN_KEY).isin(partition_columns).alias("is_partition"),
        "row_count",
        "filled_count",
    )


def publish_partitioned_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish expenses and products partitioned by type, and return per-partition statistics.

    Rows with a null or empty partition value share one partition, which is read back as null.
    """
    specs = {spec.name: spec for spec in (retail.GASTO, retail.PRODUCTO)}
    published_tables = _clean_and_publish(spark, folder, specs)

    def summarize_partitions(table: str, id_column: str, measure: str) -> DataFrame:
        partition_value = (
            F.col(specs[table].partition_by).cast("string").alias("partition_value")
        )
        return (
            published_tables[table]
            .groupBy(F.lit(table).alias("table_name"), partition_value)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(id_column).alias("distinct_ids"),
                F.sum(measure).alias("total"),
            )
        )

    return union_all(
        [
            summarize_partitions("gasto", "idgasto", "monto"),
            summarize_partitions("producto", "idproducto", "precio"),
        ]
    )


def schema_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and publish all eleven tables, and return the lineage of each raw column.

    Text of any length is ``string``. Dropped or unpublished columns have null downstream fields.
    """
    cleaned_zone = unique_scratch_path(spark, "cleaned")
    warehouse = Warehouse.scratch(spark)
    run_clean(spark, folder, cleaned_zone, retail.TABLES)
    run_publish(spark, cleaned_zone, warehouse.database)
    return trace_column_lineage(
        Zone(spark, folder), Zone(spark, cleaned_zone), warehouse
    )


def _clean_and_publish(
    spark: SparkSession, raw_zone: str, specs: Mapping[str, TableSpec]
) -> dict[str, DataFrame]:
    cleaned_zone = unique_scratch_path(spark, "cleaned")
    run_clean(spark, raw_zone, cleaned_zone, specs)
    return run_publish(spark, cleaned_zone, Warehouse.scratch(spark).database, specs)


def _matches_warehouse_schema(rows: DataFrame, spec: TableSpec) -> bool:
    stored_types = dict(rows.dtypes)
    return spec.partition_by is None and all(
        column.warehouse_name == column.name
        and column.warehouse_type == stored_types[column.name]
        for column in spec.typed_columns
    )


def _get_warehouse_types(spec: TableSpec) -> dict[str, str]:
    """Map warehouse column names to SQL types, with no length limit on the partition column.

    Spark reads over-length varchar values in full, but rejects them as partition values.
    """

    def get_sql_type(column: ColumnSpec) -> str:
        use_varchar = column.width and column.warehouse_name != spec.partition_by
        return f"varchar({column.width})" if use_varchar else column.warehouse_type

    return {
        column.warehouse_name: get_sql_type(column) for column in spec.typed_columns
    }


def _apply_warehouse_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    def cast_and_rename(column: ColumnSpec) -> Column:
        return (
            F.col(column.name).cast(column.warehouse_type).alias(column.warehouse_name)
        )

    return rows.select(*map(cast_and_rename, spec.typed_columns))


def _is_partition_name_too_long(column: str) -> Column:
    escape_count = F.regexp_count(column, F.lit(r"[\p{Punct}\p{Cntrl}]"))
    return (
        len(f"{column}=") + F.octet_length(column) + 2 * escape_count
        > LONGEST_FOLDER_NAME
    )


def _hash_long_partition_values(rows: DataFrame, column: str) -> DataFrame:
    long_value = F.when(_is_partition_name_too_long(column), F.col(column))
    partition_value = F.coalesce(
        F.concat(F.lit(DIGEST_PREFIX), F.sha2(long_value, 256)), column
    )
    return rows.withColumns({column: partition_value, WHOLE_VALUE: long_value})


def _restore_partition_values_sql(
    base_table: str, column_names: Iterable[str], column: str
) -> str:
    """Build SQL to restore hashed partition values, using a union to preserve partition pruning."""
    data_columns = ", ".join(quoted(name) for name in column_names if name != column)
    return (
        f"SELECT {data_columns}, {quoted(column)} FROM {base_table} WHERE {WHOLE_VALUE} IS NULL "
        f"UNION ALL SELECT {data_columns}, {WHOLE_VALUE} FROM {base_table} "
        f"WHERE {WHOLE_VALUE} IS NOT NULL AND {quoted(column)} LIKE '{DIGEST_PREFIX}%'"
    )
