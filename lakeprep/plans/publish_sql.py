"""DuckDB queries for the reports on published tables."""

from lakeprep import retail
from lakeprep.plans.clean_sql import (
    CLEAN_GASTO,
    CLEAN_PRODUCTO,
    CLEAN_RAW_ZONE,
    CLEAN_SQL_BY_TABLE,
)
from lakeprep.plans.parts_sql import ALL_COLUMNS, union_all


def _column_stats_sql(table: str) -> str:
    column_structs = ", ".join(
        f"{{name: '{name}', kind: '{data_type}', row_count: count(*), filled_count: count({name}), "
        f"not_empty: count(nullif({name}::VARCHAR, ''))}}"
        for name, data_type in retail.TABLES[table].cleaned_types.items()
    )
    stats_expr = f"unnest([{column_structs}], recursive := true)"
    return (
        f"SELECT '{table}' AS source, {stats_expr} FROM ({CLEAN_SQL_BY_TABLE[table]})"
    )


PUBLISH_WAREHOUSE = f"""
SELECT CASE source WHEN 'canaldeventa' THEN 'canal_venta' WHEN 'tiposdegasto' THEN 'tipo_gasto'
            ELSE source END AS table_name,
       CASE source || '.' || name WHEN 'producto.concepto' THEN 'descripcion'
            WHEN 'sucursal.direccion' THEN 'domicilio' ELSE name END AS column_name,
       if(name = 'montoaproximado', 'float', kind) AS data_type,
       source || '.' || name IN ('gasto.idtipogasto', 'producto.tipo') AS is_partition,
       row_count, if(is_partition, not_empty, filled_count) AS filled_count
FROM ({union_all(map(_column_stats_sql, CLEAN_SQL_BY_TABLE))})
"""

PUBLISH_PARTITIONED_TABLES = f"""
SELECT 'gasto' AS table_name, idtipogasto::VARCHAR AS partition_value, count(*) AS row_count,
       count(DISTINCT idgasto) AS distinct_ids, sum(monto) AS total
FROM ({CLEAN_GASTO}) GROUP BY ALL
UNION ALL
SELECT 'producto', nullif(tipo, ''), count(*), count(DISTINCT idproducto), sum(precio)
FROM ({CLEAN_PRODUCTO}) GROUP BY ALL
"""

_COLUMN_NAME_MAPPINGS = ", ".join(
    str(
        (
            spec.name,
            column.raw_name,
            column.name,
            spec.warehouse_name,
            column.warehouse_name,
        )
    )
    for spec in retail.TABLES.values()
    for column in spec.columns
)

SCHEMA_LINEAGE = f"""
WITH names(table_name, column_name, cleaned_as, warehouse_table, published_as) AS (
    VALUES {_COLUMN_NAME_MAPPINGS}
)
SELECT names.table_name, names.column_name, position, 'string' AS raw_type, true AS nullable,
       cleaned.column_name AS clean_column, cleaned.data_type AS clean_type, warehouse_table,
       published.column_name AS warehouse_column, published.data_type AS warehouse_type
FROM names JOIN ({ALL_COLUMNS}) USING (table_name, column_name)
LEFT JOIN ({CLEAN_RAW_ZONE}) AS cleaned
    ON cleaned.table_name = names.table_name AND cleaned.column_name = cleaned_as
LEFT JOIN ({PUBLISH_WAREHOUSE}) AS published
    ON published.table_name = warehouse_table AND published.column_name = published_as
"""
