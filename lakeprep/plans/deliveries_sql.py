"""DuckDB queries for the incremental loads."""

from lakeprep.plans.clean_sql import (
    CLEAN_CLIENTE,
    CLEAN_GASTO,
    CLIENTE_COLUMNS,
    GASTO_COLUMNS,
    VENTA_COLUMNS,
)
from lakeprep.plans.ingest_sql import RECORDS, deliveries
from lakeprep.plans.parts_sql import (
    ALL_CELLS,
    ALL_COLUMNS,
    RAW_COLUMNS,
    double,
    missing,
    union_all,
    whole,
)
from lakeprep.plans.profile_sql import COLUMN_COUNTS, IS_MEASURE

_LATEST_FIRST = "modified_at DESC, file_path DESC, line_no DESC"


def latest_records_sql(table: str, columns: str, key: str) -> str:
    """Build a query for the latest delivered record per id, typed and with its ``source_file``."""
    return f"""
    SELECT * EXCLUDE (modified_at, file_path, line_no), file_path AS source_file
    FROM (SELECT {columns}, modified_at, file_path, line_no FROM ({deliveries(table)}))
    WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {_LATEST_FIRST}) = 1
    """


UPSERT_VENTA_DELIVERIES = f"""
WITH changes AS ({latest_records_sql("venta", VENTA_COLUMNS, "idventa")}),
stored AS (SELECT {VENTA_COLUMNS} FROM (SELECT DISTINCT * FROM venta))
SELECT * REPLACE (precio::DOUBLE::FLOAT AS precio)
FROM (SELECT * FROM changes UNION ALL SELECT *, NULL FROM stored ANTI JOIN changes USING (idventa))
"""

REFRESH_GASTO_PARTITIONS = f"""
WITH changes AS ({latest_records_sql("gasto", GASTO_COLUMNS, "idgasto")})
SELECT idtipogasto, count(*) FILTER (fate <> 'added') AS rows_before,
       count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate <> 'removed') AS rows_after,
       sum(monto) FILTER (fate <> 'removed') AS monto_after
FROM (
    SELECT idtipogasto, monto,
           if(idgasto IN (SELECT idgasto FROM changes), 'removed', 'kept') AS fate
    FROM ({CLEAN_GASTO})
    UNION ALL SELECT idtipogasto, monto, 'added' FROM changes
) GROUP BY idtipogasto
"""

CLIENTE_ADDRESS_HISTORY = f"""
WITH entries AS (
    SELECT {CLIENTE_COLUMNS}, modified_at, file_path, line_no FROM ({deliveries("cliente")})
    UNION ALL
    SELECT *, NULL, NULL, NULL FROM ({CLEAN_CLIENTE})
    QUALIFY row_number() OVER (
        PARTITION BY idcliente
        ORDER BY provincia NULLS FIRST, localidad NULLS FIRST, domicilio NULLS FIRST
    ) = 1
),
starts AS (
    SELECT *, row_number() OVER sequence AS entry_no FROM entries WHERE idcliente IS NOT NULL
    WINDOW sequence AS (PARTITION BY idcliente ORDER BY modified_at NULLS FIRST, file_path, line_no)
    QUALIFY [provincia, localidad, domicilio]
        IS DISTINCT FROM lag([provincia, localidad, domicilio]) OVER sequence
)
SELECT idcliente, (row_number() OVER sequence)::INT AS version, provincia, localidad, domicilio,
       modified_at AS valid_from, lead(modified_at) OVER sequence AS valid_to,
       lead(entry_no) OVER sequence IS NULL AS is_current
FROM starts WINDOW sequence AS (PARTITION BY idcliente ORDER BY entry_no)
"""

_DELIVERED_TEXT = "nullif(fields[list_position(names, column_name)], '')"

DELIVERY_MISSING_DRIFT = f"""
SELECT table_name, column_name, row_count AS stored_rows, delivered_rows,
       100 * missing_count / nullif(row_count, 0) AS stored_pct,
       100 * lacking / nullif(delivered_rows, 0) AS delivered_pct,
       20 * abs(missing_count * delivered_rows - lacking * row_count) > row_count * delivered_rows
           AS drifted
FROM (
    SELECT table_name, column_name, row_count, missing_count, count(line) AS delivered_rows,
           count(line) FILTER ({missing(_DELIVERED_TEXT)}) AS lacking
    FROM ({COLUMN_COUNTS}) LEFT JOIN ({RECORDS}) USING (table_name) GROUP BY ALL
)
"""

DELIVERY_VALUE_DRIFT = f"""
WITH cells AS (
    SELECT table_name, column_name, text, true AS is_stored FROM ({ALL_CELLS})
    UNION ALL SELECT table_name, column_name, {_DELIVERED_TEXT}, false
    FROM ({ALL_COLUMNS}) JOIN ({RECORDS}) USING (table_name)
),
ranked AS (
    SELECT table_name, column_name,
           count(*) FILTER (is_stored) OVER every AS stored_count,
           count(*) FILTER (NOT is_stored) OVER every AS delivered_count,
           count(*) FILTER (is_stored) OVER (every ORDER BY value) AS stored,
           count(*) FILTER (NOT is_stored) OVER (every ORDER BY value) AS delivered
    FROM (SELECT *, {double("text")} AS value FROM cells WHERE {IS_MEASURE})
    WHERE value IS NOT NULL WINDOW every AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, stored_count, delivered_count,
       max(abs(stored / nullif(stored_count, 0) - delivered / nullif(delivered_count, 0)))
           AS distance
FROM ranked GROUP BY ALL
"""

DELIVERED_PRICE_VS_LIST = f"""
WITH sales AS (
    SELECT file_path AS sale_file, line_no AS sale_line, modified_at AS sold_at,
           {whole("idproducto")} AS idproducto, {double("precio")} AS precio
    FROM ({deliveries("venta")})
),
lists AS (
    SELECT modified_at, file_path, line_no, {whole("id_producto")} AS product,
           {double("precio")} AS delivered
    FROM ({deliveries("producto")}) WHERE delivered > 0
),
catalog AS (
    SELECT {whole("id_producto")} AS idproducto, min({double("precio")}) AS stored
    FROM producto WHERE {double("precio")} > 0 GROUP BY ALL
)
SELECT sale_file AS file_path, sale_line AS line_no, idproducto, precio,
       coalesce(delivered, stored) AS list_price,
       CASE WHEN delivered > 0 THEN 'delivered' WHEN stored > 0 THEN 'stored' ELSE 'none' END
           AS price_source,
       precio / list_price AS price_ratio
FROM (
    SELECT * FROM sales LEFT JOIN lists ON product = idproducto AND modified_at <= sold_at
    QUALIFY row_number() OVER (PARTITION BY sale_file, sale_line ORDER BY {_LATEST_FIRST}) = 1
) LEFT JOIN catalog USING (idproducto)
"""


def _change_types_sql(table: str) -> str:
    key = whole(RAW_COLUMNS[table][0])
    row = f"[{', '.join(RAW_COLUMNS[table])}]"
    return f"""
    SELECT '{table}' AS table_name,
           CASE WHEN sent_id IS NULL THEN 'no_id'
                WHEN EXISTS (FROM {table} WHERE {row} IS NOT DISTINCT FROM sent) THEN 'unchanged'
                WHEN EXISTS (FROM {table} WHERE {key} = sent_id) THEN 'correction'
                ELSE 'new' END AS kind
    FROM (SELECT {key} AS sent_id, {row} AS sent FROM ({deliveries(table)}))
    """


DELIVERED_CHANGE_KINDS = f"""
SELECT *, count(*) AS record_count FROM ({union_all(map(_change_types_sql, RAW_COLUMNS))}) GROUP BY ALL
"""
