"""DuckDB query for the warehouse refresh reconciliation report."""

from lakeprep.plans.clean_sql import CLEAN_SQL_BY_TABLE
from lakeprep.plans.ingest_sql import deliveries
from lakeprep.plans.lake_sql import AMOUNTS, WAREHOUSE_NAMES
from lakeprep.plans.parts_sql import RAW_COLUMNS, union_all, whole

# An empty partition value is read back as null.
_PUBLISHED = CLEAN_SQL_BY_TABLE | {
    "producto": f"SELECT * REPLACE (nullif(tipo, '') AS tipo) FROM ({CLEAN_SQL_BY_TABLE['producto']})"
}


def _refresh_sql(table: str) -> str:
    """Build the refresh reconciliation query for one table.

    A CTE of the merged rows shadows the stored table, so the same cleaning SQL applies to them.
    """
    columns = ", ".join(RAW_COLUMNS[table])
    row_id = whole(RAW_COLUMNS[table][0])
    merge_key = f"to_json([{row_id}::VARCHAR{', apellido, nombre' if table == 'empleado' else ''}])"
    return f"""(
    WITH changes AS MATERIALIZED ({deliveries(table)}),
    winners AS MATERIALIZED (
        SELECT {columns} FROM changes WHERE {row_id} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {merge_key} ORDER BY modified_at DESC, file_path DESC, line_no DESC
        ) = 1
    ),
    merged AS MATERIALIZED (
        SELECT {columns} FROM {table} WHERE {merge_key} NOT IN (SELECT {merge_key} FROM winners)
        UNION ALL FROM winners
    ),
    earlier AS MATERIALIZED ({_PUBLISHED[table]}),
    later AS MATERIALIZED (WITH {table} AS (FROM merged) FROM ({_PUBLISHED[table]}))
    SELECT '{WAREHOUSE_NAMES.get(table, table)}' AS table_name,
           (SELECT count(*) FROM earlier) AS rows_before, count(*) AS rows_after,
           (SELECT count(*) FROM (FROM earlier INTERSECT ALL FROM later)) AS rows_unchanged,
           (SELECT count(*) FROM changes WHERE {row_id} IS NULL) AS set_aside,
           sum({AMOUNTS.get(table, "NULL::DOUBLE")}) AS amount
    FROM later
    )"""


REFRESH_WAREHOUSE = union_all(map(_refresh_sql, CLEAN_SQL_BY_TABLE))
