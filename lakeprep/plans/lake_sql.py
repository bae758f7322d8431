"""DuckDB reference query for the end-to-end pipeline reconciliation."""

from lakeprep.plans.clean_sql import CLEAN_SQL_BY_TABLE
from lakeprep.plans.ingest_sql import ACCEPTED_FILES, deliveries
from lakeprep.plans.parts_sql import RAW_COLUMNS, union_all

WAREHOUSE_NAMES = {"canaldeventa": "canal_venta", "tiposdegasto": "tipo_gasto"}
_LINE_AMOUNT = "precio::DOUBLE * cantidad"
AMOUNTS = {"venta": _LINE_AMOUNT, "compra": _LINE_AMOUNT, "gasto": "monto::DOUBLE"}


def _reconciled(table: str) -> str:
    """Build reconciliation SQL. A CTE shadows the raw table so cleaning reads the landed rows."""
    return f"""(
    WITH {table} AS (SELECT {", ".join(RAW_COLUMNS[table])} FROM ({deliveries(table)}))
    SELECT '{WAREHOUSE_NAMES.get(table, table)}' AS table_name,
           (SELECT count(*) FROM ({ACCEPTED_FILES}) WHERE table_name = '{table}') AS file_count,
           (SELECT count(*) FROM {table}) AS raw_rows,
           count(*) AS warehouse_rows, sum({AMOUNTS.get(table, "NULL::DOUBLE")}) AS amount
    FROM ({CLEAN_SQL_BY_TABLE[table]})
    )"""


LAKE_END_TO_END = union_all(map(_reconciled, CLEAN_SQL_BY_TABLE))
