"""DuckDB query for the dimension members published by an initial modelling run."""

from lakeprep.plans.clean_sql import CLEAN_SQL_BY_TABLE
from lakeprep.plans.parts_sql import union_all

# Each dimension's id column, and the fact table foreign keys that reference it.
_REFERENCES = {
    "canaldeventa": ("idcanalventa", {"sales": "idcanal"}),
    "cliente": ("idcliente", {"sales": "idcliente"}),
    "empleado": ("idempleado", {"sales": "idempleado"}),
    "producto": ("idproducto", {"sales": "idproducto", "purchases": "idproducto"}),
    "proveedor": ("idproveedor", {"purchases": "idproveedor"}),
    "sucursal": ("idsucursal", {"sales": "idsucursal", "expenses": "idsucursal"}),
    "tiposdegasto": ("idtipogasto", {"expenses": "idtipogasto"}),
}


def _dimension_members_sql(dimension: str) -> str:
    id_column, fks = _REFERENCES[dimension]
    usage_sql = union_all(
        f"SELECT {column}, 0, 1 FROM {fact}" for fact, column in fks.items()
    )
    return f"""(
    WITH ids AS (
        SELECT id, sum(held)::BIGINT AS source_rows, sum(used)::BIGINT AS fact_rows
        FROM (
            SELECT {id_column} AS id, ({id_column} IS NOT NULL)::INT AS held, 0 AS used
            FROM ({CLEAN_SQL_BY_TABLE[dimension]})
            UNION ALL SELECT NULL, 0, 0 UNION ALL {usage_sql}
        ) GROUP BY id
    )
    SELECT '{dimension}' AS dimension, id,
           CASE WHEN id IS NULL THEN -1 WHEN id <> -1 THEN id ELSE (
               SELECT max(id) - 1 FROM ids
               WHERE id < 0 AND id::HUGEINT - 1 NOT IN (SELECT id FROM ids WHERE id < 0)
           ) END AS member_key,
           CASE WHEN id IS NULL THEN 'unknown' WHEN source_rows = 0 THEN 'inferred' ELSE 'stored'
           END AS origin,
           source_rows, fact_rows
    FROM ids
    )"""


PUBLISH_KEYED_DIMENSIONS = f"""
WITH sales AS MATERIALIZED ({CLEAN_SQL_BY_TABLE["venta"]}),
purchases AS MATERIALIZED ({CLEAN_SQL_BY_TABLE["compra"]}),
expenses AS MATERIALIZED ({CLEAN_SQL_BY_TABLE["gasto"]})
FROM ({union_all(map(_dimension_members_sql, _REFERENCES))})
"""
