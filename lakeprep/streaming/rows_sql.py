"""DuckDB queries for the expected final output of the raw-row streaming jobs."""

from lakeprep.plans.clean_sql import CLEAN_CLIENTE, VENTA_COLUMNS

STREAM_CLEAN_CLIENTE = CLEAN_CLIENTE

STREAM_DAILY_VENTA_TOTALS = f"""
SELECT fecha, idcanal, count(*) AS sale_count, count(*) FILTER (is_priced) AS priced_count,
       coalesce(sum(cantidad) FILTER (is_priced), 0)::BIGINT AS units,
       coalesce(sum(precio * cantidad) FILTER (is_priced), 0)::DOUBLE AS revenue
FROM (
    SELECT *, precio > 0 AND cantidad > 0 AS is_priced
    FROM (SELECT {VENTA_COLUMNS} FROM (SELECT DISTINCT * FROM venta))
) WHERE fecha IS NOT NULL GROUP BY fecha, idcanal
"""
