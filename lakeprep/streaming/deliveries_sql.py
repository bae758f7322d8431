"""DuckDB reference queries for the final output of the landing file streaming jobs."""

from lakeprep.plans.clean_sql import CLEAN_PRODUCTO, PRODUCTO_COLUMNS
from lakeprep.plans.deliveries_sql import latest_records_sql
from lakeprep.plans.ingest_sql import FILES, RECORDS, deliveries
from lakeprep.plans.outliers_sql import SEGMENT_FENCES
from lakeprep.plans.parts_sql import decimal

_PER_FILE_COUNTS = f"""
SELECT file_path, table_name, count(*) AS records,
       count(*) FILTER (len(fields) <> len(names)) AS malformed, sum(len(names)) AS cells,
       sum(len(list_filter(fields[:len(names)], lambda field: field <> '')))::BIGINT AS filled
FROM ({RECORDS}) GROUP BY ALL
"""

STREAM_INGEST_FILES = f"""
SELECT file_path, table_name, records AS record_count, filled AS filled_count FROM ({_PER_FILE_COUNTS})
"""

STREAM_OUTLIER_ALERTS = f"""
SELECT file_path, line_no, column_name, segment, value::DOUBLE AS value,
       lower_bound::DOUBLE AS lower_bound, upper_bound::DOUBLE AS upper_bound
FROM (
    SELECT file_path, line_no, 'venta' AS table_name, idproducto AS segment,
           unnest(['precio', 'cantidad']) AS column_name,
           unnest([{decimal("precio")}, {decimal("cantidad")}]) AS value
    FROM ({deliveries("venta")})
) JOIN ({SEGMENT_FENCES}) USING (table_name, column_name, segment)
WHERE value NOT BETWEEN lower_bound AND upper_bound
"""

STREAM_QUALITY_MONITOR = f"""
SELECT table_name, window_start, count(*) AS file_count,
       count(*) - count(delimiter) AS rejected_count,
       coalesce(sum(records), 0)::BIGINT AS record_count,
       coalesce(sum(malformed), 0)::BIGINT AS malformed_count,
       100 * sum(cells - filled) / sum(cells) AS null_pct
FROM (
    SELECT file_path, table_name, delimiter,
           modified_at::DATE - unnest(range(7))::INT AS window_start
    FROM ({FILES}) WHERE is_csv
) LEFT JOIN ({_PER_FILE_COUNTS}) USING (file_path, table_name)
GROUP BY table_name, window_start
"""

STREAM_UPSERT_PRODUCTO = f"""
WITH changes AS ({latest_records_sql("producto", PRODUCTO_COLUMNS, "idproducto")})
SELECT * FROM changes
UNION ALL SELECT *, NULL FROM ({CLEAN_PRODUCTO}) ANTI JOIN changes USING (idproducto)
"""
