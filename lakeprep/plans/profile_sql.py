"""DuckDB queries for the profiling reports."""

from lakeprep.plans.outliers_sql import DETECT_OUTLIERS
from lakeprep.plans.parts_sql import (
    ALL_CELLS,
    ALL_COLUMNS,
    ALL_ROWS,
    quantile_sql,
    day,
    decimal,
    double,
    missing,
    whole,
)

# Predicates that match the raw free-text and location columns by name.
_IS_TEXT = """column_name IN (
    'mes_nombre', 'dia_nombre', 'descripcion', 'provincia', 'localidad', 'direccion', 'sucursal',
    'departamen', 'country', 'state', 'city', 'address', 'nombre', 'cargo', 'sector', 'apellido',
    'tipo', 'concepto', 'col10', 'nombre_y_apellido', 'domicilio', 'telefono'
)"""
_IS_PLACE = "column_name IN ('provincia', 'localidad', 'city', 'state', 'country', 'departamen')"
IS_MEASURE = "column_name IN ('precio', 'cantidad', 'monto', 'salario', 'edad')"

COLUMN_COUNTS = f"""
SELECT table_name, column_name, position, count(present) AS row_count, count(text) AS filled_count,
       count(present) FILTER ({missing("text")}) AS missing_count,
       ((missing_count * 20000 + row_count) // nullif(2 * row_count, 0)) / 100 AS missing_pct,
       count(*) FILTER (regexp_matches(text, '[^0-9.-]')) AS strays,
       count(DISTINCT text) AS distinct_count
FROM ({ALL_COLUMNS})
LEFT JOIN (SELECT *, true AS present FROM ({ALL_CELLS})) USING (table_name, column_name)
GROUP BY table_name, column_name, position
"""

TABLE_SHAPES = f"""
SELECT table_name, row_count, count(*)::INT AS column_count,
       string_agg(column_name, ',' ORDER BY position) AS column_names,
       coalesce(
           string_agg(column_name, ',' ORDER BY position)
               FILTER (filled_count = 0 AND row_count > 0),
           ''
       ) AS empty_columns
FROM ({COLUMN_COUNTS}) GROUP BY table_name, row_count
"""

MISSING_PERCENT = f"""
SELECT table_name, column_name, missing_count, row_count, missing_pct
FROM ({COLUMN_COUNTS}) WHERE missing_pct > 0
"""

MISSING_VALUE_PATTERNS = f"""
SELECT table_name, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
       count(*) AS row_count
FROM (
    SELECT table_name, list_filter(names, lambda name, i: {missing("row_values[i]")}) AS lacking
    FROM ({ALL_ROWS})
) GROUP BY ALL
"""

ROWS_WITH_MANY_NULLS = f"""
SELECT table_name, row_values[1] AS row_id, len(lacking)::INT AS null_count,
       array_to_string(lacking, ',') AS null_columns, row_values
FROM (
    SELECT *, list_filter(names, lambda name, i: row_values[i] IS NULL) AS lacking FROM ({ALL_ROWS})
) WHERE len(lacking) >= 2
"""

MANY_NULL_ROW_COUNTS = f"""
SELECT table_name, count(*) FILTER (len(row_values) - list_count(row_values) >= 2) AS flagged_rows,
       count(*) AS row_count
FROM ({ALL_ROWS}) GROUP BY table_name HAVING flagged_rows > 0
"""

DUPLICATE_ROW_COUNTS = f"""
SELECT table_name, count(*) FILTER (copies > 1) AS duplicate_groups, count(copies) AS distinct_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM (SELECT DISTINCT table_name FROM ({ALL_COLUMNS}))
LEFT JOIN (
    SELECT table_name, count(*) AS copies FROM ({ALL_ROWS}) GROUP BY table_name, row_values
) USING (table_name)
GROUP BY table_name
"""

STRAY_CHARACTERS = f"""
SELECT *, row_number() OVER (
    PARTITION BY table_name, column_name ORDER BY value_count DESC, chars
)::INT AS position
FROM (
    SELECT table_name, column_name, regexp_extract(text, '[^0-9.-]+') AS chars,
           count(*) AS value_count
    FROM ({ALL_CELLS}) WHERE NOT {_IS_TEXT} AND chars <> '' GROUP BY ALL
)
"""

VALUE_FORMATS = rf"""
SELECT table_name, column_name,
       regexp_replace(regexp_replace(text, '\pL+', 'a', 'g'), '[0-9]+', '9', 'g') AS format,
       count(*) AS value_count, min(length(text))::INT AS min_length,
       max(length(text))::INT AS max_length
FROM ({ALL_CELLS}) WHERE NOT {_IS_TEXT} AND text IS NOT NULL GROUP BY ALL
"""

ZONE_VALUES = f"""
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY text NULLS FIRST)::INT
           AS position,
       text AS value, count(*) AS row_count,
       count(*) OVER (PARTITION BY table_name, column_name) AS distinct_count
FROM ({ALL_CELLS}) WHERE {_IS_PLACE} GROUP BY table_name, column_name, text
"""

PROFILE_RAW_ZONE = f"""
SELECT table_name, column_name, position, 'string' AS data_type, row_count, duplicate_groups,
       missing_pct, CASE WHEN NOT {_IS_TEXT} THEN strays END AS stray_count,
       CASE WHEN {_IS_PLACE} THEN distinct_count + (filled_count < row_count)::INT END
           AS zone_count,
       CASE WHEN {IS_MEASURE} AND table_name NOT IN ('compra', 'cliente')
            THEN coalesce(outliers, 0) END AS outlier_count
FROM ({COLUMN_COUNTS}) JOIN ({DUPLICATE_ROW_COUNTS}) USING (table_name)
LEFT JOIN (
    SELECT table_name, column_name, count(*) AS outliers FROM ({DETECT_OUTLIERS}) GROUP BY ALL
) USING (table_name, column_name)
"""

INFER_COLUMN_TYPES = f"""
WITH kinds AS (
    SELECT table_name, column_name,
           CASE WHEN {whole("text")} IS NOT NULL THEN 'whole'
                WHEN {double("text")} IS NOT NULL THEN 'decimal'
                WHEN {day("text")} IS NOT NULL THEN 'date' ELSE 'other' END AS kind
    FROM ({ALL_CELLS}) WHERE NOT {missing("text")} AND trim(text, ' ') <> ''
)
SELECT table_name, column_name,
       count(*) FILTER (kind = 'whole') AS whole_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'date') AS date_count,
       count(*) FILTER (kind = 'other') AS other_count,
       CASE WHEN count(kind) = 0 THEN 'empty'
            WHEN whole_count >= 0.95 * count(kind) THEN 'bigint'
            WHEN whole_count + decimal_count >= 0.95 * count(kind) THEN 'double'
            WHEN date_count >= 0.95 * count(kind) THEN 'date' ELSE 'string' END AS suggested_type
FROM ({ALL_COLUMNS}) LEFT JOIN kinds USING (table_name, column_name)
GROUP BY table_name, column_name
"""

_MEASURE_VALUES = f"""
SELECT table_name, column_name, {decimal("text")} AS value
FROM ({ALL_CELLS}) WHERE {IS_MEASURE} AND value IS NOT NULL
"""

NUMERIC_SUMMARY = f"""
SELECT table_name, column_name, count(value) AS n, count(*) FILTER (value = 0) AS zero_count,
       count(*) FILTER (value < 0) AS negative_count, min(value)::DOUBLE AS min_value,
       max(value)::DOUBLE AS max_value, avg(value) AS mean, stddev_samp(value) AS stddev,
       {quantile_sql("value", 1, 2)}::DOUBLE AS median
FROM ({ALL_COLUMNS}) LEFT JOIN ({_MEASURE_VALUES}) USING (table_name, column_name)
WHERE {IS_MEASURE} GROUP BY table_name, column_name
"""

NUMERIC_HISTOGRAMS = f"""
WITH measures AS (SELECT *, (value * 1000000)::HUGEINT AS scaled FROM ({_MEASURE_VALUES})),
ends AS (
    SELECT table_name, column_name,
           {quantile_sql("scaled", 1, 20)} AS low, {quantile_sql("scaled", 19, 20)} AS high
    FROM measures GROUP BY ALL
)
SELECT table_name, column_name,
       CASE WHEN scaled < low THEN 0 WHEN scaled > high THEN 21 WHEN scaled = high THEN 20
            ELSE 20 * (scaled - low) // (high - low) + 1 END::INT AS bin,
       count(*) AS value_count, min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value
FROM measures JOIN ends USING (table_name, column_name) GROUP BY ALL
"""


def _mean_rank_sql(column: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY measure_a, measure_b, {column})"
    return f"rank() OVER (PARTITION BY measure_a, measure_b ORDER BY {column}) + ({tie_count} - 1) / 2"


MEASURE_CORRELATIONS = f"""
WITH ages AS (
    SELECT {whole("id")} AS customer, min({whole("edad", "INT")}) AS age FROM cliente GROUP BY 1
),
list_prices AS (
    SELECT {whole("id_producto")} AS product, min({double("precio")}) AS list_price
    FROM producto GROUP BY 1
),
sales AS (
    SELECT [{whole("cantidad", "INT")}, age, list_price, {double("precio")},
            {day("fecha_entrega")} - {day("fecha")}]::DOUBLE[] AS measures
    FROM (SELECT DISTINCT * FROM venta)
    LEFT JOIN ages ON customer = {whole("idcliente")}
    LEFT JOIN list_prices ON product = {whole("idproducto")}
),
names(place, name) AS (
    VALUES (1, 'cantidad'), (2, 'edad'), (3, 'list_price'), (4, 'precio'), (5, 'wait_days')
),
pairs AS (
    SELECT a.name AS measure_a, b.name AS measure_b, a.place AS i, b.place AS j
    FROM names AS a JOIN names AS b ON a.name < b.name
),
ranked AS (
    SELECT *, {_mean_rank_sql("x")} AS x_rank, {_mean_rank_sql("y")} AS y_rank
    FROM (SELECT measure_a, measure_b, measures[i] AS x, measures[j] AS y FROM sales, pairs)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT measure_a, measure_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
FROM pairs LEFT JOIN ranked USING (measure_a, measure_b) GROUP BY measure_a, measure_b
"""
