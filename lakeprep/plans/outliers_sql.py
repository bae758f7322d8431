"""DuckDB reference queries for the outlier and repair reports."""

from lakeprep.plans.clean_sql import REPAIRED_SALES, VENTA_COLUMNS
from lakeprep.plans.parts_sql import quantile_sql, decimal, whole

CHECKED_VALUES = f"""
SELECT * FROM (
    SELECT table_name, column_name, segment, row_id, {decimal("text")} AS value
    FROM (
        SELECT 'producto', 'precio', tipo, id_producto, precio FROM producto
        UNION ALL SELECT 'empleado', 'salario', cargo, id_empleado, salario FROM empleado
        UNION ALL SELECT 'gasto', 'monto', idtipogasto, idgasto, monto FROM gasto
        UNION ALL SELECT 'venta', 'precio', idproducto, idventa, precio FROM venta
        UNION ALL SELECT 'venta', 'cantidad', idproducto, idventa, cantidad FROM venta
    ) AS cells(table_name, column_name, segment, row_id, text)
) WHERE segment IS NOT NULL AND value IS NOT NULL
"""

SEGMENT_FENCES = f"""
SELECT table_name, column_name, segment, n,
       greatest(q1 - 1.5 * (q3 - q1), 0) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (
    SELECT table_name, column_name, segment, count(*) AS n,
           {quantile_sql("value", 1, 4)} AS q1, {quantile_sql("value", 3, 4)} AS q3
    FROM ({CHECKED_VALUES}) GROUP BY ALL
)
"""

_OUTLIERS = f"""
SELECT * FROM ({CHECKED_VALUES}) JOIN ({SEGMENT_FENCES}) USING (table_name, column_name, segment)
WHERE value NOT BETWEEN lower_bound AND upper_bound
"""

DETECT_OUTLIERS = f"""
SELECT table_name, column_name, segment, row_id, value::DOUBLE AS value,
       lower_bound::DOUBLE AS lower_bound, upper_bound::DOUBLE AS upper_bound
FROM ({_OUTLIERS})
"""

OUTLIER_COUNTS_BY_SEGMENT = f"""
SELECT table_name, column_name, segment, count(*) AS outlier_count,
       count(*) FILTER (value < lower_bound) AS low_count, n AS value_count,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS total_outliers
FROM ({_OUTLIERS}) GROUP BY table_name, column_name, segment, n
"""

SEGMENT_QUARTILES = f"""
SELECT segment, n, q1::DOUBLE AS q1, median::DOUBLE AS median, q3::DOUBLE AS q3,
       greatest(q1 - 1.5 * (q3 - q1), 0)::DOUBLE AS lower_bound,
       (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_bound
FROM (
    SELECT segment, count(*) AS n, {quantile_sql("cost", 1, 4)} AS q1,
           {quantile_sql("cost", 1, 2)} AS median, {quantile_sql("cost", 3, 4)} AS q3
    FROM (SELECT idproducto AS segment, {decimal("precio")} AS cost FROM compra)
    WHERE cost IS NOT NULL GROUP BY segment
)
"""

SEGMENT_MODES = """
WITH sales AS (SELECT DISTINCT * FROM venta),
counts AS (
    SELECT 'precio' AS column_name, idproducto AS segment, precio AS mode_value,
           count(*) AS frequency
    FROM sales GROUP BY ALL
    UNION ALL SELECT 'cantidad', idproducto, cantidad, count(*) FROM sales GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY column_name, segment, frequency) AS tied_count
FROM counts QUALIFY frequency = max(frequency) OVER (PARTITION BY column_name, segment)
"""

CORRECT_OUTLIERS_BY_MODE = f"""
WITH purchases AS (
    SELECT {whole("idcompra")} AS idcompra, {whole("idproducto")} AS idproducto,
           {whole("cantidad", "INT")}::BIGINT AS units
    FROM (SELECT DISTINCT * FROM compra)
),
quartiles AS (
    SELECT idproducto, {quantile_sql("units", 1, 4)} AS q1, {quantile_sql("units", 3, 4)} AS q3
    FROM purchases GROUP BY idproducto
),
modes AS (
    SELECT idproducto, units AS commonest FROM purchases WHERE units IS NOT NULL
    GROUP BY idproducto, units
    QUALIFY row_number() OVER (PARTITION BY idproducto ORDER BY count(*) DESC, units) = 1
),
judged AS (
    SELECT *,
           (units NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) IS TRUE AS is_outlier
    FROM purchases LEFT JOIN quartiles USING (idproducto) LEFT JOIN modes USING (idproducto)
)
SELECT idcompra, idproducto, units::INT AS old_cantidad,
       if(is_outlier, commonest, units)::INT AS cantidad, is_outlier
FROM judged
"""

IMPUTE_SEGMENT_MEAN = f"""
WITH expenses AS (
    SELECT {whole("idgasto")} AS idgasto, {whole("idtipogasto")} AS idtipogasto,
           {decimal("monto")} AS amount
    FROM (SELECT DISTINCT * FROM gasto)
),
means AS (
    SELECT idtipogasto, sum((amount * 1000000)::HUGEINT) AS total, count(*) * 10000 AS divisor,
           sign(total) * ((2 * abs(total) + divisor) // (2 * divisor)) / 100 AS mean
    FROM expenses WHERE amount <> 0 GROUP BY idtipogasto
)
SELECT idgasto, idtipogasto, amount::DOUBLE::FLOAT AS old_monto,
       coalesce(nullif(amount, 0)::DOUBLE, mean)::FLOAT AS monto,
       coalesce(amount, 0) = 0 AND mean IS NOT NULL AS is_imputed
FROM expenses LEFT JOIN means USING (idtipogasto)
"""

REPEATED_OUTLIER_TRIMMING = f"""
WITH RECURSIVE passes AS (
    SELECT idproducto, 0 AS rounds, count(*) AS initial, list(price ORDER BY price) AS kept
    FROM (
        SELECT {whole("idproducto")} AS idproducto, {decimal("precio")} AS price
        FROM (SELECT DISTINCT * FROM venta)
    ) WHERE idproducto IS NOT NULL AND price IS NOT NULL GROUP BY idproducto
    UNION ALL
    SELECT idproducto, rounds + 1, initial, trimmed
    FROM (
        SELECT *, kept[(len(kept) + 3) // 4] AS q1, kept[(3 * len(kept) + 3) // 4] AS q3,
               list_filter(
                   kept, lambda p: p BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
               ) AS trimmed
        FROM passes
    ) WHERE len(trimmed) < len(kept)
)
SELECT idproducto, rounds, initial - len(kept) AS removed_count, len(kept) AS kept_count,
       kept[1]::DOUBLE AS min_kept, kept[-1]::DOUBLE AS max_kept, list_avg(kept) AS mean_kept
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY idproducto)
"""

VENTA_REPAIR_AUDIT = f"""
WITH sales AS ({REPAIRED_SALES})
SELECT idventa, idproducto, column_name, raw_text,
       before::DOUBLE AS old_value, after::DOUBLE AS new_value,
       CASE WHEN corrected <> before THEN 'outlier'
            WHEN after IS NOT NULL THEN 'imputed' ELSE 'cleared' END AS reason
FROM (
    SELECT idventa, idproducto, 'precio', raw_precio, precio, corrected_precio, final_precio
    FROM sales UNION ALL
    SELECT idventa, idproducto, 'cantidad', raw_cantidad, cantidad, corrected_cantidad,
           final_cantidad
    FROM sales
) AS cells(idventa, idproducto, column_name, raw_text, before, corrected, after)
WHERE before IS DISTINCT FROM after
"""

RECONCILE_RAW_TO_CLEAN = f"""
SELECT date_trunc('month', fecha)::DATE AS month, sum(copies)::BIGINT AS raw_rows,
       count(*) AS clean_rows,
       coalesce(sum(precio::DOUBLE * cantidad * copies), 0) AS raw_amount,
       coalesce(sum(precio::DOUBLE * cantidad), 0) AS distinct_amount,
       coalesce(sum(final_precio::DOUBLE::FLOAT::DOUBLE * final_cantidad), 0) AS clean_amount
FROM ({REPAIRED_SALES}) GROUP BY month
"""

VENTA_DECIMAL_SLIPS = f"""
WITH prices AS (
    SELECT *, year(fecha) AS anio, row_number() OVER () AS sale
    FROM (SELECT {VENTA_COLUMNS} FROM (SELECT DISTINCT * FROM venta)) WHERE precio > 0
),
fences AS (
    SELECT idproducto, anio, {quantile_sql("precio", 1, 4)} AS q1, {quantile_sql("precio", 3, 4)} AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM prices GROUP BY idproducto, anio
)
SELECT idventa, idproducto, fecha, precio::DOUBLE AS precio, shift,
       (prices.precio * factor)::DOUBLE AS meant_precio
FROM prices JOIN fences USING (idproducto, anio)
JOIN (VALUES (-2, 0.01), (-1, 0.1), (1, 10), (2, 100)) AS shifts (shift, factor)
    ON precio NOT BETWEEN low AND high AND precio * factor BETWEEN low AND high
QUALIFY row_number() OVER (PARTITION BY sale ORDER BY abs(shift)) = 1
"""
