"""DuckDB reference queries for the purchase, stock and expense reports."""

from lakeprep.plans.clean_sql import (
    CLEAN_COMPRA,
    CLEAN_GASTO,
    CLEAN_PROVEEDOR,
    CLEAN_TIPOSDEGASTO,
    CLEAN_VENTA,
)
from lakeprep.plans.parts_sql import cents


def _positive_line_items_sql(cleaned_sql: str) -> str:
    return f"""
    SELECT *, {cents("precio")} * cantidad AS amount, date_trunc('month', fecha)::DATE AS month
    FROM ({cleaned_sql})
    WHERE idproducto IS NOT NULL AND fecha IS NOT NULL AND precio > 0 AND cantidad > 0
    """


PRODUCT_MARGIN = f"""
WITH sold AS (
    SELECT idproducto, month, sum(cantidad)::BIGINT AS units, sum(amount)::DOUBLE AS revenue
    FROM ({_positive_line_items_sql(CLEAN_VENTA)}) GROUP BY ALL
)
SELECT *, units * unit_cost AS cost, revenue - units * unit_cost AS margin
FROM (
    SELECT sold.*, sum(bought.amount)::DOUBLE / sum(bought.cantidad) AS unit_cost
    FROM sold LEFT JOIN ({_positive_line_items_sql(CLEAN_COMPRA)}) AS bought
        ON bought.idproducto = sold.idproducto AND bought.month <= sold.month
    GROUP BY ALL
)
"""

STOCK_BALANCE = f"""
WITH days AS (
    SELECT idproducto, fecha, sum(came)::BIGINT AS bought, sum(went)::BIGINT AS sold
    FROM (
        SELECT idproducto, fecha, cantidad AS came, 0 AS went FROM ({CLEAN_COMPRA})
        UNION ALL SELECT idproducto, fecha, 0, cantidad FROM ({CLEAN_VENTA})
    ) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
balances AS (
    SELECT *, sum(bought - sold) OVER (PARTITION BY idproducto ORDER BY fecha)::BIGINT AS balance
    FROM days
),
runs AS (
    SELECT *, count(*) FILTER (balance >= 0) OVER (PARTITION BY idproducto ORDER BY fecha) AS run
    FROM balances
)
SELECT * EXCLUDE (run),
       if(balance < 0, min(fecha) OVER (PARTITION BY idproducto, run, balance < 0), NULL)
           AS short_since
FROM runs
"""

SUPPLIER_PRICE_INDEX = f"""
WITH purchases AS (SELECT * FROM ({_positive_line_items_sql(CLEAN_COMPRA)}) WHERE idproveedor IS NOT NULL),
markets AS (
    SELECT idproducto, month, sum(amount)::DOUBLE / sum(cantidad) AS market_price
    FROM purchases GROUP BY ALL HAVING count(DISTINCT idproveedor) > 1
)
SELECT idproveedor, nombre, count(*) AS purchase_count, sum(amount)::DOUBLE AS spend,
       count(market_price) AS comparable_count,
       (sum(amount) FILTER (market_price IS NOT NULL))::DOUBLE
           / nullif(sum(market_price * cantidad), 0) AS price_index
FROM purchases LEFT JOIN markets USING (idproducto, month)
LEFT JOIN (SELECT idproveedor, min(nombre) AS nombre FROM ({CLEAN_PROVEEDOR}) GROUP BY ALL)
    USING (idproveedor)
GROUP BY ALL
"""

EXPENSE_VS_ESTIMATE = f"""
SELECT idsucursal, idtipogasto, year(fecha)::INT AS anio, count(*) AS booking_count,
       coalesce(sum(amount) FILTER (quarter(fecha) = 1), 0)::DOUBLE AS q1_total,
       coalesce(sum(amount) FILTER (quarter(fecha) = 2), 0)::DOUBLE AS q2_total,
       coalesce(sum(amount) FILTER (quarter(fecha) = 3), 0)::DOUBLE AS q3_total,
       coalesce(sum(amount) FILTER (quarter(fecha) = 4), 0)::DOUBLE AS q4_total,
       sum(amount)::DOUBLE AS total, estimate * count(*) AS expected,
       if(estimate IS NULL, NULL, count(*) FILTER (amount > estimate)) AS over_count
FROM (
    SELECT * FROM (
        SELECT idsucursal, idtipogasto, fecha, {cents("monto")} AS amount FROM ({CLEAN_GASTO})
    ) WHERE COLUMNS(*) IS NOT NULL
) LEFT JOIN (
    SELECT idtipogasto, min(montoaproximado) AS estimate FROM ({CLEAN_TIPOSDEGASTO}) GROUP BY ALL
) USING (idtipogasto)
GROUP BY idsucursal, idtipogasto, anio, estimate
"""
