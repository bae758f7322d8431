"""DuckDB SQL for the sales reports."""

from lakeprep.plans.clean_sql import CLEAN_GASTO, CLEAN_VENTA, CLEAN_SQL_BY_TABLE
from lakeprep.plans.parts_sql import cents
from lakeprep.plans.places_sql import MATCH_EMPLEADO_TO_SUCURSAL

SALES = f"""
SELECT *, {cents("precio")} * cantidad AS amount, date_trunc('month', fecha)::DATE AS month
FROM ({CLEAN_VENTA})
"""
PRICED_SALES = f"SELECT * FROM ({SALES}) WHERE amount IS NOT NULL"


def _dimension_sql(table: str, key: str, **attributes: str) -> str:
    min_exprs = ", ".join(
        f"min({column}) AS {alias}" for alias, column in attributes.items()
    )
    return (
        f"(SELECT {key}, {min_exprs} FROM ({CLEAN_SQL_BY_TABLE[table]}) GROUP BY ALL)"
    )


VENTA_STAR_TABLE = f"""
SELECT idventa, fecha, amount::DOUBLE AS amount, anio, trimestre, canal, concepto, tipo, sucursal,
       sucursal_provincia, cliente_provincia, edad
FROM ({SALES})
LEFT JOIN {_dimension_sql("calendario", "fecha", anio="anio", trimestre="trimestre")} USING (fecha)
LEFT JOIN {_dimension_sql("canaldeventa", "idcanalventa", canal="descripcion")}
    ON idcanal = idcanalventa
LEFT JOIN {_dimension_sql("producto", "idproducto", concepto="concepto", tipo="tipo")}
    USING (idproducto)
LEFT JOIN {_dimension_sql("sucursal", "idsucursal", sucursal="sucursal")} USING (idsucursal)
LEFT JOIN {_dimension_sql("sucursal", "idsucursal", sucursal_provincia="provincia")} USING (idsucursal)
LEFT JOIN {_dimension_sql("cliente", "idcliente", cliente_provincia="provincia", edad="edad")}
    USING (idcliente)
"""

MONTHLY_CHANNEL_REVENUE = f"""
WITH months AS (
    SELECT idcanal, month, count(*) AS sale_count, sum(cantidad)::BIGINT AS units,
           sum(amount) AS total
    FROM ({PRICED_SALES}) WHERE fecha IS NOT NULL GROUP BY ALL
)
SELECT this.idcanal, this.month, this.sale_count, this.units, this.total::DOUBLE AS revenue,
       sum(this.total) OVER (
           PARTITION BY this.idcanal, year(this.month) ORDER BY this.month
       )::DOUBLE AS ytd_revenue,
       earlier.total::DOUBLE AS prior_year_revenue,
       revenue / nullif(prior_year_revenue, 0) AS year_ratio
FROM months AS this LEFT JOIN months AS earlier
    ON earlier.idcanal IS NOT DISTINCT FROM this.idcanal
    AND earlier.month = this.month - INTERVAL 12 MONTH
"""

REVENUE_ROLLUP = f"""
SELECT (3 - grouping(provincia) - grouping(idsucursal) - grouping(anio))::INT AS depth,
       provincia, idsucursal, anio, count(*) AS sale_count,
       count(DISTINCT idcliente) AS customer_count, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, year(fecha)::INT AS anio FROM ({PRICED_SALES}))
LEFT JOIN {_dimension_sql("sucursal", "idsucursal", provincia="provincia")} USING (idsucursal)
GROUP BY ROLLUP (provincia, idsucursal, anio) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_TYPE = f"""
SELECT anio, tipo,
       row_number() OVER (PARTITION BY anio, tipo ORDER BY total DESC, idproducto)::INT AS position,
       idproducto, units, total::DOUBLE AS revenue,
       revenue / nullif(sum(total) OVER (PARTITION BY anio, tipo), 0)::DOUBLE AS type_share
FROM (
    SELECT year(fecha)::INT AS anio, tipo, idproducto, sum(cantidad)::BIGINT AS units,
           sum(amount) AS total
    FROM ({PRICED_SALES})
    LEFT JOIN {_dimension_sql("producto", "idproducto", tipo="tipo")} USING (idproducto)
    WHERE fecha IS NOT NULL AND idproducto IS NOT NULL GROUP BY ALL
) QUALIFY position <= 5
"""

BRANCH_MONTHLY_RESULT = f"""
SELECT idsucursal, month, coalesce(sales, 0) AS sale_count, coalesce(bookings, 0) AS expense_count,
       coalesce(earned, 0)::DOUBLE AS revenue, coalesce(spent, 0)::DOUBLE AS expenses,
       (coalesce(earned, 0) - coalesce(spent, 0))::DOUBLE AS net_result
FROM (
    SELECT idsucursal, month, count(*) AS sales, sum(amount) AS earned
    FROM ({PRICED_SALES}) GROUP BY ALL
) FULL JOIN (
    SELECT idsucursal, date_trunc('month', fecha)::DATE AS month, count(*) AS bookings,
           sum({cents("monto")}) AS spent
    FROM ({CLEAN_GASTO}) WHERE monto IS NOT NULL GROUP BY ALL
) USING (idsucursal, month)
WHERE idsucursal IS NOT NULL AND month IS NOT NULL
"""

STAFF_SALES_ATTRIBUTION = f"""
WITH people AS (
    SELECT idempleado, apellido, nombre, list(idsucursal) AS branches
    FROM ({CLEAN_SQL_BY_TABLE["empleado"]})
    LEFT JOIN (SELECT DISTINCT branch_name, idsucursal FROM ({MATCH_EMPLEADO_TO_SUCURSAL}))
        ON branch_name = sucursal
    GROUP BY ALL
),
judged AS (
    SELECT *, if(len(holders) = 1, holders, list_filter(
        holders, lambda holder: list_contains(holder.branches, idsucursal)
    )) AS sellers
    FROM ({PRICED_SALES})
    LEFT JOIN (SELECT idempleado, list(people) AS holders FROM people GROUP BY idempleado)
        USING (idempleado)
    WHERE fecha IS NOT NULL
)
SELECT year(fecha)::INT AS anio,
       CASE WHEN len(sellers) = 1 THEN 'credited' WHEN len(holders) > 1 THEN 'ambiguous'
            ELSE 'unknown' END AS status,
       idempleado, if(len(sellers) = 1, sellers[1].apellido, NULL) AS apellido,
       if(len(sellers) = 1, sellers[1].nombre, NULL) AS nombre,
       count(*) AS sale_count, sum(amount)::DOUBLE AS revenue
FROM judged GROUP BY ALL
"""
