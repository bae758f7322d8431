"""DuckDB reference queries for the customer reports."""

from lakeprep.plans.clean_sql import CLEAN_CLIENTE, VENTA_COLUMNS
from lakeprep.plans.parts_sql import quantile_sql, normalize_text_sql, whole
from lakeprep.plans.sales_sql import PRICED_SALES

_TYPED_SALES = f"SELECT {VENTA_COLUMNS} FROM (SELECT DISTINCT * FROM venta)"

DELIVERY_TIMES = f"""
SELECT idsucursal, idcanal, count(valid) AS valid_count,
       count(*) FILTER (wait < 0) AS negative_count, count(*) - count(wait) AS unknown_count,
       avg(valid) AS mean_days, {quantile_sql("valid", 1, 2)}::INT AS median_days,
       {quantile_sql("valid", 9, 10)}::INT AS p90_days
FROM (
    SELECT *, fechaentrega - fecha AS wait, if(wait >= 0, wait, NULL) AS valid FROM ({_TYPED_SALES})
)
GROUP BY idsucursal, idcanal
"""

CUSTOMER_COHORTS = f"""
WITH sales AS (
    SELECT idcliente, fecha,
           date_trunc('month', min(fecha) OVER (PARTITION BY idcliente))::DATE AS cohort_month
    FROM ({_TYPED_SALES}) WHERE idcliente IS NOT NULL AND fecha IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT idcliente) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, fecha)::INT AS months_since,
       count(DISTINCT idcliente) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM sales JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_RFM = f"""
SELECT idcliente, (max(last_day) OVER () - last_day)::INT AS recency_days, frequency,
       spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT idcliente, max(fecha) AS last_day, count(DISTINCT fecha) AS frequency,
           sum(amount) AS spent
    FROM ({PRICED_SALES}) WHERE idcliente IS NOT NULL AND fecha IS NOT NULL GROUP BY idcliente
)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY idcliente, idsucursal, fecha) AS visit, idproducto
    FROM (SELECT idcliente, idsucursal, fecha, idproducto FROM ({_TYPED_SALES}))
    WHERE COLUMNS(*) IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY idproducto) AS visits FROM items)
SELECT a.idproducto AS product_a, b.idproducto AS product_b, count(*) AS pair_visits,
       a.visits AS visits_a, b.visits AS visits_b,
       count(*) * (SELECT max(visit) FROM items) / (a.visits * b.visits) AS lift
FROM counted AS a JOIN counted AS b ON a.visit = b.visit AND a.idproducto < b.idproducto
GROUP BY product_a, product_b, visits_a, visits_b HAVING count(*) >= 2
"""

CLIENTE_DUPLICATE_GROUPS = f"""
WITH RECURSIVE people AS (
    SELECT {whole("id")} AS idcliente, regexp_replace(telefono, '[^0-9]', '', 'g') AS digits,
           if(length(digits) >= 7 AND trim(digits, '0') <> '', digits, NULL) AS phone,
           {normalize_text_sql("nombre_y_apellido")} AS name, {normalize_text_sql("domicilio")} AS address
    FROM cliente WHERE idcliente IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.idcliente AS one, b.idcliente AS other FROM people AS a JOIN people AS b USING (phone)
    UNION SELECT a.idcliente, b.idcliente FROM people AS a JOIN people AS b USING (name, address)
),
reach AS (
    SELECT idcliente, idcliente AS reached FROM people
    UNION SELECT idcliente, other FROM reach JOIN links ON one = reached
)
SELECT idcliente, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY idcliente
"""


def _mode_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM members WHERE group_id = people.group_id AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    ) AS {column}"""


CLIENTE_MASTER_RECORDS = f"""
WITH members AS MATERIALIZED (
    SELECT * FROM ({CLEAN_CLIENTE}) JOIN ({CLIENTE_DUPLICATE_GROUPS}) USING (idcliente)
)
SELECT group_id, group_size, {_mode_sql("nombrecompleto")}, {_mode_sql("telefono")},
       {_mode_sql("domicilio")}, {_mode_sql("localidad")}, {_mode_sql("provincia")}
FROM (SELECT DISTINCT group_id, group_size FROM members) AS people
"""
