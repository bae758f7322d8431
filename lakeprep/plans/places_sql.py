"""DuckDB queries for the location reports."""

from lakeprep.plans.clean_sql import CLEAN_CLIENTE, CLIENTE_COLUMNS
from lakeprep.plans.parts_sql import double, normalize_text_sql, in_country, whole

_SPELLINGS = f"""
SELECT kind, spelling, {normalize_text_sql("spelling")} AS folded, count(*) AS spelling_count
FROM (
    SELECT 'provincia' AS kind, provincia AS spelling FROM cliente
    UNION ALL SELECT 'provincia', provincia FROM sucursal
    UNION ALL SELECT 'provincia', state FROM proveedor
    UNION ALL SELECT 'localidad', localidad FROM cliente
    UNION ALL SELECT 'localidad', localidad FROM sucursal
    UNION ALL SELECT 'localidad', city FROM proveedor
) WHERE folded IS NOT NULL GROUP BY ALL
"""

SUGGEST_PLACE_SYNONYMS = f"""
SELECT kind, spelling, first(spelling) OVER commonest AS canonical, spelling_count,
       first(spelling_count) OVER commonest AS canonical_count
FROM ({_SPELLINGS})
WINDOW commonest AS (PARTITION BY kind, folded ORDER BY spelling_count DESC, spelling)
QUALIFY spelling <> canonical
"""

UNIFY_CLIENTE_PLACES = f"""
WITH rules AS ({SUGGEST_PLACE_SYNONYMS})
SELECT {CLIENTE_COLUMNS} FROM (
    SELECT raw.* REPLACE (
        if({normalize_text_sql("provincia")} IN ('BUENOS AIRES', 'CIUDAD DE BUENOS AIRES'), 'Buenos Aires',
           coalesce(provinces.canonical, provincia)) AS provincia,
        coalesce(towns.canonical, localidad) AS localidad
    )
    FROM (SELECT DISTINCT * FROM cliente) AS raw
    LEFT JOIN rules AS provinces ON provinces.kind = 'provincia' AND provinces.spelling = provincia
    LEFT JOIN rules AS towns ON towns.kind = 'localidad' AND towns.spelling = localidad
)
"""

PLACE_SPELLING_CLUSTERS = f"""
WITH RECURSIVE names AS MATERIALIZED (
    SELECT folded AS name, sum(spelling_count)::BIGINT AS row_count
    FROM ({_SPELLINGS}) WHERE kind = 'localidad' GROUP BY folded
),
shortened AS (
    SELECT name, i, name[:i - 1] || name[i + 1:] AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS i FROM names)
    WHERE length(name) >= 5
),
one_way AS (
    SELECT a.name AS one, b.name AS other FROM shortened AS a JOIN shortened AS b USING (i, rest)
    UNION SELECT shortened.name, rest FROM shortened JOIN names ON rest = names.name
    WHERE length(rest) >= 5
),
links AS MATERIALIZED (SELECT one, other FROM one_way UNION SELECT other, one FROM one_way),
reach AS (
    SELECT name, row_count, name AS reached FROM names
    UNION SELECT name, row_count, other FROM reach JOIN links ON one = reached
)
SELECT reach.name, reach.row_count,
       first(reached ORDER BY names.row_count DESC, reached) AS canonical, count(*) AS cluster_size
FROM reach JOIN names ON names.name = reached GROUP BY ALL
"""

FILL_PROVINCIA_FROM_LOCALIDAD = f"""
WITH customers AS (SELECT *, {normalize_text_sql("localidad")} AS town FROM ({CLEAN_CLIENTE})),
towns AS (
    SELECT town, provincia AS usual FROM customers WHERE provincia IS NOT NULL
    GROUP BY town, provincia
    QUALIFY row_number() OVER (PARTITION BY town ORDER BY count(*) DESC, provincia) = 1
)
SELECT idcliente, localidad, coalesce(customers.provincia, usual) AS provincia,
       customers.provincia IS NULL AND usual IS NOT NULL AS is_filled
FROM customers LEFT JOIN towns USING (town)
"""

MATCH_EMPLEADO_TO_SUCURSAL = f"""
WITH staff AS (
    SELECT row_number() OVER () AS person, {whole("id_empleado")} AS idempleado,
           sucursal AS branch_name, replace({normalize_text_sql("sucursal")}, ' ', '') AS folded
    FROM (SELECT DISTINCT * FROM empleado)
),
branches AS (
    SELECT {whole("id")} AS branch, sucursal AS name, replace({normalize_text_sql("sucursal")}, ' ', '') AS folded
    FROM sucursal WHERE branch IS NOT NULL
)
SELECT idempleado, branch_name, if(count(DISTINCT branch) = 1, min(branch), NULL) AS idsucursal,
       count(DISTINCT branch)::INT AS candidate_count,
       CASE WHEN candidate_count = 0 THEN 'none' WHEN candidate_count > 1 THEN 'ambiguous'
            WHEN bool_or(name = branch_name) THEN 'exact' ELSE 'folded' END AS match_kind
FROM staff LEFT JOIN branches USING (folded) GROUP BY person, idempleado, branch_name
"""

REPAIR_CLIENTE_COORDINATES = f"""
SELECT idcliente,
       CASE WHEN x IS NULL OR y IS NULL THEN 'missing' WHEN {in_country("x", "y")} THEN 'ok'
            WHEN {in_country("-abs(x)", "-abs(y)")} THEN 'sign'
            WHEN {in_country("-abs(y)", "-abs(x)")} THEN 'swapped' ELSE 'outside' END AS status,
       CASE status WHEN 'ok' THEN x WHEN 'sign' THEN -abs(x) WHEN 'swapped' THEN -abs(y) END
           AS longitud,
       CASE status WHEN 'ok' THEN y WHEN 'sign' THEN -abs(y) WHEN 'swapped' THEN -abs(x) END
           AS latitud
FROM (
    SELECT {whole("id")} AS idcliente, {double("x")} AS x, {double("y")} AS y
    FROM (SELECT DISTINCT * FROM cliente)
)
"""

NEAREST_BRANCH = f"""
WITH customers AS (
    SELECT {whole("id")} AS idcliente, {double("x")} AS east, {double("y")} AS north
    FROM cliente WHERE idcliente IS NOT NULL AND {in_country("east", "north")}
),
branches AS (
    SELECT {whole("id")} AS idsucursal, {double("longitud")} AS east, {double("latitud")} AS north
    FROM sucursal WHERE idsucursal IS NOT NULL AND {in_country("east", "north")}
)
SELECT idcliente, idsucursal, 2 * 6371 * asin(sqrt(
    sin(radians(b.north - c.north) / 2) ** 2
    + cos(radians(b.north)) * cos(radians(c.north)) * sin(radians(b.east - c.east) / 2) ** 2
)) AS distance_km
FROM customers AS c LEFT JOIN branches AS b ON true
QUALIFY row_number() OVER (PARTITION BY idcliente ORDER BY distance_km, idsucursal) = 1
"""
