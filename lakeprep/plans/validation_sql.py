"""DuckDB SQL for the validation reports."""

from lakeprep.plans.clean_sql import CLEAN_CALENDARIO, CLEAN_GASTO
from lakeprep.plans.parts_sql import (
    ALL_CELLS,
    ALL_ROWS,
    day,
    decimal,
    double,
    union_all,
    whole,
)

CAST_FAILURES = f"""
SELECT table_name, column_name, text AS raw_value, target_type, count(*) AS row_count
FROM (
    SELECT *, CASE
        WHEN column_name LIKE 'id%' OR column_name = 'codigo' THEN 'bigint'
        WHEN column_name LIKE 'fecha%' THEN 'date'
        WHEN column_name IN ('precio', 'monto', 'salario', 'x', 'y', 'latitud', 'longitud')
            THEN 'float'
        WHEN column_name IN ('cantidad', 'edad', 'anio', 'mes', 'dia', 'trimestre', 'semana',
                             'monto_aproximado') THEN 'int'
    END AS target_type
    FROM ({ALL_CELLS})
)
WHERE text IS NOT NULL AND CASE target_type
    WHEN 'bigint' THEN {whole("text")} IS NULL
    WHEN 'int' THEN {whole("text", "INT")} IS NULL
    WHEN 'date' THEN {day("text")} IS NULL
    WHEN 'float' THEN
        if(table_name IN ('compra', 'gasto'), {double("text", ".")}, {double("text")}) IS NULL
END
GROUP BY ALL
"""

RECOVERABLE_VALUES = rf"""
SELECT * EXCLUDE (text) FROM (
    SELECT *, trim(raw_value, ' ') AS text,
           CASE WHEN text SIMILAR TO '-?\d+[.,]00?' THEN 'whole_with_decimals'
                WHEN text SIMILAR TO '-?\d+,\d\d?' THEN 'decimal_comma'
                WHEN text SIMILAR TO '-?\d\d?\d?(\.\d\d\d){{1,3}},\d+' THEN 'thousands_points'
                WHEN text SIMILAR TO '\$ *-?\d+(\.\d\d?)?' THEN 'currency_sign'
                WHEN text SIMILAR TO '-?\d+ *u\.?' THEN 'unit_suffix'
                WHEN text SIMILAR TO '\d\d/\d\d/\d\d\d\d' THEN 'day_first' END AS habit,
           CASE WHEN habit = 'day_first'
                    THEN array_to_string(list_reverse(string_split(text, '/')), '-')
                WHEN habit = 'whole_with_decimals' THEN rtrim(rtrim(text, '0'), '.,')
                WHEN habit IN ('currency_sign', 'unit_suffix') THEN trim(text, '$ u.')
                WHEN habit IS NOT NULL THEN translate(text, ',.', '.') END AS suggested_value
    FROM ({CAST_FAILURES})
) WHERE CASE target_type
    WHEN 'bigint' THEN {whole("suggested_value")} IS NOT NULL
    WHEN 'int' THEN {whole("suggested_value", "INT")} IS NOT NULL
    WHEN 'date' THEN {day("suggested_value")} IS NOT NULL
    WHEN 'float' THEN {double("suggested_value")} IS NOT NULL
END
"""

# The VALUES list holds the VARCHAR widths declared in the warehouse.
VARCHAR_OVERFLOWS = f"""
SELECT table_name, column_name, width, max(length(text))::INT AS max_length,
       count(*) FILTER (length(text) > width) AS overflow_count,
       sum(greatest(length(text) - width, 0))::BIGINT AS lost_chars
FROM (VALUES
    ('calendario', 'dia_nombre', 12), ('calendario', 'mes_nombre', 12),
    ('canaldeventa', 'descripcion', 12),
    ('cliente', 'provincia', 50), ('cliente', 'nombre_y_apellido', 80),
    ('cliente', 'domicilio', 150), ('cliente', 'telefono', 30), ('cliente', 'localidad', 80),
    ('empleado', 'apellido', 50), ('empleado', 'nombre', 80), ('empleado', 'sucursal', 150),
    ('empleado', 'sector', 30), ('empleado', 'cargo', 30),
    ('producto', 'concepto', 100), ('producto', 'tipo', 50),
    ('proveedor', 'nombre', 40), ('proveedor', 'address', 150), ('proveedor', 'city', 80),
    ('proveedor', 'state', 50), ('proveedor', 'country', 20), ('proveedor', 'departamen', 50),
    ('sucursal', 'sucursal', 40), ('sucursal', 'direccion', 150), ('sucursal', 'localidad', 80),
    ('sucursal', 'provincia', 50),
    ('tiposdegasto', 'descripcion', 50)
) AS widths(table_name, column_name, width)
LEFT JOIN (
    SELECT table_name, unnest(names) AS column_name, unnest(row_values) AS text
    FROM (SELECT DISTINCT * FROM ({ALL_ROWS}))
) USING (table_name, column_name)
GROUP BY table_name, column_name, width
"""

KEY_CONFLICTS = f"""
SELECT table_name, id, len(versions) AS version_count, row_count,
       array_to_string(list_filter(
           names[2:],
           lambda name, i: list_bool_or(
               list_transform(versions, lambda version: version[i] IS DISTINCT FROM versions[1][i])
           )
       ), ',') AS differing_columns
FROM (
    SELECT table_name, names, {whole("row_values[1]")} AS id, count(*) AS row_count,
           list(DISTINCT row_values[2:]) AS versions
    FROM ({ALL_ROWS}) GROUP BY ALL
) WHERE id IS NOT NULL AND len(versions) > 1
"""


def _foreign_key_check_sql(
    table: str, column: str, dimension: str, dimension_key: str
) -> str:
    parse_key = day if column == "fecha" else whole
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) - count(used) AS null_rows, count(known) AS matched_rows,
           count(used) - count(known) AS orphan_rows,
           count(DISTINCT used) - count(DISTINCT known) AS orphan_keys
    FROM (SELECT {parse_key(column)} AS used FROM {table})
    LEFT JOIN (SELECT DISTINCT {parse_key(dimension_key)} AS known FROM {dimension}) ON used = known
    """


ORPHAN_REFERENCES = union_all(
    [
        _foreign_key_check_sql("venta", "idcanal", "canaldeventa", "codigo"),
        _foreign_key_check_sql("venta", "idcliente", "cliente", "id"),
        _foreign_key_check_sql("venta", "idsucursal", "sucursal", "id"),
        _foreign_key_check_sql("venta", "idempleado", "empleado", "id_empleado"),
        _foreign_key_check_sql("venta", "idproducto", "producto", "id_producto"),
        _foreign_key_check_sql("compra", "idproducto", "producto", "id_producto"),
        _foreign_key_check_sql("compra", "idproveedor", "proveedor", "idproveedor"),
        _foreign_key_check_sql("gasto", "idsucursal", "sucursal", "id"),
        _foreign_key_check_sql("gasto", "idtipogasto", "tiposdegasto", "idtipogasto"),
        *(
            _foreign_key_check_sql(fact, "fecha", "calendario", "fecha")
            for fact in ("venta", "compra", "gasto")
        ),
    ]
)

QUARANTINE_INVALID_VENTA = f"""
SELECT * FROM (
    SELECT sales.*, concat_ws(',',
        if({whole("idventa")} IS NULL, 'no_id', NULL),
        if(count({whole("idventa")}) OVER (PARTITION BY {whole("idventa")}) > 1,
           'repeated_id', NULL),
        if({day("fecha")} IS NULL, 'no_date', NULL),
        if({day("fecha_entrega")} < {day("fecha")}, 'early_delivery', NULL),
        if({decimal("precio")} > 0, NULL, 'bad_price'),
        if({whole("cantidad", "INT")} > 0, NULL, 'bad_quantity'),
        if(product IS NULL, 'unknown_product', NULL),
        if({whole("idcliente")} IS NOT NULL AND customer IS NULL, 'unknown_customer', NULL)
    ) AS reasons
    FROM (SELECT DISTINCT * FROM venta) AS sales
    LEFT JOIN (SELECT DISTINCT {whole("id_producto")} AS product FROM producto)
        ON product = {whole("idproducto")}
    LEFT JOIN (SELECT DISTINCT {whole("id")} AS customer FROM cliente)
        ON customer = {whole("idcliente")}
) WHERE reasons <> ''
"""

CALENDAR_AUDIT = f"""
WITH entries AS (SELECT * FROM ({CLEAN_CALENDARIO}) WHERE fecha IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM entries
),
problems AS (
    SELECT fecha, 'missing' AS problem FROM days ANTI JOIN entries USING (fecha)
    UNION SELECT fecha, 'repeated' FROM entries GROUP BY fecha HAVING count(*) > 1
    UNION SELECT fecha, 'wrong' FROM entries WHERE (
        idfecha = strftime(fecha, '%Y%m%d')::BIGINT AND anio = year(fecha) AND mes = month(fecha)
        AND dia = day(fecha) AND trimestre = quarter(fecha) AND semana = week(fecha)
        AND dianombre = dayname(fecha) AND mesnombre = monthname(fecha)
    ) IS NOT TRUE
)
SELECT fecha, problem, count(sold) AS sale_rows
FROM problems LEFT JOIN (SELECT {day("fecha")} AS sold FROM venta) ON sold = fecha
GROUP BY fecha, problem
"""

GASTO_MISSING_MONTHS = f"""
SELECT idsucursal, idtipogasto, (previous + INTERVAL 1 MONTH)::DATE AS first_month,
       (booked - INTERVAL 1 MONTH)::DATE AS last_month,
       (date_diff('month', previous, booked) - 1)::INT AS month_count
FROM (
    SELECT idsucursal, idtipogasto, date_trunc('month', fecha) AS booked,
           lag(booked) OVER (PARTITION BY idsucursal, idtipogasto ORDER BY fecha) AS previous
    FROM ({CLEAN_GASTO})
    WHERE idsucursal IS NOT NULL AND idtipogasto IS NOT NULL AND fecha IS NOT NULL
) WHERE month_count > 0
"""
