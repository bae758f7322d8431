"""DuckDB reference queries for the output of the cleaning job."""

from lakeprep import retail
from lakeprep.plans.parts_sql import (
    quantile_sql,
    day,
    decimal,
    double,
    union_all,
    whole,
)

VENTA_COLUMNS = f"""
{whole("idventa")} AS idventa, {day("fecha")} AS fecha, {day("fecha_entrega")} AS fechaentrega,
{whole("idcanal")} AS idcanal, {whole("idcliente")} AS idcliente,
{whole("idsucursal")} AS idsucursal, {whole("idempleado")} AS idempleado,
{whole("idproducto")} AS idproducto, {decimal("precio")} AS precio,
{whole("cantidad", "INT")} AS cantidad
"""

GASTO_COLUMNS = f"""
{whole("idgasto")} AS idgasto, {whole("idsucursal")} AS idsucursal,
{whole("idtipogasto")} AS idtipogasto, {day("fecha")} AS fecha,
{double("monto", ".")}::FLOAT AS monto
"""

CLIENTE_COLUMNS = f"""
{whole("id")} AS idcliente,
CASE WHEN provincia IN ('Buenos Aires ', ' Buenos Aires', 'Ciudad de Buenos Aires')
     THEN 'Buenos Aires' ELSE nullif(provincia, ' ') END AS provincia,
nullif(nombre_y_apellido, ' ') AS nombrecompleto, nullif(domicilio, ' ') AS domicilio,
nullif(telefono, ' ') AS telefono, {whole("edad", "INT")} AS edad,
nullif(localidad, ' ') AS localidad,
{double("x")}::FLOAT AS longitud, {double("y")}::FLOAT AS latitud
"""

PRODUCTO_COLUMNS = f"""
{whole("id_producto")} AS idproducto, nullif(concepto, ' ') AS concepto,
nullif(tipo, ' ') AS tipo, {double("precio")}::FLOAT AS precio
"""


def _repair_sql(source_sql: str, measure: str, unit: str) -> str:
    """Build SQL that adds ``corrected_<measure>`` and ``final_<measure>``.

    Outliers are replaced with the mode, then nulls and zeros with the mean rounded to ``unit``.
    """
    scaled_sum = f"sum((corrected_{measure} * 1000000)::HUGEINT)"
    divisor = f"(count(*) * ({unit} * 1000000)::HUGEINT)"
    return f"""
    WITH given AS MATERIALIZED ({source_sql}),
    quartiles AS (
        SELECT idproducto, {quantile_sql(measure, 1, 4)} AS q1, {quantile_sql(measure, 3, 4)} AS q3
        FROM given GROUP BY idproducto
    ),
    modes AS (
        SELECT idproducto, {measure} AS commonest FROM given WHERE {measure} IS NOT NULL
        GROUP BY idproducto, {measure}
        QUALIFY row_number() OVER (PARTITION BY idproducto ORDER BY count(*) DESC, {measure}) = 1
    ),
    corrected AS (
        SELECT given.*,
               CASE WHEN {measure} NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
                    THEN commonest ELSE {measure} END::DECIMAL(24, 6) AS corrected_{measure}
        FROM given LEFT JOIN quartiles USING (idproducto) LEFT JOIN modes USING (idproducto)
    ),
    means AS (
        SELECT idproducto,
               (sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})))
                   ::DECIMAL(20, 0) * {unit} AS mean
        FROM corrected WHERE corrected_{measure} <> 0 GROUP BY idproducto
    )
    SELECT corrected.*, coalesce(nullif(corrected_{measure}, 0), mean) AS final_{measure}
    FROM corrected LEFT JOIN means USING (idproducto)
    """


_TYPED_SALES = f"""
SELECT {VENTA_COLUMNS}, raw.precio AS raw_precio, raw.cantidad AS raw_cantidad, copies
FROM (SELECT *, count(*) AS copies FROM venta GROUP BY ALL) AS raw
"""
REPAIRED_SALES = _repair_sql(
    _repair_sql(_TYPED_SALES, "precio", "0.01"), "cantidad", "1"
)

CLEAN_VENTA = f"""
SELECT idventa, fecha, fechaentrega, idcanal, idcliente, idsucursal, idempleado, idproducto,
       final_precio::DOUBLE::FLOAT AS precio, final_cantidad::INT AS cantidad
FROM ({REPAIRED_SALES})
"""

CLEAN_COMPRA = f"""
SELECT {whole("idcompra")} AS idcompra, {day("fecha")} AS fecha,
       {whole("idproducto")} AS idproducto, {whole("cantidad", "INT")} AS cantidad,
       {double("precio", ".")}::FLOAT AS precio, {whole("idproveedor")} AS idproveedor
FROM (SELECT DISTINCT * FROM compra)
"""

CLEAN_GASTO = f"SELECT {GASTO_COLUMNS} FROM (SELECT DISTINCT * FROM gasto)"
CLEAN_CLIENTE = f"SELECT {CLIENTE_COLUMNS} FROM (SELECT DISTINCT * FROM cliente)"
CLEAN_PRODUCTO = f"SELECT {PRODUCTO_COLUMNS} FROM (SELECT DISTINCT * FROM producto)"

CLEAN_EMPLEADO = f"""
SELECT {whole("id_empleado")} AS idempleado, apellido, nombre, sucursal, sector, cargo,
       {double("salario")}::FLOAT AS salario
FROM (SELECT DISTINCT * FROM empleado)
"""

# The IN lists contain the known spelling variants of city and province names.
CLEAN_SUCURSAL = f"""
SELECT {whole("id")} AS idsucursal, sucursal, direccion,
       CASE WHEN localidad IN ('Cordoba', 'Coroba') THEN 'Córdoba'
            WHEN localidad IN ('CABA', 'Cap.   Federal', 'Cap. Fed.', 'CapFed', 'Capital',
                               'Cdad de Buenos Aires', 'Ciudad de Buenos Aires')
            THEN 'Capital Federal' ELSE localidad END AS localidad,
       CASE WHEN provincia = 'Cordoba' THEN 'Córdoba'
            WHEN provincia IN ('B. Aires', 'B.Aires', 'Bs As', 'Bs.As. ', 'C deBuenos Aires',
                               'CABA', 'Ciudad de Buenos Aires', 'Pcia Bs AS', 'Prov de Bs As.',
                               'Provincia de Buenos Aires')
            THEN 'Buenos Aires' ELSE provincia END AS provincia,
       {double("latitud")}::FLOAT AS latitud, {double("longitud")}::FLOAT AS longitud
FROM (SELECT DISTINCT * FROM sucursal)
"""

CLEAN_PROVEEDOR = f"""
SELECT {whole("idproveedor")} AS idproveedor, nullif(nombre, ' ') AS nombre,
       nullif(address, ' ') AS direccion, nullif(city, ' ') AS ciudad,
       nullif(state, ' ') AS provincia, nullif(country, ' ') AS pais,
       nullif(departamen, ' ') AS localidad
FROM (SELECT DISTINCT * FROM proveedor)
"""

CLEAN_CALENDARIO = f"""
SELECT {whole("idfecha")} AS idfecha, {day("fecha")} AS fecha, {whole("anio", "INT")} AS anio,
       {whole("mes", "INT")} AS mes, {whole("dia", "INT")} AS dia,
       {whole("trimestre", "INT")} AS trimestre, {whole("semana", "INT")} AS semana,
       dia_nombre AS dianombre, mes_nombre AS mesnombre
FROM (SELECT DISTINCT * FROM calendario)
"""

CLEAN_CANALDEVENTA = f"""
SELECT {whole("codigo")} AS idcanalventa, descripcion FROM (SELECT DISTINCT * FROM canaldeventa)
"""

CLEAN_TIPOSDEGASTO = f"""
SELECT {whole("idtipogasto")} AS idtipogasto, descripcion,
       {whole("monto_aproximado", "INT")} AS montoaproximado
FROM (SELECT DISTINCT * FROM tiposdegasto)
"""

CLEAN_SQL_BY_TABLE = {
    "venta": CLEAN_VENTA,
    "compra": CLEAN_COMPRA,
    "gasto": CLEAN_GASTO,
    "cliente": CLEAN_CLIENTE,
    "producto": CLEAN_PRODUCTO,
    "empleado": CLEAN_EMPLEADO,
    "sucursal": CLEAN_SUCURSAL,
    "proveedor": CLEAN_PROVEEDOR,
    "calendario": CLEAN_CALENDARIO,
    "canaldeventa": CLEAN_CANALDEVENTA,
    "tiposdegasto": CLEAN_TIPOSDEGASTO,
}


def _column_stats_sql(table: str) -> str:
    column_structs = ", ".join(
        f"{{column_name: '{name}', data_type: '{dtype}', row_count: count(*), "
        f"null_count: count(*) - count({name}), "
        f"total: {f'sum({name})' if dtype in ('int', 'float') else 'NULL'}::DOUBLE}}"
        for name, dtype in retail.TABLES[table].cleaned_types.items()
    )
    stats_sql = f"unnest([{column_structs}], recursive := true)"
    return f"SELECT '{table}' AS table_name, {stats_sql} FROM ({CLEAN_SQL_BY_TABLE[table]})"


CLEAN_RAW_ZONE = f"""
{union_all(map(_column_stats_sql, CLEAN_SQL_BY_TABLE))}
UNION ALL
SELECT 'cliente', 'col10', 'string', count(*), count(*) - count(nullif(col10, ' ')), NULL
FROM (SELECT DISTINCT * FROM cliente) HAVING count(col10) > 0
"""
