"""Schemas, cleaning rules and data quality checks for the eleven retail tables."""

from lakeprep.functions.geo import BoundingBox
from lakeprep.spec import ColumnSpec, ForeignKey, OutlierCheck, RepairSpec, TableSpec

# Canonical place names and their known variants. Matching is case-, accent- and space-sensitive.
CUSTOMER_PROVINCES = {
    "Buenos Aires": ("Buenos Aires ", " Buenos Aires", "Ciudad de Buenos Aires"),
}
BRANCH_PROVINCES = {
    "Buenos Aires": (
        "B. Aires",
        "B.Aires",
        "Bs As",
        "Bs.As. ",
        "C deBuenos Aires",
        "CABA",
        "Ciudad de Buenos Aires",
        "Pcia Bs AS",
        "Prov de Bs As.",
        "Provincia de Buenos Aires",
    ),
    "Córdoba": ("Cordoba",),
}
BRANCH_TOWNS = {
    "Capital Federal": (
        "CABA",
        "Cap.   Federal",
        "Cap. Fed.",
        "CapFed",
        "Capital",
        "Cdad de Buenos Aires",
        "Ciudad de Buenos Aires",
    ),
    "Córdoba": ("Cordoba", "Coroba"),
}

VENTA = TableSpec(
    "venta",
    (
        ColumnSpec("idventa", "bigint"),
        ColumnSpec("fecha", "date"),
        ColumnSpec("fecha_entrega", "date", rename="fechaentrega"),
        ColumnSpec("idcanal", "bigint"),
        ColumnSpec("idcliente", "bigint"),
        ColumnSpec("idsucursal", "bigint"),
        ColumnSpec("idempleado", "bigint"),
        ColumnSpec("idproducto", "bigint"),
        ColumnSpec("precio", "float", decimal_comma=True),
        ColumnSpec("cantidad", "int"),
    ),
    repair=RepairSpec(segment="idproducto", places={"precio": 2, "cantidad": 0}),
)

COMPRA = TableSpec(
    "compra",
    (
        ColumnSpec("idcompra", "bigint"),
        ColumnSpec("fecha", "date"),
        ColumnSpec("idproducto", "bigint"),
        ColumnSpec("cantidad", "int"),
        ColumnSpec("precio", "float"),
        ColumnSpec("idproveedor", "bigint"),
    ),
)

GASTO = TableSpec(
    "gasto",
    (
        ColumnSpec("idgasto", "bigint"),
        ColumnSpec("idsucursal", "bigint"),
        ColumnSpec("idtipogasto", "bigint"),
        ColumnSpec("fecha", "date"),
        ColumnSpec("monto", "float"),
    ),
    partition_by="idtipogasto",
)

CLIENTE = TableSpec(
    "cliente",
    (
        ColumnSpec("id", "bigint", rename="idcliente"),
        ColumnSpec("provincia", width=50, synonyms=CUSTOMER_PROVINCES),
        ColumnSpec("nombre_y_apellido", rename="nombrecompleto", width=80),
        ColumnSpec("domicilio", width=150),
        ColumnSpec("telefono", width=30),
        ColumnSpec("edad", "int"),
        ColumnSpec("localidad", width=80),
        ColumnSpec("x", "float", rename="longitud", decimal_comma=True),
        ColumnSpec("y", "float", rename="latitud", decimal_comma=True),
        ColumnSpec("col10", None),
    ),
    blank_to_null=True,
)

PRODUCTO = TableSpec(
    "producto",
    (
        ColumnSpec("id_producto", "bigint", rename="idproducto"),
        ColumnSpec("concepto", width=100, publish_as="descripcion"),
        ColumnSpec("tipo", width=50),
        ColumnSpec("precio", "float", decimal_comma=True),
    ),
    blank_to_null=True,
    partition_by="tipo",
)

EMPLEADO = TableSpec(
    "empleado",
    (
        ColumnSpec("id_empleado", "bigint", rename="idempleado"),
        ColumnSpec("apellido", width=50),
        ColumnSpec("nombre", width=80),
        ColumnSpec("sucursal", width=150),
        ColumnSpec("sector", width=30),
        ColumnSpec("cargo", width=30),
        ColumnSpec("salario", "float", decimal_comma=True),
    ),
    told_apart_by=("apellido", "nombre"),
)

SUCURSAL = TableSpec(
    "sucursal",
    (
        ColumnSpec("id", "bigint", rename="idsucursal"),
        ColumnSpec("sucursal", width=40),
        ColumnSpec("direccion", width=150, publish_as="domicilio"),
        ColumnSpec("localidad", width=80, synonyms=BRANCH_TOWNS),
        ColumnSpec("provincia", width=50, synonyms=BRANCH_PROVINCES),
        ColumnSpec("latitud", "float", decimal_comma=True),
        ColumnSpec("longitud", "float", decimal_comma=True),
    ),
)

PROVEEDOR = TableSpec(
    "proveedor",
    (
        ColumnSpec("idproveedor", "bigint"),
        ColumnSpec("nombre", width=40),
        ColumnSpec("address", rename="direccion", width=150),
        ColumnSpec("city", rename="ciudad", width=80),
        ColumnSpec("state", rename="provincia", width=50),
        ColumnSpec("country", rename="pais", width=20),
        ColumnSpec("departamen", rename="localidad", width=50),
    ),
    blank_to_null=True,
)

CALENDARIO = TableSpec(
    "calendario",
    (
        ColumnSpec("idfecha", "bigint"),
        ColumnSpec("fecha", "date"),
        ColumnSpec("anio", "int"),
        ColumnSpec("mes", "int"),
        ColumnSpec("dia", "int"),
        ColumnSpec("trimestre", "int"),
        ColumnSpec("semana", "int"),
        ColumnSpec("dia_nombre", rename="dianombre", width=12),
        ColumnSpec("mes_nombre", rename="mesnombre", width=12),
    ),
)

CANALDEVENTA = TableSpec(
    "canaldeventa",
    (
        ColumnSpec("codigo", "bigint", rename="idcanalventa"),
        ColumnSpec("descripcion", width=12),
    ),
    publish_as="canal_venta",
)

TIPOSDEGASTO = TableSpec(
    "tiposdegasto",
    (
        ColumnSpec("idtipogasto", "bigint"),
        ColumnSpec("descripcion", width=50),
        ColumnSpec(
            "monto_aproximado", "int", rename="montoaproximado", publish_type="float"
        ),
    ),
    publish_as="tipo_gasto",
)

TABLES = {
    spec.name: spec
    for spec in (
        VENTA,
        COMPRA,
        GASTO,
        CLIENTE,
        PRODUCTO,
        EMPLEADO,
        SUCURSAL,
        PROVEEDOR,
        CALENDARIO,
        CANALDEVENTA,
        TIPOSDEGASTO,
    )
}

# Raw free-text columns, where letters and spaces are valid characters.
TEXT_COLUMNS = frozenset(
    column.raw_name
    for spec in TABLES.values()
    for column in spec.columns
    if column.type in ("string", None)
)

# Raw columns that contain place names, across all tables.
PLACE_COLUMNS = ("provincia", "localidad", "city", "state", "country", "departamen")

# Maps each place type to its raw column in each table.
PLACE_KINDS = {
    "provincia": {
        "cliente": "provincia",
        "sucursal": "provincia",
        "proveedor": "state",
    },
    "localidad": {"cliente": "localidad", "sucursal": "localidad", "proveedor": "city"},
}

# Bounding box of plausible customer and branch coordinates.
COUNTRY = BoundingBox(west=-75, east=-53, south=-56, north=-21)

MEASURES = {
    "venta": ("precio", "cantidad"),
    "compra": ("precio", "cantidad"),
    "gasto": ("monto",),
    "producto": ("precio",),
    "empleado": ("salario",),
    "cliente": ("edad",),
}

SALES_CHECK = OutlierCheck(
    "venta", segment="idproducto", columns=("precio", "cantidad")
)
OUTLIER_CHECKS = (
    OutlierCheck("producto", segment="tipo", columns=("precio",)),
    OutlierCheck("empleado", segment="cargo", columns=("salario",)),
    OutlierCheck("gasto", segment="idtipogasto", columns=("monto",)),
    SALES_CHECK,
)

FOREIGN_KEYS = (
    ForeignKey("venta", "fecha", "calendario", "fecha"),
    ForeignKey("venta", "idcanal", "canaldeventa", "codigo"),
    ForeignKey("venta", "idcliente", "cliente", "id"),
    ForeignKey("venta", "idsucursal", "sucursal", "id"),
    ForeignKey("venta", "idempleado", "empleado", "id_empleado"),
    ForeignKey("venta", "idproducto", "producto", "id_producto"),
    ForeignKey("compra", "fecha", "calendario", "fecha"),
    ForeignKey("compra", "idproducto", "producto", "id_producto"),
    ForeignKey("compra", "idproveedor", "proveedor", "idproveedor"),
    ForeignKey("gasto", "fecha", "calendario", "fecha"),
    ForeignKey("gasto", "idsucursal", "sucursal", "id"),
    ForeignKey("gasto", "idtipogasto", "tiposdegasto", "idtipogasto"),
)
