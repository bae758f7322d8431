"""Generate a small raw zone with a high proportion of edge-case values.

All names, addresses, phone numbers and corrupted text are synthetic test data.
"""

import csv
import io
import random
import unicodedata
from datetime import date, timedelta
from pathlib import Path

from lakeprep import retail
from lakeprep.functions.delimited import BYTE_ORDER_MARK
from lakeprep.spec import ColumnSpec, TableSpec
from tests.support import delivered, write_zone

type Row = dict[str, str | None]

TABLE_ROW_COUNTS = {
    "venta": 900,
    "compra": 300,
    "gasto": 250,
    "cliente": 120,
    "producto": 40,
}
SMALL_TABLE_ROW_COUNT = 25
EDGE_CASE_FRACTION = 0.15
HOT_VALUE_FRACTION = 1 / 3

NULL_LIKE_VALUES = [None, None, "", " ", "  ", "NaN", " nan ", "s/d"]
EDGE_CASE_INTEGERS = [
    "007",
    " 3 ",
    "+4",
    "-5",
    "0",
    "-0",
    "1.0",
    "1e2",
    "3 u",
    "\t6",
    "６",
    "+",
    "1 2",
]
EDGE_CASE_VALUES = {
    "bigint": [*EDGE_CASE_INTEGERS, "9223372036854775807", "9223372036854775808"],
    "int": [*EDGE_CASE_INTEGERS, "2147483647", "2147483648", "400"],
    "float": [
        *(
            "0",
            "-0",
            "0,00",
            "-3.5",
            " 7.25 ",
            "+8",
            "10,5",
            "1050",
            "0.125",
            "999999999,00",
        ),
        *("1e3", ".5", "5.", "12d", "0x10", "Infinity", "1.250,00", "$ 12.5"),
    ],
    "date": [
        *(
            " 2023-01-05 ",
            "1970-01-01",
            "2024-02-29",
            "2023-02-29",
            "2023-13-01",
            "0000-01-01",
        ),
        *("31/12/2022", "2023-1-5", "2023", "2023-01-05T10:00"),
    ],
    "string": [
        "a/b",
        "50%=½",
        'say "hi", ok; a|b',
        "it's",
        "\N{GRINNING FACE}",
        "ｚ",
        "é" * 70,
    ],
}
PLACE_NAMES = [
    *(
        "Córdoba",
        "CORDOBA",
        "Cordoba",
        "Coroba",
        " cordoba",
        "Cordobas",
        "CABA",
        "Bs.As. ",
    ),
    *(
        "Buenos Aires",
        "Buenos Aires ",
        "BUENOS  AIRES",
        "Ciudad de Buenos Aires",
        "Ñu",
        "Nu",
    ),
    *(
        "Paso Uno",
        "Paso Unos",
        "Peso Unos",
        "Pesa Unos",
        unicodedata.normalize("NFD", "Córdoba"),
    ),
]
DAYS = [date(2022, 11, 1) + timedelta(days=29 * step) for step in range(20)]
LONGITUDES = [
    "-58,4",
    "-58.41",
    "-64,2",
    "-70,75",
    "-75",
    "-53",
    "58,4",
    "-34,6",
    "34,6",
    "-60",
]
LATITUDES = [
    "-34,6",
    "-34.61",
    "-31,4",
    "-50,25",
    "-56",
    "-21",
    "34,6",
    "-58,4",
    "58,4",
    "-40",
]

# Non-edge-case values by column. Unlisted columns use small integers, or place names for strings.
TYPICAL_VALUES = {
    "idventa": range(1500),
    "idcompra": range(400),
    "idgasto": range(300),
    "id": range(1, 70),
    "idcanal": range(1, 4),
    "idsucursal": range(1, 4),
    "idtipogasto": range(1, 5),
    "cantidad": [1, 1, 2, 2, 3, 5, 6],
    "precio": [
        "0.1",
        "0.3",
        "0.6",
        "0.7",
        "0,7",
        "0.70",
        "0.9",
        "1.1",
        "1.3",
        "1.7",
        "1.9",
    ],
    "monto": ["100.1", "100.3", "100.6", "99.995", "2", "100,2", "101"],
    "salario": ["500,00", "510,50", "520,00", "9000,00"],
    "fecha": DAYS,
    "fecha_entrega": DAYS,
    "x": LONGITUDES,
    "y": LATITUDES,
    "longitud": LONGITUDES,
    "latitud": LATITUDES,
    "telefono": [
        "000-000-0000",
        "12-34",
        *(f"555-{number:04}" for number in range(300)),
    ],
}


def write_edge_case_zone(folder: Path, seed: int = 0) -> str:
    """Write a raw zone with duplicate rows and each column skewed towards one hot value."""
    rng = random.Random(seed)
    tables = {
        name: _generate_rows(
            rng, spec, TABLE_ROW_COUNTS.get(name, SMALL_TABLE_ROW_COUNT)
        )
        for name, spec in retail.TABLES.items()
    }
    tables["calendario"] += map(_build_calendar_row, DAYS[::2])
    return write_zone(folder, **tables, landing_files=_generate_landing_files(rng))


def _generate_rows(rng: random.Random, spec: TableSpec, count: int) -> list[Row]:
    rows = [{c.raw_name: _value(rng, c) for c in spec.columns} for _ in range(count)]
    return [*rows, *rng.choices(rows, k=count // 8), {}, {}]


def _value(rng: random.Random, column: ColumnSpec) -> str | None:
    data_type = column.type or "string"
    if rng.random() < EDGE_CASE_FRACTION:
        return rng.choice(NULL_LIKE_VALUES + EDGE_CASE_VALUES[data_type])
    candidates = TYPICAL_VALUES.get(
        column.raw_name, PLACE_NAMES if data_type == "string" else range(1, 25)
    )
    return str(
        candidates[0] if rng.random() < HOT_VALUE_FRACTION else rng.choice(candidates)
    )


def _build_calendar_row(day: date) -> Row:
    values = (
        *(f"{day:%Y%m%d}", day, day.year, day.month, day.day, (day.month + 2) // 3),
        *(day.isocalendar().week, f"{day:%A}", f"{day:%B}"),
    )
    return dict(zip(retail.CALENDARIO.raw_names, map(str, values), strict=True))


def _generate_landing_files(rng: random.Random) -> list[dict]:
    specs = [
        *retail.TABLES.values(),
        *[retail.TABLES[name] for name in TABLE_ROW_COUNTS] * 4,
    ]
    generated = [
        delivered(
            f"{rng.choice(['', 'a b/', 'é/+/'])}{spec.name.title()}.{index}.csv",
            _generate_delimited_text(rng, spec),
            day=rng.randint(1, 9),
        )
        for index, spec in enumerate(specs)
    ]
    return [
        *generated,
        {**generated[0], "file_path": "again/VENTA.CSV"},
        {**generated[0], "file_path": "Venta.unfinished.csv.tmp"},
        delivered("Venta.empty.csv", ""),
        delivered("Venta.mark.csv", BYTE_ORDER_MARK),
        delivered("Venta.blank.csv", "\r\n1,2\r\n"),
        delivered("Gasto.tabs.csv", "IdGasto\tMonto\n1\t2\n", day=20),
        delivered("Compra.header.csv", "IdCompra;Nota\n\n"),
        delivered(
            "Stock.csv", 'Item,"Units; boxed",Shelf.No\n1,"",3\n \n,,\n4,"5,""6""",7,8'
        ),
    ]


def _generate_delimited_text(rng: random.Random, spec: TableSpec) -> str:
    names = spec.raw_names
    names = rng.choice(
        [names, names, names[::-1], [*names, "nota"], [*names[1:], "lote"]]
    )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, delimiter=rng.choice(",;|"), lineterminator=line_ending)
    writer.writerow(
        rng.choice([name, name.upper(), f" {name.title()} "]) for name in names
    )
    for row in _generate_rows(rng, spec, 16):
        fields = [row.get(name) for name in names]
        writer.writerow(rng.choice([*[fields] * 12, fields[:-1], [*fields, "x"], []]))
    bom = rng.choice(["", BYTE_ORDER_MARK])
    suffix_to_strip = rng.choice(["", line_ending])
    return bom + buffer.getvalue().removesuffix(suffix_to_strip)
