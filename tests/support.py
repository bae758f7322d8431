"""Helpers for building small zones and for comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakeprep import retail
from lakeprep.sources import scratch
from lakeprep.sources.zone import write_table

TABLE_NAMES = (*retail.TABLES, "landing_files")
PACKED_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("content", pa.string()),
    ]
)


def get_sample_zone_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample zone {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_zone(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write all raw tables and the landing table. Omitted tables are empty, omitted values null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in retail.TABLES.items():
        rows = [
            {
                column: None if value is None else str(value)
                for column, value in row.items()
            }
            for row in tables.get(name, [])
        ]
        schema = pa.schema((column, pa.string()) for column in spec.raw_names)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    write_packed_table(
        folder / "landing_files.parquet", tables.get("landing_files", [])
    )
    return str(folder)


def write_packed_table(
    path: Path, landing_files: Iterable[Mapping[str, object]]
) -> None:
    pq.write_table(pa.Table.from_pylist(list(landing_files), PACKED_SCHEMA), path)


def write_landing_files(
    folder: Path, landing_files: Iterable[Mapping[str, object]]
) -> str:
    """Write each landing table row as a file with the row's content and modification time."""
    for row in landing_files:
        path = folder / row["file_path"]
        mtime = row["modified_at"].replace(tzinfo=UTC).timestamp()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"].encode())
        os.utime(path, (mtime, mtime))
    return str(folder)


def stored_rows(folder: str, table: str) -> list[dict[str, object]]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def list_parquet_files(folder: Path) -> set[str]:
    """Recursively list the Parquet part files in a folder, as relative paths."""
    return {str(path.relative_to(folder)) for path in folder.rglob("part-*.parquet")}


def delivered(file_path: str, content: str, day: int = 1) -> dict[str, object]:
    """Build a landing table row for a file delivered on the given day of January 2025."""
    return {
        "file_path": file_path,
        "modified_at": datetime(2025, 1, day),
        "content": content,
    }


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB over a zone's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def fetch_sql_rows(statement: str, folder: str) -> list[tuple]:
    return list(_to_tuples(run_sql(statement, folder)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by a null-safe key, comparing floats last as they may have rounding errors."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value is None for value in row],
            [v for v in row if isinstance(v, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    actual = df.toArrow()
    expected = run_sql(statement, folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_executed_plans(run: Callable[[], DataFrame]) -> list[str]:
    """Return :func:`get_final_plan` for each table that ``run`` materializes and for its result."""
    plans = []

    def capture_plan_and_write(df: DataFrame, path: str) -> DataFrame:
        plans.append(get_final_plan(df))
        return write_table(df, path)

    with patch.object(scratch, "write_table", capture_plan_and_write):
        result_df = run()
    return [*plans, get_final_plan(result_df)]


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return type(found) is type(wanted) and found == wanted
