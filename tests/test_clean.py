"""Tests for the cleaning operators, the cleaning job and its input zones."""

import pytest

from lakeprep import retail
from lakeprep.operators import cleaning
from lakeprep.operators.repeats import count_occurrences
from lakeprep.operators.reshape import create_literal_df
from lakeprep.plans.clean import run_clean
from lakeprep.sources.files import OverlapError
from lakeprep.sources.zone import MissingTableError, Zone
from lakeprep.spec import ColumnSpec, MissingColumnError, RepairSpec, TableSpec
from tests.support import sort_rows, collect_sorted_rows, write_zone


def test_duplicate_counts_use_exact_null_safe_equality(spark):
    rows = [("a", None), ("a", None), (None, "a"), ("a", ""), ("A", None)]
    counts_df = count_occurrences(create_literal_df(spark, rows, "x string, y string"))
    assert collect_sorted_rows(counts_df) == sort_rows(
        [("a", None, 2), *((*row, 1) for row in rows[2:])]
    )


def test_blank_to_null_converts_only_single_space(spark):
    df = create_literal_df(
        spark, [(1, " "), (2, "  "), (3, ""), (4, " a ")], "n int, v string"
    )
    assert collect_sorted_rows(cleaning.blank_to_null(df)) == [
        (1, None),
        (2, "  "),
        (3, ""),
        (4, " a "),
    ]


def test_synonyms_match_exactly(spark):
    df = create_literal_df(
        spark, enumerate(["CABA", "caba", "CABA ", None]), "n int, town string"
    )
    normalized_df = cleaning.normalize_synonyms(df, {"town": retail.BRANCH_TOWNS})
    assert [town for _, town in collect_sorted_rows(normalized_df)] == [
        "Capital Federal",
        "caba",
        "CABA ",
        None,
    ]


def test_drops_all_null_columns_unless_table_is_empty(spark):
    df = create_literal_df(spark, [(None, " ", None)], "a string, b string, c string")
    assert cleaning.drop_empty_columns(df, keep=["c"]).columns == ["b", "c"]
    assert cleaning.drop_empty_columns(df.limit(0)).columns == df.columns


@pytest.mark.parametrize(("value", "is_kept"), [(None, False), (" ", True)])
def test_keeps_untyped_column_only_with_non_null_values(
    spark, tmp_path, value, is_kept
):
    raw_dir = write_zone(tmp_path / "raw", cliente=[{"id": 1, "col10": value}])
    customers_df = run_clean(spark, raw_dir, str(tmp_path / "cleaned"), ["cliente"])[
        "cliente"
    ]
    assert customers_df.columns == [*retail.CLIENTE.cleaned_types, *["col10"] * is_kept]


def test_cleans_tables_with_custom_specs(spark, tmp_path):
    spec = TableSpec(
        "rent",
        (ColumnSpec("shop no.", "int", rename="shop"), ColumnSpec("cost", "float")),
        repair=RepairSpec("shop", {"cost": 1}),
    )
    rent_df = create_literal_df(
        spark, [("1", "10"), ("01", "11")], "`Shop No.` string, ` Cost ` string"
    )
    rent_df.write.parquet(str(tmp_path / "raw" / "Rent"))
    rent_df.select("`Shop No.`").limit(1).write.parquet(
        str(tmp_path / "raw" / "Rent"), mode="append"
    )
    rent_df.union(rent_df).write.parquet(str(tmp_path / "raw" / "unknown"))

    cleaned = run_clean(
        spark, str(tmp_path / "raw"), str(tmp_path / "out"), specs={"rent": spec}
    )
    assert cleaned["rent"].dtypes == [("shop", "int"), ("cost", "float")]
    assert collect_sorted_rows(cleaned["rent"]) == [(1, 10.0), (1, 10.5), (1, 11.0)]
    assert collect_sorted_rows(cleaned["unknown"]) == collect_sorted_rows(rent_df)


def test_missing_typed_column_fails_before_writing(spark, small_zone, tmp_path):
    source_zone = Zone(spark, small_zone)
    raw_zone = Zone(spark, str(tmp_path / "raw"))
    raw_zone.write("compra", source_zone.read("compra"))
    raw_zone.write("gasto", source_zone.read("gasto").drop("monto"))
    with pytest.raises(MissingColumnError, match="gasto has no column monto"):
        run_clean(spark, raw_zone.root, str(tmp_path / "cleaned"))
    assert not (tmp_path / "cleaned").exists()


def test_rejects_missing_or_overlapping_paths(spark, tmp_path):
    with pytest.raises(MissingTableError):
        run_clean(spark, str(tmp_path / "nowhere"), str(tmp_path / "cleaned"))
    with pytest.raises(OverlapError):
        run_clean(spark, write_zone(tmp_path), f"{tmp_path}/")


def test_column_spec_rejects_unknown_type():
    with pytest.raises(ValueError, match="money"):
        ColumnSpec("cost", "money")
