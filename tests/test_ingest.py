"""Tests for ingesting files from disk. All file contents, valid or malformed, are synthetic."""

import pytest

from lakeprep import retail
from lakeprep.plans.ingest import (
    UnwrittenTableError,
    ingest_csv_to_parquet,
    packed_path,
    run_ingest,
)
from lakeprep.session import LARGE_FILE_BYTES
from lakeprep.sources.files import OverlapError
from lakeprep.sources.landing import Landing
from lakeprep.sources.zone import Zone
from tests.support import (
    list_parquet_files,
    delivered,
    capture_executed_plans,
    sort_rows,
    collect_sorted_rows,
    stored_rows,
    write_landing_files,
    write_zone,
)


def create_landing_folder(tmp_path, contents):
    return write_landing_files(
        tmp_path / "landing zone", (delivered(*file) for file in contents.items())
    )


def test_folder_and_packed_inputs_produce_same_tables(
    spark, either_spark, odd_zone, tmp_path
):
    folder = write_landing_files(
        tmp_path / "landing zone", stored_rows(odd_zone, "landing_files")
    )
    unpacked = run_ingest(either_spark, folder, str(tmp_path / "loose")).require()
    packed = run_ingest(spark, packed_path(odd_zone), str(tmp_path / "packed"))

    assert unpacked.tables.keys() == packed.tables.keys() == {*retail.TABLES, "stock"}
    for name, df in unpacked.tables.items():
        assert collect_sorted_rows(df) == collect_sorted_rows(packed.tables[name])
    assert collect_sorted_rows(
        unpacked.files.drop("modified_at")
    ) == collect_sorted_rows(packed.files.drop("modified_at"))


def test_unions_files_by_column_name_and_skips_invalid_files(spark, tmp_path, caplog):
    contents = {
        "a b/deep/Item.1.csv": '\N{ZERO WIDTH NO-BREAK SPACE}ID; Price \r\n1;"2;5"\r\n\r\n2',
        "ITEM.2.CSV": "note|id\n x |3|surplus\n",
        "Shelf.csv": "row,place",
        "Item.empty.csv": "",
        "Item.tabs.csv": "id\tprice\n4\t1\n",
        "Item.3.csv.tmp": "id,price\n5,1\n",
    }
    result = run_ingest(
        spark, create_landing_folder(tmp_path, contents), str(tmp_path / "raw")
    )

    tables = Zone(spark, str(tmp_path / "raw")).read_all()
    expected = [("1", "2;5", None), ("2", None, None), ("3", None, " x ")]
    assert collect_sorted_rows(tables["item"].select("id", "price", "note")) == expected
    assert (tables["shelf"].columns, tables["shelf"].count()) == (["row", "place"], 0)
    rejected = dict(result.rejected_files.select("file_path", "status").collect())
    assert rejected == {"Item.empty.csv": "empty", "Item.tabs.csv": "no_delimiter"}
    assert "2 files are empty or have no delimiter" in caplog.text
    assert all(
        name.endswith(".snappy.parquet")
        for name in list_parquet_files(tmp_path / "raw")
    )


def test_splitting_large_file_preserves_line_numbers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    session.conf.set(LARGE_FILE_BYTES.setting, 2000)
    lines = [
        "Codigo;Descripcion",
        *(f"{n};canal" if n % 7 else "" for n in range(2, 3000)),
    ]
    folder = create_landing_folder(tmp_path, {"CanalDeVenta.csv": "\r\n".join(lines)})

    records_df = Landing.open(session, folder).deliveries(retail.CANALDEVENTA)
    expected = [(n, str(n), "canal") for n in range(2, 3000) if n % 7]
    assert collect_sorted_rows(
        records_df.drop("modified_at", "file_path")
    ) == sort_rows(expected)


def test_rerun_overwrites_previous_output(spark, tmp_path):
    for content in ("id,x\n1,a\n2,b\n", "id,y\n3,c\n"):
        run_ingest(
            spark,
            create_landing_folder(tmp_path, {"Item.csv": content}),
            str(tmp_path / "raw"),
        )
    items_df = Zone(spark, str(tmp_path / "raw")).read("item")
    assert (items_df.columns, collect_sorted_rows(items_df)) == (
        ["id", "y"],
        [("3", "c")],
    )


def test_rerun_truncates_table_without_valid_source_files(spark, tmp_path):
    zone = Zone(spark, str(tmp_path / "raw"))
    zone.write("unrelated", spark.range(3))
    for content in ("id,x\n1,a\n", "id\tx\n1\ta\n"):
        run_ingest(
            spark, create_landing_folder(tmp_path, {"Item.csv": content}), zone.root
        )
    assert (zone.read("item").count(), zone.read("unrelated").count()) == (0, 3)


def test_hidden_folders_are_loaded_and_hidden_files_reported(spark, tmp_path):
    names = ["Item.csv", "_late/Item.csv", "a/.in [1]/_b/Item.csv", "_late/.Item.csv"]
    contents = {name: f"id,x\n{i},a\n" for i, name in enumerate(names)}
    result = run_ingest(
        spark, create_landing_folder(tmp_path, contents), str(tmp_path / "raw")
    )
    assert collect_sorted_rows(result.tables["item"].select("id")) == [
        ("0",),
        ("1",),
        ("2",),
    ]
    assert collect_sorted_rows(result.rejected_files.select("file_path", "status")) == [
        (names[3], "hidden")
    ]


def test_small_files_are_parsed_in_one_scan_without_shuffle(spark, tmp_path):
    folder = create_landing_folder(
        tmp_path, {"Venta.csv": "idventa,precio\n1,2\n", "Item.csv": "a,b"}
    )
    [plan] = capture_executed_plans(
        lambda: Landing.open(spark, folder).deliveries(retail.VENTA)
    )
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_wide_header_only_file_does_not_fail_ingest(spark, tmp_path):
    wide_header = "\r".join(f"{i},x" for i in range(11_000))
    files = [
        delivered("Odd.csv", wide_header),
        delivered("Venta.csv", "idventa,precio\n1,25\n"),
    ]
    counts = ingest_csv_to_parquet(
        spark, write_zone(tmp_path, landing_files=files)
    ).collect()
    assert len(counts) == 11_003 and ("venta", "precio", 1, 1, 2) in counts


def test_write_failure_does_not_block_other_tables(spark, tmp_path):
    contents = {f"{'é' * 100}.csv": "a,b\n1,2\n", "Item.csv": "a,b\n1,2\n"}
    result = run_ingest(
        spark, create_landing_folder(tmp_path, contents), str(tmp_path / "raw")
    )
    assert list(result.require(["item"]).tables) == ["item"]
    with pytest.raises(UnwrittenTableError, match="é" * 100):
        result.require()


def test_every_record_is_loaded_or_quarantined(spark, tmp_path):
    folder = create_landing_folder(
        tmp_path, {"Item.csv": 'id,x\n1,"a,b"\n2\n\n3,c,\n4,\n'}
    )
    result = run_ingest(
        spark, folder, str(tmp_path / "raw"), quarantine=str(tmp_path / "aside")
    )
    assert collect_sorted_rows(result.tables["item"]) == [("1", "a,b"), ("4", None)]
    assert collect_sorted_rows(result.quarantined.select("line_no", "line")) == [
        (3, "2"),
        (5, "3,c,"),
    ]


def test_raw_zone_supports_special_characters_in_names(spark, tmp_path):
    contents = {"a=b %20+.csv": "x.y,`z`,x.y,,${system:user.dir}\n1,2,3,4,5\n"}
    run_ingest(spark, create_landing_folder(tmp_path, contents), str(tmp_path / "raw"))
    df = Zone(spark, str(tmp_path / "raw")).read("a=b %20+")
    assert df.first().asDict() == {
        "x.y": "1",
        "`z`": "2",
        "": "4",
        "${system:user.dir}": "5",
    }


def test_empty_folder_produces_no_tables(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert (
        run_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "raw")).tables == {}
    )


def test_rejects_landing_zone_inside_raw_zone(spark, tmp_path):
    with pytest.raises(OverlapError):
        run_ingest(
            spark, create_landing_folder(tmp_path, {"Item.csv": "a,b"}), str(tmp_path)
        )
