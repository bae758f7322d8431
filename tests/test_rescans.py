"""Tests that rescanning a stored table avoids shuffling most rows and gives the same results."""

from pyspark.sql import functions as F

from lakeprep.operators import bitmaps, repair, repeats
from lakeprep.plans.clean import run_clean
from tests.support import collect_sorted_rows, write_zone


def test_cleaning_does_not_shuffle_unique_rows(spark_at_scale, tmp_path):
    # Synthetic purchase records.
    raw_path = write_zone(
        tmp_path / "raw",
        compra=[{"idcompra": purchase_id} for purchase_id in range(500)],
    )
    cleaned_df = run_clean(
        spark_at_scale, raw_path, str(tmp_path / "cleaned"), ["compra"]
    )["compra"]
    assert [row.idcompra for row in cleaned_df.collect()] == list(range(500))


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "BITMAP_WORDS", 1)
    rows = [("a", None), (None, "a"), (None, None)] * 2 + [
        (str(n), "b") for n in range(300)
    ]
    df = spark.createDataFrame(rows, "`x.y` string, z string")
    assert collect_sorted_rows(
        repeats.deduplicate(df, rescan=True)
    ) == collect_sorted_rows(df.distinct())


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    target_hashes_df = spark.range(0, 5000, 100).select(F.xxhash64("id"))
    candidates_df, unmatched_df = bitmaps.split_by_hash(
        spark.range(5000), [F.xxhash64("id")], target_hashes_df
    )
    assert unmatched_df.filter("id % 100 = 0").isEmpty()
    assert 5000 - unmatched_df.count() == candidates_df.count() < 60


def test_repair_results_match_when_valid_rows_skip_join(spark):
    df = spark.range(900).selectExpr(
        "id",
        "nullif(id % 7, 0) AS k",
        "double(CASE id % 31 WHEN 0 THEN 900 WHEN 1 THEN 0 WHEN 2 THEN NULL ELSE id % 5 END) AS v",
        "int(CASE id % 37 WHEN 0 THEN -80 WHEN 1 THEN NULL ELSE 1 + id % 3 END) AS n",
    )
    baseline_df, rescan_df = (
        repair.repair(df, "k", {"v": 2, "n": 0}, rescan=rescan)
        for rescan in (False, True)
    )
    assert rescan_df.dtypes == baseline_df.dtypes
    assert collect_sorted_rows(rescan_df) == collect_sorted_rows(baseline_df)


def test_row_hashes_distinguish_null_positions_and_column_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    hashes_df = repeats.hash_rows(spark.createDataFrame(rows * 2, "x string, y string"))
    assert hashes_df.distinct().count() == len(rows)
