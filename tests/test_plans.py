"""Tests for physical plan properties that affect scalability."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakeprep.operators.components import component_roots
from lakeprep.operators.repair import repair
from lakeprep.operators.repeats import deduplicate, deduplicate_within_partitions
from lakeprep.plans import customers, learning, outliers, places, profile
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.landing import read_packed_landing
from lakeprep.sources.scratch import (
    materialize,
    reusable,
    unique_scratch_path,
    temporary_scratch,
)
from tests.support import (
    delivered,
    capture_executed_plans,
    get_final_plan,
    collect_sorted_rows,
    write_zone,
)


def test_repair_distributes_skewed_key_across_tasks(spark):
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for setting, value in settings.items():
        session.conf.set(setting, value)
    row_count = 120_000
    df = session.range(row_count, numPartitions=8).selectExpr(
        "xxhash64(id) AS id",
        "if(id % 3 = 0, 0, id % 5000) AS k",
        "double(id % 97) AS v",
    )
    by_partition = repair(df, "k", {"v": 2}).groupBy(
        F.spark_partition_id().alias("task")
    )
    sizes = [
        row[1]
        for row in by_partition.agg(F.count("*"), F.max("id"), F.sum("v")).collect()
    ]
    assert sum(sizes) == row_count
    assert max(sizes) < row_count / 10


def test_oversized_packed_file_is_parsed_in_parallel(spark_at_scale, tmp_path):
    zone = write_zone(tmp_path, landing_files=[delivered("Item.csv", "a,b\n" * 4001)])
    records_df = read_packed_landing(spark_at_scale, zone).records()
    sizes = [
        size for _, size in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 4000
    assert max(sizes) < 1500


def test_deduplicate_partially_aggregates_before_shuffle(spark):
    plan = get_final_plan(deduplicate(spark.range(100).selectExpr("id % 3 AS k")))
    assert re.findall("Aggregate|Exchange", plan) == [
        "Aggregate",
        "Exchange",
        "Aggregate",
    ]


def test_deduplicates_within_partitions_without_shuffle(spark):
    df = spark.range(9000, numPartitions=3).selectExpr(
        "nullif(id % 2, 0) AS k", "'x' AS v"
    )
    assert (
        collect_sorted_rows(deduplicate_within_partitions(df))
        == [(1, "x")] * 3 + [(None, "x")] * 3
    )


def test_stratified_sample_applies_group_limit_before_shuffle(spark, small_zone):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(profile.stratified_review_sample(spark, small_zone)),
    )


def test_raw_scan_prunes_unused_columns(spark, small_zone):
    plans = capture_executed_plans(
        lambda: outliers.segment_quartiles(spark, small_zone)
    )
    assert re.findall("compra.parquet.*ReadSchema: (.*)", "".join(plans)) == [
        "struct<idproducto:string,precio:string>"
    ]


def test_filters_do_not_reparse_columns(spark, small_zone):
    plans = capture_executed_plans(
        lambda: customers.customer_cohorts(spark, small_zone)
    )
    assert "".join(plans).count("RLIKE") == 2


@pytest.mark.parametrize(
    ("query", "most_joins"),
    [(places.nearest_branch, 1), (learning.venta_anomaly_scores, 4)],
)
def test_aggregations_do_not_duplicate_joins_in_plan(
    spark, small_zone, query, most_joins
):
    plans = capture_executed_plans(lambda: query(spark, small_zone))
    assert max(plan.count("Join ") for plan in plans) <= most_joins


def test_reusable_materializes_only_once(spark):
    materialized_df = reusable(spark.range(9).filter("id > 1"))
    files = materialized_df.inputFiles()
    assert reusable(materialized_df) is materialized_df
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_scratch_cleans_up_only_its_own_resources(spark):
    existing_df = materialize(spark.range(3))
    existing_database = Warehouse.scratch(spark).database
    with temporary_scratch(spark):
        folder = Path(unique_scratch_path(spark, "trial"))
        database = Warehouse.scratch(spark).database
        spark.range(3).write.parquet(str(folder))
    assert not folder.exists() and not spark.catalog.databaseExists(database)
    assert existing_df.count() == 3 and spark.catalog.databaseExists(existing_database)


def test_component_roots_cleans_up_intermediate_results(spark_at_scale):
    edges_df = spark_at_scale.range(2000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    with temporary_scratch(spark_at_scale):
        assert component_roots(edges_df).count() == 2000
        assert (
            len(
                list(
                    Path(unique_scratch_path(spark_at_scale, "trial")).parent.iterdir()
                )
            )
            == 1
        )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        unique_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
