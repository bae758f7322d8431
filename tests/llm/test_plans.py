"""Test the query plan properties that the corpus operators need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from lakeprep.llm import queries
from lakeprep.llm.frames import prefilter_by_hash
from tests.support import capture_executed_plans, get_final_plan


@pytest.mark.parametrize(
    "query", [queries.benchmark_leaks, queries.personal_data_spans]
)
def test_plans_have_no_python_udfs_or_cartesian_joins(spark, small_zone, query):
    plans = "".join(capture_executed_plans(lambda: query(spark, small_zone)))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_encoding_prunes_columns_and_does_not_shuffle(spark, small_zone):
    plan = get_final_plan(queries.byte_bpe_round_trip(spark, small_zone))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark_without_broadcasts,
):
    input_df, keys_df = map(spark_without_broadcasts.range, (1_000_000, 100_000))
    filtered_df = prefilter_by_hash(input_df, keys_df, F.xxhash64("id"))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives < 4000
