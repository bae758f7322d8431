"""Remove outliers iteratively to catch those masked by more extreme values.

A group's remaining values always form a contiguous range in sort order. Values are therefore
counted and sorted once, and each pass only updates the bounds of that range.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.names import bind, quoted
from lakeprep.operators.joins import lookup, union_all
from lakeprep.operators.outliers import tukey_fences, is_outside, with_fences
from lakeprep.operators.quantiles import (
    Q1,
    Q3,
    value_counts,
    quantile,
    with_cumulative_counts,
)
from lakeprep.operators.windows import split_skewed_groups
from lakeprep.sources.scratch import materialize, working_tables


def trim_until_stable(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Drop values outside each group's Tukey fences, recomputing the fences until convergence.

    Returns one row per group with ``rounds`` (passes that removed values), ``removed_count``,
    ``kept_count``, ``min_kept``, ``max_kept`` and ``mean_kept``. A group with few distinct values
    runs all its passes in one task. Larger groups apply the same logic in distributed passes.
    """
    counts_df = materialize(value_counts(df, keys, column))
    regular_df, skewed_df = split_skewed_groups(counts_df, keys)
    range_dfs = [_trim_within_partitions(regular_df, keys)]
    if skewed_df is not None:
        range_dfs += _trim_iteratively(skewed_df, keys)

    in_range = "FILTER (WHERE value BETWEEN min_kept AND max_kept)"
    return (
        lookup(counts_df, union_all(range_dfs), keys)
        .groupBy(*keys, "rounds")
        .agg(
            F.expr(f"sum(frequency) - sum(frequency) {in_range} AS removed_count"),
            F.expr(f"sum(frequency) {in_range} AS kept_count"),
            F.min("min_kept").alias("min_kept"),
            F.max("max_kept").alias("max_kept"),
            F.expr(
                f"sum(value * frequency) {in_range} / sum(frequency) {in_range} AS mean_kept"
            ),
        )
    )


def _trim_within_partitions(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each group in one task and return its ``rounds``, ``min_kept`` and ``max_kept``."""
    cumulative_count = F.sum("frequency").over(
        Window.partitionBy(*keys).orderBy("value")
    )
    entry = F.struct("value", F.expr("through - frequency AS below"), "through")
    entries = F.sort_array(F.collect_list(entry)).alias("entries")
    groups_df = (
        counts_df.withColumn("through", cumulative_count).groupBy(*keys).agg(entries)
    )

    # Each pass before convergence removes an entry, so the entry count bounds the pass count.
    initial_state = _build_trim_state(F.col("entries"), F.lit(0), F.lit(False))
    final_state = F.aggregate(
        "entries",
        initial_state,
        lambda acc, _: F.when(acc.stable, acc).otherwise(_apply_trim_pass(acc)),
    )
    return groups_df.select(*keys, F.inline(F.array(final_state))).selectExpr(
        *map(quoted, keys),
        "rounds",
        "kept[0].value AS min_kept",
        "element_at(kept, -1).value AS max_kept",
    )


def _build_trim_state(entries: Column, rounds: Column, converged: Column) -> Column:
    return F.struct(
        entries.alias("kept"), rounds.alias("rounds"), converged.alias("stable")
    )


def _apply_trim_pass(state: Column) -> Column:
    """Drop the entries outside the current fences and return the updated state."""
    entries = state.kept
    offset = entries[0].below
    total = F.element_at(entries, -1).through - offset

    def quantile_at(q: Fraction) -> Column:
        rank = offset * q.denominator + total * q.numerator
        return F.filter(entries, lambda entry: entry.through * q.denominator >= rank)[
            0
        ].value

    def drop_outliers(fences: Column) -> Column:
        return F.filter(
            entries, lambda entry: entry.value.between(fences[0], fences[1])
        )

    def update_state(remaining: Column) -> Column:
        changed = F.size(remaining) < F.size(entries)
        return _build_trim_state(
            remaining, state.rounds + changed.cast("int"), ~changed
        )

    fences = bind(
        F.array(quantile_at(Q1), quantile_at(Q3)),
        lambda qs: F.array(*tukey_fences(qs[0], qs[1])),
    )
    return bind(bind(fences, drop_outliers), update_state)


def _trim_iteratively(counts_df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Return the groups that converged in each pass; a pass materializes one row per group."""
    cumulative_df = materialize(
        with_cumulative_counts(counts_df, keys).drop("group_total")
    )
    range_aggs = [
        F.min("value").alias("min_kept"),
        F.max("value").alias("max_kept"),
        F.expr("min(running_total - frequency) AS below"),
        F.sum("frequency").alias("group_total"),
    ]
    active_df = materialize(cumulative_df.groupBy(*keys).agg(*range_aggs))
    converged_dfs: list[DataFrame] = []
    while not active_df.isEmpty():
        remaining_df = lookup(cumulative_df, active_df, keys).filter(
            "value BETWEEN min_kept AND max_kept"
        )
        quartiles_df = (
            remaining_df.withColumn("running_total", F.expr("running_total - below"))
            .groupBy(*keys)
            .agg(quantile(Q1).alias("q1"), quantile(Q3).alias("q3"))
        )
        with working_tables(counts_df.sparkSession) as store:
            ranges_df = materialize(
                lookup(
                    remaining_df,
                    store(with_fences(quartiles_df, floor_zero=False)),
                    keys,
                )
                .filter(~is_outside())
                .groupBy(*keys)
                .agg(*range_aggs, F.expr("sum(frequency) < max(group_total) AS shrank"))
            )
        rounds = F.lit(len(converged_dfs)).alias("rounds")
        converged_dfs.append(
            ranges_df.filter("NOT shrank").select(*keys, rounds, "min_kept", "max_kept")
        )
        active_df = ranges_df.filter("shrank").drop("shrank")
    return converged_dfs
