"""Distributed suffix sorting using the difference cover {1, 2} modulo 3.

This is the DC3 algorithm of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array
Construction" (2006), generalised to multiple strings:

1. Sort the triples that start at the sample positions (those not divisible by 3) and assign them
   lexicographic names.
2. Recursively rank the suffixes of the reduced strings of names, which ranks the sample suffixes.
3. Merge in the non-sample suffixes. Any two suffixes reach sample positions together within two
   symbols, so they can be compared using a few symbols and one rank.

Every sort uses range partitioning with the string and position as its final keys, so a substring
shared by many strings does not cause partition skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.frames import index_range
from lakeprep.operators.joins import lookup
from lakeprep.sources.scratch import Store, working_tables

_TRIPLE_COLUMNS = ["first", "second", "third"]
_POSITION_COLUMNS = ["string", "position"]


def rank_suffixes(strings: DataFrame, depth: int, store: Store) -> DataFrame:
    """Rank the suffixes of all strings together, by at least their first ``depth`` symbols.

    ``strings`` is a materialised table with a unique ``string`` key and ``symbols``, a non-empty
    array of positive longs. The result, written by ``store``, has ``string`` and ``ranks``: for each
    position, the number of suffixes that sort before the one starting there. Suffixes that match
    on ``depth`` symbols, or up to their common end, are tied. They get arbitrary, not necessarily
    distinct, ranks within the range that the tied group occupies.
    """
    with working_tables(strings.sparkSession) as temp_store:
        if depth <= 3:
            triples = _triples(strings, F.size("symbols")).withColumn(
                "counts", F.lit(True)
            )
            ranked = _add_cumulative_counts(triples, _TRIPLE_COLUMNS, temp_store)
            return store(
                _collect_ordered_values(ranked, ["position"], "rows_before").toDF(
                    "string", "ranks"
                )
            )
        sample_ranks = rank_suffixes(
            temp_store(_build_reduced_strings(strings, temp_store)),
            -(-depth // 3),
            temp_store,
        )
        return store(
            _merge(strings.join(sample_ranks, "string"), strings.count(), temp_store)
        )


def _symbol_at(offset: int) -> Column:
    """Return the symbol at ``position + offset``, or 0 past the end."""
    return F.coalesce(F.get("symbols", F.col("position") + offset), F.lit(0))


def _sample_rank_at(offset: int) -> Column:
    """Return the rank of the sample suffix at ``position + offset``, or -1 past the empty suffix."""
    position = F.col("position") + offset
    length = F.size("symbols")
    half_offset = F.when(position % 3 == 2, F.floor((length + 2) / 3)).otherwise(0)
    rank = F.get("ranks", (half_offset + F.floor(position / 3)).cast("int"))
    return F.when(position <= length, rank).otherwise(-1)


def _triples(strings: DataFrame, n_positions: Column) -> DataFrame:
    starts = strings.withColumn("position", F.explode(index_range(n_positions)))
    return starts.select(
        *_POSITION_COLUMNS,
        *(_symbol_at(i).alias(name) for i, name in enumerate(_TRIPLE_COLUMNS)),
    )


def _build_reduced_strings(strings: DataFrame, store: Store) -> DataFrame:
    """Reduce each string to the names of its triples at positions 1, 4, 7, ... then 2, 5, 8, ...

    The position just past the end is included, so the first half ends in a padded triple, and a
    comparison continues into the second half only for suffixes that are already equal.
    """
    samples = _triples(strings, F.size("symbols") + 1).filter("position % 3 != 0")
    sorted_triples = samples.select(_TRIPLE_COLUMNS).distinct().orderBy(_TRIPLE_COLUMNS)
    triple_names = store(
        sorted_triples.withColumn("name", F.monotonically_increasing_id() + 1)
    )
    named_samples = lookup(samples, triple_names, _TRIPLE_COLUMNS)
    return _collect_ordered_values(
        named_samples, [F.col("position") % 3, "position"], "name"
    ).toDF("string", "symbols")


def _merge(strings: DataFrame, n_strings: int, store: Store) -> DataFrame:
    """Rank all suffixes, given the relative ``ranks`` of the sample suffixes.

    Non-sample suffixes are sorted once with the samples of residue 1, and once with those of
    residue 2. A sample's rank increases by the number of preceding non-sample suffixes. A non-sample
    rank is the number of preceding rows in the first sort plus preceding samples in the second.
    """
    suffixes = strings.withColumn(
        "position", F.explode(index_range(F.size("symbols") + 1))
    )
    residue = F.col("position") % 3
    sides = F.when(residue == 0, F.array(F.lit(1), F.lit(2))).otherwise(
        F.array(residue)
    )
    is_first_side = F.col("side") == 1
    keyed = suffixes.withColumn("side", F.explode(sides)).select(
        *_POSITION_COLUMNS,
        "side",
        _symbol_at(0).alias("first"),
        F.when(is_first_side, _sample_rank_at(1))
        .otherwise(_symbol_at(1))
        .alias("second"),
        F.when(is_first_side, 0).otherwise(_sample_rank_at(2)).alias("third"),
        F.when(residue != 0, _sample_rank_at(0)).alias("sample_rank"),
        (residue == 0).alias("counts"),
    )
    merged = _add_cumulative_counts(keyed, _TRIPLE_COLUMNS, store, within=["side"])
    partial_rank = (
        F.when(~F.col("counts"), F.col("sample_rank") + F.col("counted_before"))
        .when(is_first_side, F.col("rows_before"))
        .otherwise(F.col("rows_before") - F.col("counted_before"))
    )
    partial_ranks = _collect_ordered_values(
        merged.withColumn("share", partial_rank), ["position"], "share"
    )

    # Every three positions have four partial ranks. Empty suffixes sort first and are excluded.
    def compute_rank(position: Column) -> Column:
        last_index = position + (position / 3).cast("int") + 1
        first_side_rank = F.when(
            position % 3 == 0, F.col("values")[last_index - 1]
        ).otherwise(0)
        return F.col("values")[last_index] + first_side_rank - n_strings

    length = F.size("values") - F.ceil(F.size("values") / 4).cast("int") - 1
    return partial_ranks.select(
        "string", F.transform(index_range(length), compute_rank).alias("ranks")
    )


def _add_cumulative_counts(
    df: DataFrame, sort_keys: list[str], store: Store, within: list[str] | None = None
) -> DataFrame:
    """Sort by ``sort_keys`` and replace them with ``rows_before`` and ``counted_before``.

    These count all preceding rows and those where ``counts`` is true, respectively. Each range
    partition computes local counts, which are then offset using one summary row per partition.
    """
    within = within or []

    def compute_local_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_rows = n_flagged = 0
        for flags in batches:
            flags = flags.to_numpy(zero_copy_only=False)
            running_counts = [
                n_rows + np.arange(len(flags)),
                n_flagged + flags.cumsum() - flags,
            ]
            n_rows = n_rows + len(flags)
            n_flagged = n_flagged + flags.sum()
            yield pa.StructArray.from_arrays(running_counts, ["rows", "counted"])

    local_counts = F.arrow_udf(
        compute_local_counts, "rows long, counted long"
    ).asNondeterministic()("counts")
    sorted_df = df.orderBy(*within, *sort_keys, *_POSITION_COLUMNS).drop(*sort_keys)
    numbered = store(
        sorted_df.withColumns({"task": F.spark_partition_id(), "local": local_counts})
    )

    cumulative_window = Window.partitionBy(*within).orderBy("task")
    totals = {"rows": F.count("*"), "counted": F.count_if("counts")}
    partition_offsets = numbered.groupBy(*within, "task").agg(
        *(
            (
                F.sum(total).over(cumulative_window) - total - F.min(f"local.{name}")
            ).alias(f"{name}_shift")
            for name, total in totals.items()
        )
    )
    global_counts = {
        f"{name}_before": F.expr(f"local.{name} + {name}_shift") for name in totals
    }
    return numbered.join(F.broadcast(partition_offsets), [*within, "task"]).withColumns(
        global_counts
    )


def _collect_ordered_values(
    df: DataFrame, sort_keys: list[Column | str], value_col: str
) -> DataFrame:
    """Collect ``value_col`` into a ``values`` array per ``string``, ordered by ``sort_keys``."""
    entries = F.sort_array(F.collect_list(F.struct(*sort_keys, value_col)))
    return (
        df.repartition("string")
        .groupBy("string")
        .agg(entries[value_col].alias("values"))
    )
