"""Build dimensions with stable surrogate keys, one member per id, and inferred members."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.repeats import count_occurrences_by_table
from lakeprep.operators.reshape import create_literal_df
from lakeprep.sources.zone import read_or_empty

STORED = "stored"
INFERRED = "inferred"
UNKNOWN = "unknown"
UNKNOWN_KEY = -1

_REMAPPED_KEY_SCHEMA = "turn int, member_key bigint"


@dataclass(frozen=True)
class SurrogateKeys:
    """A dimension's surrogate keys, which fact tables derive from foreign keys without a join.

    A member's key is its natural id, and -1 is reserved for the unknown member. An id that collides
    with a reserved key is remapped to an unused key, which becomes reserved too. ``borrowed`` holds
    this chain of reserved keys and grows by at most one per run. Existing keys therefore never
    change when ids are added.
    """

    borrowed: tuple[int, ...]

    @classmethod
    def assign(cls, ids: DataFrame, path: str) -> Self:
        """Assign keys for a column of ids, appending any new remapping to the table at ``path``."""
        spark, ids = ids.sparkSession, ids.toDF("id")
        remappings = sorted(read_or_empty(spark, path, _REMAPPED_KEY_SCHEMA).collect())
        reserved_keys = [UNKNOWN_KEY, *(row.member_key for row in remappings)]
        if not ids.filter(F.col("id") == reserved_keys[-1]).isEmpty():
            used_ids = ids.filter(F.col("id") <= reserved_keys[-1])
            unused_ids = used_ids.select(
                F.try_subtract("id", F.lit(1)).alias("id")
            ).subtract(used_ids)
            reserved_keys.append(unused_ids.agg(F.max("id")).first()[0])
            remapping_df = create_literal_df(
                spark, [(len(remappings), reserved_keys[-1])], _REMAPPED_KEY_SCHEMA
            )
            remapping_df.write.parquet(path, mode="append")
        return cls(tuple(reserved_keys))

    def of(self, column: str) -> Column:
        """Return the surrogate key for an id column, mapping nulls to the unknown member."""
        natural_key = F.col(quoted(column))
        surrogate_key = F.when(natural_key.isNull(), UNKNOWN_KEY)
        for colliding_id, remapped_key in pairwise(self.borrowed):
            surrogate_key = surrogate_key.when(
                natural_key == colliding_id, remapped_key
            )
        return surrogate_key.otherwise(natural_key).cast("bigint")


def build_dimension_members(
    df: DataFrame, id_column: str, referenced_ids: DataFrame
) -> DataFrame:
    """Build one member per id in ``df`` or ``referenced_ids``, plus a null-id unknown member.

    ``referenced_ids`` is a single column of distinct non-null ids. A member's ``origin`` is
    ``stored``, ``inferred`` or ``unknown``, and ``source_rows`` counts its input rows. Stored
    members use the row with the fewest nulls, breaking ties by the smallest row. Inferred and
    unknown members have null attributes.
    """
    row_id = F.col(quoted(id_column))
    null_count = sum(F.isnull(quoted(name)).cast("int") for name in df.columns)
    best_row = F.min(
        F.struct(null_count, F.struct(*map(quoted, df.columns)).alias("row"))
    )["row"]
    stored_members = (
        drop_nulls(df, id_column)
        .groupBy(row_id)
        .agg(best_row.alias("_best"), F.count("*").alias("source_rows"))
        .select("_best.*", F.lit(STORED).alias("origin"), "source_rows")
    )
    missing_ids = referenced_ids.toDF(id_column).join(
        df.select(row_id).distinct(), id_column, "anti"
    )
    placeholders = missing_ids.union(
        create_literal_df(df.sparkSession, [(None,)], "id bigint")
    ).select(
        row_id,
        F.when(row_id.isNull(), UNKNOWN).otherwise(INFERRED).alias("origin"),
        F.lit(0).alias("source_rows"),
    )
    return stored_members.unionByName(placeholders, allowMissingColumns=True)


def find_rejected_rows(
    df: DataFrame, id_column: str, dimension: DataFrame
) -> DataFrame:
    """Return the distinct rows excluded from the dimension, with ``copies`` and ``reason``."""
    accepted = dimension.filter(F.col("origin") == STORED).select(
        *map(quoted, df.columns)
    )
    rejected = count_occurrences_by_table(_given=df, _taken=accepted).filter(
        "_given > _taken"
    )
    return rejected.selectExpr(
        *map(quoted, df.columns),
        "_given - _taken AS copies",
        f"if({quoted(id_column)} IS NULL, 'no_id', 'repeated_id') AS reason",
    )
