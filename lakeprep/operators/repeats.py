"""Count and remove exact duplicate rows, treating nulls as equal.

Rows are grouped as a single struct, which Spark hashes and compares as one byte sequence instead
of column by column. Partial aggregation merges duplicates before the shuffle, so even a heavily
duplicated row is shuffled only once per task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.operators.bitmaps import split_by_hash
from lakeprep.operators.joins import union_all
from lakeprep.sources.scratch import materialize


def deduplicate(df: DataFrame, *, rescan: bool = False) -> DataFrame:
    """Remove duplicate rows.

    With ``rescan``, which suits a stored table, the input is scanned several times to avoid
    shuffling most rows: hashes are counted first, and only candidate duplicates are compared.
    """
    if not rescan:
        return df.select(F.struct("*").alias("row")).distinct().select("row.*")
    row_hash = F.xxhash64(*map(quoted, df.columns))
    duplicate_hashes = (
        df.select(row_hash.alias("hash")).groupBy("hash").count().filter("count > 1")
    )
    candidates, unique_df = split_by_hash(
        df, [row_hash], duplicate_hashes.select("hash")
    )
    return unique_df.union(materialize(deduplicate(candidates), compact=True))


def hash_rows(df: DataFrame) -> DataFrame:
    """Return a 128-bit hash of each row. Spark's hash skips nulls, so null flags are hashed too."""
    columns = [F.col(quoted(name)) for name in df.columns]
    hashes = (
        F.xxhash64(F.lit(seed), *map(F.isnull, columns), *columns) for seed in range(2)
    )
    return df.select(*hashes).toDF("high", "low")


def count_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    grouped = df.select(F.struct("*").alias("row")).groupBy("row")
    return grouped.agg(F.count("*").alias("copies")).select("row.*", "copies")


def count_occurrences_by_table(**tables: DataFrame) -> DataFrame:
    """Return the distinct rows of same-schema tables with a count column named after each table."""
    tagged = union_all(
        df.select(F.struct("*").alias("row"), F.lit(index).alias("source"))
        for index, df in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("source") == index).alias(name)
        for index, name in enumerate(tables)
    )
    return tagged.groupBy("row").agg(*counts).select("row.*", *tables)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping only each row's SHA-256 digest in the state store."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    with_digest = deduplicate_within_partitions(stream).withColumn("_digest", digest)
    return with_digest.dropDuplicates(["_digest"]).drop("_digest")


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch, since Spark does no map-side deduplication for streams."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
