"""Streaming jobs that process raw rows.

Duplicates and late data can arrive after any delay, so these jobs set no watermark and retain
deduplication state for every row they have seen.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep import retail
from lakeprep.operators.cleaning import standardize
from lakeprep.operators.repeats import deduplicate_stream
from lakeprep.spec import TableSpec
from lakeprep.streaming.runner import Destination, replay

TOTALS_TABLE = "daily_venta_totals"


def start_cleaning(
    raw: DataFrame, spec: TableSpec, destination: Destination
) -> StreamingQuery:
    """Deduplicate and clean the raw stream, and append the result to the spec's table."""
    if spec.repair:
        raise ValueError(
            f"{spec.name} is repaired from the whole table and cannot be streamed"
        )
    cleaned_df = standardize(deduplicate_stream(raw), spec)
    return destination.append(spec.name, cleaned_df.select(*spec.cleaned_types))


def start_daily_totals(
    raw_sales_df: DataFrame, destination: Destination
) -> StreamingQuery:
    """Maintain sales totals per day and channel, attributing late sales to their event date.

    No values are imputed: units and revenue include only sales with a positive price and quantity.
    """
    sales_df = standardize(deduplicate_stream(raw_sales_df), retail.VENTA, precise=True)
    is_priced = "precio > 0 AND cantidad > 0"
    totals_df = (
        sales_df.dropna(subset="fecha")
        .groupBy("fecha", "idcanal")
        .agg(
            F.count("*").alias("sale_count"),
            F.expr(f"count_if({is_priced}) AS priced_count"),
            F.expr(f"sum(if({is_priced}, cantidad, 0)) AS units"),
            F.expr(f"sum(if({is_priced}, precio * cantidad, 0)) AS revenue"),
        )
    )
    return destination.keep_current(TOTALS_TABLE, totals_df)


def stream_clean_cliente(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stored customers as a stream, producing the same rows as the batch job."""
    spec = retail.CLIENTE
    destination = Destination.scratch(spark)
    customers_df = replay(spark, folder, spec.name, spec.raw_schema)
    start_cleaning(customers_df, spec, destination).awaitTermination()
    return destination.zone.read(spec.name)


def stream_daily_venta_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored sales as a stream and return the final daily totals per channel."""
    destination = Destination.scratch(spark)
    sales_df = replay(spark, folder, "venta", retail.VENTA.raw_schema)
    start_daily_totals(sales_df, destination).awaitTermination()
    return destination.zone.read(TOTALS_TABLE)
