"""Customer reports on purchase behavior and entity resolution."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.exact import from_cents
from lakeprep.functions.text import normalize_text, normalize_phone
from lakeprep.operators.components import roots_by_shared_key
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.joins import lookup
from lakeprep.operators.pairs import find_frequent_pairs
from lakeprep.operators.quantiles import (
    MEDIAN,
    compute_column_modes,
    compute_group_stats,
    quantile,
    compute_quantiles,
)
from lakeprep.operators.reshape import unpivot
from lakeprep.plans.inputs import read_cleaned, read_typed
from lakeprep.plans.sales import priced_sales, sale_month
from lakeprep.sources.scratch import materialize, reusable

RFM_SCORES = 5
MASTER_DETAILS = ("nombrecompleto", "telefono", "domicilio", "localidad", "provincia")


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days from sale to delivery per branch and channel.

    Negative and null lead times are counted but excluded from the statistics.
    """
    keys = ["idsucursal", "idcanal"]
    lead_times_df = (
        read_typed(
            spark, folder, "venta", *keys, "fecha", "fechaentrega", distinct=True
        )
        .groupBy(*keys, F.datediff("fechaentrega", "fecha").alias("value"))
        .count()
        .withColumn("frequency", F.expr("if(value >= 0, count, 0)"))
    )
    return compute_group_stats(
        lead_times_df,
        keys,
        valid_count=F.sum("frequency"),
        negative_count=F.expr("sum(if(value < 0, count, 0))"),
        unknown_count=F.expr("sum(if(value IS NULL, count, 0))"),
        mean_days=F.expr("try_divide(sum(value * frequency), sum(frequency))"),
        median_days=quantile(MEDIAN),
        p90_days=quantile(Fraction(9, 10)),
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly active customers per cohort, defined by the month of first purchase.

    ``retention`` is the active fraction of the cohort. Months without purchases are omitted.
    """
    sales_df = drop_nulls(read_typed(spark, folder, "venta", "idcliente", "fecha"))
    activity_df = sales_df.select("idcliente", sale_month()).distinct()
    first_month = F.min("month").over(Window.partitionBy("idcliente"))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts_df = (
        activity_df.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.withColumns(
        {"cohort_size": size, "retention": F.col("active_customers") / size}
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is one plus the number of quintile cutoffs that the value strictly exceeds, so ties
    share a score and no global ranking is needed.
    """
    customers_df = materialize(
        priced_sales(spark, folder, "idcliente", "fecha")
        .filter("idcliente IS NOT NULL AND fecha IS NOT NULL")
        .groupBy("idcliente")
        .agg(
            F.unix_date(F.max("fecha")).alias("last_day"),
            F.count_distinct("fecha").alias("frequency"),
            F.sum("cents").alias("monetary"),
        )
    )
    metrics = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    values = {name: F.col(name).cast("double") for name in metrics.values()}
    probabilities = {
        f"edge_{k}": Fraction(k, RFM_SCORES) for k in range(1, RFM_SCORES + 1)
    }
    quantiles_df = compute_quantiles(
        unpivot(customers_df, "cliente", values),
        ["column_name"],
        "value",
        **probabilities,
    )
    cutoffs = {metric: list(row) for metric, _, *row in quantiles_df.collect()}

    def score(metric: str) -> Column:
        exceeded = (
            (F.col(metric) > cutoff).cast("int") for cutoff in cutoffs.get(metric, [])
        )
        return sum(exceeded, F.lit(1))

    latest_day = int(cutoffs["last_day"][-1]) if cutoffs else 0
    return customers_df.select(
        "idcliente",
        (latest_day - F.col("last_day")).alias("recency_days"),
        "frequency",
        from_cents("monetary").alias("monetary"),
        *(score(metric).alias(name) for name, metric in metrics.items()),
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets (same customer, branch and date).

    ``lift`` is the ratio of observed co-occurrences to those expected by chance.
    """
    basket_keys = ["idcliente", "idsucursal", "fecha"]
    sales_df = drop_nulls(
        read_typed(spark, folder, "venta", *basket_keys, "idproducto")
    )
    baskets_df = sales_df.select(
        F.struct(*basket_keys).alias("basket"), F.col("idproducto").alias("item")
    )
    return find_frequent_pairs(baskets_df).toDF(
        "product_a", "product_b", "pair_visits", "visits_a", "visits_b", "lift"
    )


def cliente_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate customers, using the smallest customer ID as the group ID.

    Customers match on phone number, or on both name and address. Matches are transitive.
    """
    match_columns = ("nombrecompleto", "domicilio", "telefono")
    customers_df = read_typed(spark, folder, "cliente", "idcliente", *match_columns)
    customers_df = drop_nulls(customers_df, "idcliente")
    name = normalize_text("nombrecompleto")
    address = normalize_text("domicilio")
    # Normalized text never contains consecutive spaces, so two spaces are a safe delimiter.
    match_keys = F.array(
        normalize_phone("telefono"), F.concat(name, F.lit("  "), address)
    )
    node_keys_df = customers_df.select(
        F.col("idcliente").alias("node"), F.explode(match_keys).alias("key")
    )
    roots_df = roots_by_shared_key(node_keys_df).toDF("idcliente", "group_id")
    sizes_df = roots_df.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))

    members_df = lookup(
        customers_df.select("idcliente").distinct(), roots_df, ["idcliente"]
    )
    members_df = members_df.withColumn("group_id", F.coalesce("group_id", "idcliente"))
    return lookup(members_df, sizes_df, ["group_id"]).fillna({"group_size": 1})


def cliente_master_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each group of duplicate customers into a single master record.

    Each attribute takes the mode of the group's cleaned rows, with ties going to the smallest
    value, so a value missing from one record is filled from another.
    """
    group_keys = ["group_id", "group_size"]
    customers_df = read_cleaned(spark, folder, "cliente", "idcliente", *MASTER_DETAILS)
    groups_df = reusable(cliente_duplicate_groups(spark, folder))
    members_df = lookup(drop_nulls(customers_df, "idcliente"), groups_df, ["idcliente"])
    return compute_column_modes(members_df, group_keys, MASTER_DETAILS)
