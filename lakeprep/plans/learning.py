"""Machine learning plans for the retail tables, for cases that fixed rules cannot handle.

Models that support evaluation are trained with a random 10% of the rows held out, then scored on
that holdout set. The metric is logged and stored in the prediction column's metadata. The final
predictions come from a model trained on all rows.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.functions.parsing import whole
from lakeprep.functions.text import normalize_text, normalize_phone
from lakeprep.models import demand, linkage
from lakeprep.models.prices import PriceModel
from lakeprep.models.rarity import log2_bucket, with_rarity_scores
from lakeprep.models.text_labels import TextClassifier
from lakeprep.models.zones import cluster_points
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.joins import lookup
from lakeprep.operators.quantiles import MEDIAN, compute_quantiles
from lakeprep.operators.sampling import is_holdout
from lakeprep.plans.inputs import (
    read_cleaned,
    read_distinct,
    read_typed,
    read_unrepaired,
)
from lakeprep.plans.places import read_valid_coordinates
from lakeprep.plans.sales import sale_month
from lakeprep.sources.scratch import materialize

log = logging.getLogger(__name__)

HELD_OUT_SHARE = 0.1
DELIVERY_ZONES = 8
FORECAST_MONTHS = 3
# Prices within about 5 percent of the median fall into the same bucket.
PRICE_BAND = 0.05


def learned_price_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing sale prices with a monthly estimate rather than the product's mean.

    ``estimate`` is the predicted price for the product and month. It is used for ``precio`` only
    when there is no positive ``known_precio``.
    """
    required_columns = ["idproducto", "fecha"]
    sales_df = read_unrepaired(
        spark, folder, "venta", "idventa", *required_columns, "precio"
    )
    sales_df = drop_nulls(sales_df, *required_columns)
    price = F.when(F.col("precio") > 0, F.col("precio")).cast("double").alias("price")
    input_df = materialize(
        sales_df.select(
            "idventa", F.col("idproducto").alias("item"), "fecha", sale_month(), price
        )
    )
    model, error = _fit_and_evaluate(
        input_df, PriceModel.fit, PriceModel.median_relative_error
    )
    imputed_df = model.estimate(input_df).selectExpr(
        "idventa",
        "item AS idproducto",
        "fecha",
        "price AS known_precio",
        "estimate",
        "coalesce(price, estimate) AS precio",
    )
    return _with_metric_metadata(
        imputed_df, "estimate", "held_out_median_relative_error", error
    )


def learned_product_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's type from its description, to suggest values for missing types."""
    products_df = read_distinct(spark, folder, "producto").filter(
        "trim(concepto) != ''"
    )
    input_df = materialize(
        products_df.select(
            whole("id_producto").alias("idproducto"),
            F.col("concepto").alias("text"),
            F.when(F.trim("tipo") != "", F.col("tipo")).alias("label"),
        )
    )
    model, accuracy = _fit_and_evaluate(
        input_df, TextClassifier.fit, TextClassifier.accuracy
    )
    predictions_df = model.predict(input_df).withColumnsRenamed(
        {"text": "concepto", "label": "known_tipo", "predicted": "predicted_tipo"}
    )
    return _with_metric_metadata(
        predictions_df, "predicted_tipo", "held_out_accuracy", accuracy
    )


def cliente_geo_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers with valid coordinates into eight compact delivery zones."""
    customers_df = read_valid_coordinates(spark, folder, "cliente").toDF(
        "idcliente", "longitude", "latitude"
    )
    clustered_df = cluster_points(
        materialize(customers_df.distinct()), DELIVERY_ZONES, retail.COUNTRY
    )
    return clustered_df.toDF(
        "idcliente", "longitud", "latitud", "zone", "centre_longitud", "centre_latitud"
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast units per product for the next three months and backtest on the last three.

    The backtest uses only earlier months and is returned alongside the actual units sold.
    """
    sales_df = drop_nulls(
        read_cleaned(spark, folder, "venta", "idproducto", "fecha", "cantidad")
    )
    month_index = F.expr("(year(fecha) - 1970) * 12 + month(fecha) - 1 AS month")
    grouped = sales_df.filter("cantidad > 0").groupBy(
        F.col("idproducto").alias("item"), month_index
    )
    monthly_df = materialize(grouped.agg(F.sum("cantidad").alias("units")))
    monthly_totals = dict(monthly_df.groupBy("month").sum("units").collect())
    forecast_start = max(monthly_totals, default=0) + 1
    backtest_start = forecast_start - FORECAST_MONTHS

    backtest_df = demand.forecast(
        monthly_df, monthly_totals, backtest_start, FORECAST_MONTHS
    )
    future_df = demand.forecast(
        monthly_df, monthly_totals, forecast_start, FORECAST_MONTHS
    )
    forecasts_df = backtest_df.unionByName(
        future_df.join(backtest_df, "item", "left_semi")
    )
    actuals_df = monthly_df.filter(F.col("month") >= backtest_start)
    return lookup(forecasts_df, actuals_df, ["item", "month"]).selectExpr(
        "item AS idproducto",
        "add_months(DATE '1970-01-01', month) AS month",
        f"if(month < {forecast_start}, coalesce(units, 0), NULL) AS actual_units",
        "forecast AS forecast_units",
    )


def venta_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score distinct sales for joint anomalies in price, quantity, delivery time and channel.

    Price is measured relative to the product's median for that year. An in-store sale delivered a
    week later scores high, even though neither the channel nor the delivery time is rare alone.
    """
    columns = (
        "idventa",
        "idproducto",
        "fecha",
        "idcanal",
        "precio",
        "cantidad",
        "fechaentrega",
    )
    sales_df = materialize(
        read_unrepaired(spark, folder, "venta", *columns)
        .withColumn("precio", F.col("precio").cast("double"))
        .withColumn("wait_days", F.datediff("fechaentrega", "fecha"))
        .drop("fechaentrega")
    )
    with_year_df = sales_df.withColumn("year", F.year("fecha"))
    keys = ["idproducto", "year"]
    valid_df = with_year_df.filter("precio > 0 AND idproducto IS NOT NULL")
    medians_df = materialize(
        compute_quantiles(valid_df, keys, "precio", usual_precio=MEDIAN).drop("n")
    )
    price_ratio = F.col("precio") / F.col("usual_precio")
    buckets = {
        "price_band": F.struct(
            F.signum("precio"), log2_bucket(F.log(price_ratio), PRICE_BAND)
        ),
        "quantity_band": log2_bucket(F.col("cantidad").cast("double"), 1),
        "wait_band": log2_bucket(F.col("wait_days"), 1),
    }
    features_df = lookup(with_year_df, medians_df, keys).withColumns(buckets)
    return with_rarity_scores(features_df, ["idcanal", *buckets]).select(
        *sales_df.columns, "usual_precio", "rarity", "single_rarity", "anomaly_score"
    )


def cliente_fuzzy_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate duplicate customer pairs with their estimated match probability.

    The ``*_agreement`` columns compare the four text fields and age: 2 is equal, 1 similar,
    0 different and -1 unknown. Multiple blocking rules generate candidates, so a typo in any one
    field does not hide a match. Records with the same name, address or phone are always
    compared, regardless of block size. Transitively connected likely matches share a ``person_id``.
    """
    customers_df = read_typed(spark, folder, "cliente").select(
        F.col("idcliente").alias("id"),
        normalize_text("nombrecompleto").alias("name"),
        normalize_text("domicilio").alias("address"),
        normalize_phone("telefono").alias("phone"),
        normalize_text("localidad").alias("town"),
        F.col("edad").alias("age"),
    )
    comparators = dict.fromkeys(
        ["name", "address", "phone", "town"], linkage.compare_text
    )
    comparators["age"] = linkage.compare_number
    blocking_rules = [
        linkage.Blocking(["phone"], F.col("name")),
        linkage.Blocking(["name"], F.concat_ws(" ", "town", "age", "address")),
        linkage.Blocking(["address"], F.col("name")),
        linkage.Blocking(["address", "phone"], F.col("name")),
        linkage.Blocking(["town", "age"], F.col("name")),
        linkage.Blocking(["town", "age"], F.reverse("name")),
        linkage.Blocking(
            [F.regexp_substr("address", F.lit("[0-9]+")), "age"], F.col("phone")
        ),
    ]
    pairs_df = linkage.link_records(
        customers_df.dropna(subset="id"), comparators, blocking_rules
    )
    agreement_columns = (f"{field}_agreement" for field in comparators)
    return pairs_df.toDF(
        "idcliente_a",
        "idcliente_b",
        *agreement_columns,
        "match_probability",
        "person_id",
    )


def _fit_and_evaluate[Model](
    rows: DataFrame,
    fit: Callable[[DataFrame], Model],
    evaluate: Callable[[Model, DataFrame], float | None],
) -> tuple[Model, float | None]:
    in_holdout = is_holdout(rows.columns, HELD_OUT_SHARE)
    tasks = {
        "model": lambda: fit(rows),
        "figure": lambda: evaluate(
            fit(rows.filter(~in_holdout)), rows.filter(in_holdout)
        ),
    }
    results = run_concurrently(
        rows.sparkSession, lambda task_name: tasks[task_name](), tasks
    )
    return results["model"], results["figure"]


def _with_metric_metadata(
    df: DataFrame, column: str, name: str, figure: float | None
) -> DataFrame:
    log.info("%s: %s = %s", column, name, figure)
    return df if figure is None else df.withMetadata(column, {name: figure})
