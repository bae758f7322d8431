"""Outlier detection, correction and imputation for prices, salaries, expenses and quantities."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.functions.names import quoted
from lakeprep.functions.parsing import parse_double, whole
from lakeprep.operators.cleaning import cast_columns, standardize
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.joins import lookup, union_all
from lakeprep.operators.outliers import (
    filter_outside_fences,
    count_outliers,
    exact_fences,
    fences,
    find_outliers,
    with_decimal_shifts,
    with_fences,
)
from lakeprep.operators.quantiles import (
    MEDIAN,
    Q1,
    Q3,
    compute_all_modes,
    value_counts,
    compute_quantiles,
)
from lakeprep.operators.repair import correct_outliers, impute_mean, repair
from lakeprep.operators.repeats import count_occurrences
from lakeprep.operators.reshape import COLUMN_KEY, Tables, unpivot
from lakeprep.operators.trimming import trim_until_stable
from lakeprep.operators.windows import with_group_aggregates
from lakeprep.plans.inputs import read_distinct, read_unrepaired
from lakeprep.sources.scratch import materialize, reusable
from lakeprep.sources.zone import Zone
from lakeprep.spec import OutlierCheck

# The highest-cardinality column comes first so that most sort comparisons short-circuit on it.
SEGMENT_KEY = ["segment", *COLUMN_KEY]

PRICE_COLUMNS = ("idventa", "idproducto", "fecha", "precio")

# Approximate quartiles have a relative rank error of at most 1 / accuracy within a segment.
SCREENING_ACCURACY = 50
CORRECTION_ACCURACY = 20_000


def extract_check_values(
    rows: DataFrame, check: OutlierCheck, *extra_columns: Column | str
) -> DataFrame:
    """Unpivot the checked columns to one row per parseable ``value``, with its ``SEGMENT_KEY``.

    Segments are compared as raw strings, and rows with a null segment are dropped.
    """
    value_exprs = {name: parse_double(name) for name in check.columns}
    segment = F.col(check.segment).cast("string").alias("segment")
    values_df = unpivot(
        drop_nulls(rows, check.segment),
        check.table,
        value_exprs,
        segment,
        *extra_columns,
    )
    return drop_nulls(values_df, "value")


@dataclass(frozen=True)
class OutlierReport:
    """Checked values, value counts and IQR fences shared by the row and segment reports."""

    values: DataFrame
    counts: DataFrame
    bounds: DataFrame

    @classmethod
    def of(
        cls, tables: Tables, checks: Iterable[OutlierCheck] = retail.OUTLIER_CHECKS
    ) -> Self:
        values_df = _extract_all_check_values(tables, checks)
        counts_df = reusable(value_counts(values_df, SEGMENT_KEY))
        bounds_df = exact_fences(counts_df, SEGMENT_KEY, floor_zero=True).drop("mode")
        return cls(values_df, counts_df, reusable(bounds_df))

    def rows(self) -> DataFrame:
        """Return values outside their segment's exact fences, including all negative values."""
        outliers_df = filter_outside_fences(
            self.values, self.bounds, SEGMENT_KEY, "value"
        )
        return outliers_df.select(
            *COLUMN_KEY, "segment", "row_id", "value", "lower_bound", "upper_bound"
        )

    def per_segment(self) -> DataFrame:
        """Return outlier counts for segments that have outliers, plus the total per column."""
        counts_df = count_outliers(self.counts, self.bounds, SEGMENT_KEY)
        affected_df = reusable(
            _move_key_columns_first(counts_df.filter("outlier_count > 0"))
        )
        return with_group_aggregates(
            affected_df, COLUMN_KEY, total_outliers=F.sum("outlier_count")
        )


def detect_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prices, salaries, expenses and quantities outside their segment's IQR fences.

    Prices are segmented by product or product type, salaries by role and expenses by expense
    type. Duplicate rows are included; rows without a segment or a parseable value are excluded.
    """
    return OutlierReport.of(_read_check_tables(spark, folder)).rows()


def outlier_counts_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Count outliers per checked column and segment to show where they are concentrated."""
    return OutlierReport.of(_read_check_tables(spark, folder)).per_segment()


def approx_outlier_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return quartiles, fences and outlier counts per segment, using low-accuracy sketches."""
    values_df = _extract_all_check_values(
        _read_check_tables(spark, folder), retail.OUTLIER_CHECKS
    )
    # Sketches depend on merge order, so materialize to keep reported and applied fences identical.
    bounds_df = materialize(
        fences(values_df, SEGMENT_KEY, "value", accuracy=SCREENING_ACCURACY)
    )
    outliers_df = filter_outside_fences(values_df, bounds_df, SEGMENT_KEY, "value")
    counts_df = outliers_df.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("outlier_count")
    )
    return _move_key_columns_first(lookup(bounds_df, counts_df, SEGMENT_KEY)).fillna(
        {"outlier_count": 0}
    )


def segment_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles and fences of purchase cost per raw product id, including null."""
    purchases_df = Zone(spark, folder).read("compra")
    costs_df = purchases_df.select(
        F.col("idproducto").alias("segment"), parse_double("precio").alias("cost")
    )
    quartiles_df = compute_quantiles(
        costs_df, ["segment"], "cost", q1=Q1, median=MEDIAN, q3=Q3
    )
    return with_fences(quartiles_df, floor_zero=True)


def segment_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's raw price and quantity modes in deduplicated sales, including ties.

    Values and ids are compared as strings and null counts as a value, so the mode is null when
    that is what the source sends most often.
    """
    sales_df = read_distinct(spark, folder, "venta")
    measures = {name: F.col(name) for name in retail.SALES_CHECK.columns}
    values_df = unpivot(
        sales_df, "venta", measures, F.col("idproducto").alias("segment")
    )
    modes_df = compute_all_modes(values_df, ["column_name", "segment"], "value")
    return modes_df.withColumnRenamed("value", "mode_value")


def correct_outliers_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Replace outlier purchase quantities with the product's mode."""
    purchases_df = standardize(read_distinct(spark, folder, "compra"), retail.COMPRA)
    quantities_df = purchases_df.select("idcompra", "idproducto", "cantidad")
    return correct_outliers(quantities_df, "idproducto", "cantidad").select(
        "idcompra", "idproducto", "old_cantidad", "cantidad", "is_outlier"
    )


def approx_outlier_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Replace outlier sale prices with the product's mode, using approximate quartiles."""
    sales_df = standardize(
        read_distinct(spark, folder, "venta"), retail.VENTA, precise=True
    )
    prices_df = sales_df.select("idventa", "idproducto", "precio")
    corrected_df = correct_outliers(
        prices_df, "idproducto", "precio", accuracy=CORRECTION_ACCURACY
    )
    return corrected_df.select(
        "idventa", "idproducto", "old_precio", "q1", "q3", "precio"
    )


def impute_segment_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing and zero expense amounts with the mean for their expense type."""
    column_types = {"idgasto": "bigint", "idtipogasto": "bigint", "monto": "double"}
    expenses_df = cast_columns(
        read_distinct(spark, folder, "gasto"), column_types, ["monto"]
    )
    return impute_mean(
        expenses_df.select(*column_types), "idtipogasto", "monto", places=2
    ).select(
        "idgasto",
        "idtipogasto",
        F.col("old_monto").cast("float"),
        F.col("monto").cast("float"),
        "is_imputed",
    )


def repeated_outlier_trimming(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively trim sale price outliers per product until none remain; summarize the rest."""
    sales_df = read_distinct(spark, folder, "venta")
    prices_df = sales_df.select(
        whole("idproducto").alias("idproducto"), parse_double("precio").alias("precio")
    )
    return trim_until_stable(
        prices_df.dropna(subset="idproducto"), ["idproducto"], "precio"
    )


def venta_decimal_slips(spark: SparkSession, folder: str) -> DataFrame:
    """Find outlier sale prices explained by a misplaced decimal point and suggest corrections.

    Fences are computed per product and year. ``shift`` is the smallest decimal shift (positive is
    right) that brings a price inside them. Unlike using the mode, this preserves negotiated prices.
    """
    keys = ["idproducto", "anio"]
    sales_df = read_unrepaired(spark, folder, "venta", *PRICE_COLUMNS)
    valid_df = drop_nulls(sales_df, "idproducto", "fecha").filter("precio > 0")
    prices_df = reusable(valid_df.withColumn("anio", F.year("fecha")))
    outliers_df = find_outliers(prices_df, keys, "precio")
    return with_decimal_shifts(outliers_df, "precio").select(
        *PRICE_COLUMNS, "shift", "meant_precio"
    )


def venta_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of every sale price and quantity changed by cleaning.

    ``reason`` is ``outlier`` if the mode replaced the value, otherwise ``imputed`` if a mean filled
    it, otherwise ``cleared`` for a zero set to null because no mean was available.
    """
    measures = list(retail.VENTA.repair.places)
    sales_df = read_distinct(spark, folder, "venta")
    repaired_df = _repair_sales(
        sales_df.withColumns({f"raw_{name}": F.col(name) for name in measures})
    )
    stack_args = ", ".join(
        f"'{name}', raw_{name}, double(old_{name}), corrected_{name}, double({name})"
        for name in measures
    )
    stack_expr = F.expr(f"stack({len(measures)}, {stack_args})").alias(
        "column_name", "raw_text", "old_value", "corrected", "new_value"
    )
    reason = (
        F.when(F.col("corrected") != F.col("old_value"), "outlier")
        .when(F.col("new_value").isNotNull(), "imputed")
        .otherwise("cleared")
    )
    return (
        repaired_df.select("idventa", "idproducto", stack_expr)
        .filter("old_value IS DISTINCT FROM new_value")
        .withColumn("reason", reason)
        .drop("corrected")
    )


def reconcile_raw_to_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly row counts and revenue across raw, deduplicated and repaired sales.

    The differences show the financial impact of each cleaning step. Sales without a parseable date
    are grouped under a null month.
    """
    deduplicated_df = count_occurrences(Zone(spark, folder).read("venta"))
    # The filter prevents `copies` from being pruned on any plan branch, so all reuse one shuffle.
    sales_df = _repair_sales(deduplicated_df.filter("copies > 0"))
    totals_df = sales_df.groupBy(F.trunc("fecha", "month").alias("month")).agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("clean_rows"),
        F.expr("sum(old_precio * old_cantidad * copies) AS raw_amount"),
        F.expr("sum(old_precio * old_cantidad) AS distinct_amount"),
        F.expr("sum(double(float(precio)) * cantidad) AS clean_amount"),
    )
    return totals_df.fillna(0.0)


def _move_key_columns_first(rows: DataFrame) -> DataFrame:
    return rows.select(
        *COLUMN_KEY, *(name for name in rows.columns if name not in COLUMN_KEY)
    )


def _read_check_tables(spark: SparkSession, folder: str) -> Tables:
    return Zone(spark, folder).read_all(check.table for check in retail.OUTLIER_CHECKS)


def _extract_all_check_values(
    tables: Tables, checks: Iterable[OutlierCheck]
) -> DataFrame:
    def extract_with_row_id(check: OutlierCheck) -> DataFrame:
        df = tables[check.table]
        row_id = F.col(quoted(df.columns[0])).cast("string").alias("row_id")
        return extract_check_values(df, check, row_id)

    return union_all(map(extract_with_row_id, checks))


def _repair_sales(deduplicated_df: DataFrame) -> DataFrame:
    rules = retail.VENTA.repair
    sales_df = standardize(deduplicated_df, retail.VENTA, precise=True)
    return repair(sales_df, rules.segment, rules.places)
