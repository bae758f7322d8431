"""Data quality checks the source does not enforce: types, widths, keys, business rules and gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.functions.parsing import day, parse_double, whole
from lakeprep.operators import integrity
from lakeprep.operators.cleaning import standardize
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.joins import lookup
from lakeprep.operators.repeats import deduplicate
from lakeprep.plans.inputs import read_typed
from lakeprep.sources.scratch import materialize, unique_scratch_path
from lakeprep.sources.zone import Zone


def run_sales_validation(
    spark: SparkSession, raw_zone: str, output: str
) -> dict[str, DataFrame]:
    """Validate sales without repairing them, and return the two tables written to ``output``.

    Each distinct sale goes to exactly one table: ``accepted`` holds the valid rows, typed, and
    ``quarantine`` holds the invalid rows as raw strings, with all their errors in ``reasons``.
    """
    raw_tables = Zone(spark, raw_zone).read_all(["venta", "producto", "cliente"])
    validated = materialize(
        with_validation_errors(
            raw_tables["venta"], raw_tables["producto"], raw_tables["cliente"]
        )
    )
    results = {
        "accepted": standardize(
            validated.filter("reasons = ''").drop("reasons"), retail.VENTA
        ),
        "quarantine": validated.filter("reasons != ''"),
    }
    return run_concurrently(
        spark, lambda name: Zone(spark, output).write(name, results[name]), results
    )


def with_validation_errors(
    venta: DataFrame, producto: DataFrame, cliente: DataFrame
) -> DataFrame:
    """Deduplicate raw sales and add ``reasons``: comma-separated error codes, empty if valid."""
    join_keys = {
        "sale": whole("idventa"),
        "product": whole("idproducto"),
        "customer": whole("idcliente"),
    }
    sales = deduplicate(venta).withColumns(join_keys)
    duplicate_ids = (
        sales.groupBy("sale")
        .agg(F.count("sale").alias("versions"))
        .filter("versions > 1")
    )
    products = producto.select(
        whole("id_producto").alias("product"), F.lit(True).alias("listed")
    )
    customers = cliente.select(
        whole("id").alias("customer"), F.lit(True).alias("registered")
    )
    sales = lookup(sales, duplicate_ids, ["sale"])
    sales = lookup(sales, products.distinct(), ["product"])
    sales = lookup(sales, customers.distinct(), ["customer"])

    error_conditions = {
        "no_id": F.isnull("sale"),
        "repeated_id": F.isnotnull("versions"),
        "no_date": day("fecha").isNull(),
        "early_delivery": day("fecha_entrega") < day("fecha"),
        "bad_price": F.zeroifnull(parse_double("precio")) <= 0,
        "bad_quantity": F.zeroifnull(whole("cantidad", "int")) <= 0,
        "unknown_product": F.isnull("product") | F.isnull("listed"),
        "unknown_customer": F.isnotnull("customer") & F.isnull("registered"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, code) for code, condition in error_conditions.items())
    )
    return sales.select(*venta.columns, reasons.alias("reasons"))


def quarantine_invalid_venta(spark: SparkSession, folder: str) -> DataFrame:
    """Run sales validation and return the quarantined rows with their error codes."""
    return run_sales_validation(spark, folder, unique_scratch_path(spark, "validated"))[
        "quarantine"
    ]


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw values that cleaning would silently cast to null.

    Each distinct value is listed once per column, with its target type and row count.
    """
    return integrity.find_unparseable_values(
        Zone(spark, folder).read_all(retail.TABLES), retail.TABLES
    )


def recoverable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for unparseable but unambiguous values, such as ``1.250,00``."""
    return integrity.with_suggested_values(cast_failures(spark, folder))


def varchar_overflows(spark: SparkSession, folder: str) -> DataFrame:
    """Report strings that exceed their declared VARCHAR width, which other engines may truncate.

    Lengths are measured in code points, over each table's distinct rows.
    """
    table_names = [
        name
        for name, spec in retail.TABLES.items()
        if any(c.width for c in spec.columns)
    ]
    return integrity.find_width_overflows(
        Zone(spark, folder).read_all(table_names), retail.TABLES
    )


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs shared by differing rows, which survive deduplication and cause join fan-out."""
    return integrity.find_conflicting_ids(Zone(spark, folder).read_all(retail.TABLES))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check the referential integrity of fact table IDs and dates against their dimensions.

    The warehouse enforces no keys, so an inner join would silently drop the null and orphan rows.
    """
    tables = Zone(spark, folder).read_all(retail.TABLES)
    return integrity.count_foreign_key_matches(
        tables, retail.TABLES, retail.FOREIGN_KEYS
    )


def calendar_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, duplicate or incorrect dates in the calendar's range, with sale counts."""
    raw_tables = Zone(spark, folder).read_all(["calendario", "venta"])
    expected = {
        "idfecha": F.expr("year(fecha) * 10000 + month(fecha) * 100 + day(fecha)"),
        "anio": F.year("fecha"),
        "mes": F.month("fecha"),
        "dia": F.day("fecha"),
        "trimestre": F.quarter("fecha"),
        "semana": F.weekofyear("fecha"),
        "dianombre": F.date_format("fecha", "EEEE"),
        "mesnombre": F.date_format("fecha", "MMMM"),
    }
    has_mismatch = ~F.least(
        *(value.eqNullSafe(F.col(name)) for name, value in expected.items())
    )
    calendar = standardize(
        deduplicate(raw_tables["calendario"]), retail.CALENDARIO
    ).dropna(subset="fecha")
    date_stats = calendar.groupBy("fecha").agg(
        F.count("*").alias("entries"), F.bool_or(has_mismatch).alias("is_wrong")
    )
    date_range = date_stats.agg(
        F.sequence(F.min("fecha"), F.max("fecha")).alias("days")
    )
    date_spine = lookup(
        date_range.select(F.explode("days").alias("fecha")), date_stats, ["fecha"]
    )
    problems = F.array(
        F.when(F.isnull("entries"), "missing"),
        F.when(F.col("entries") > 1, "repeated"),
        F.when(F.col("is_wrong"), "wrong"),
    )
    flagged_dates = date_spine.select(
        "fecha", F.explode(problems).alias("problem")
    ).dropna()
    sale_counts = (
        raw_tables["venta"]
        .groupBy(day("fecha").alias("fecha"))
        .agg(F.count("*").alias("sale_rows"))
    )
    return lookup(flagged_dates, sale_counts, ["fecha"]).fillna(0)


def gasto_missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps between months with recorded expenses, per branch and expense type.

    Most expense types recur monthly, so a gap is more likely missing data than a month with no cost.
    """
    keys = ["idsucursal", "idtipogasto"]
    expenses = drop_nulls(read_typed(spark, folder, "gasto", *keys, "fecha"))
    expense_months = expenses.select(
        *keys, F.trunc("fecha", "month").alias("month")
    ).distinct()
    next_expense_month = F.lead("month").over(
        Window.partitionBy(*keys).orderBy("month")
    )
    gaps = expense_months.select(
        *keys,
        F.add_months("month", 1).alias("first_month"),
        F.add_months(next_expense_month, -1).alias("last_month"),
        (F.months_between(next_expense_month, "month").cast("int") - 1).alias(
            "month_count"
        ),
    )
    return gaps.filter("month_count > 0")
