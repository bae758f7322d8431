"""Profiling job: report data quality issues to fix before casting the raw tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.operators import distributions, profiling, sketches
from lakeprep.operators.correlation import compute_correlations
from lakeprep.operators.joins import lookup, union_all
from lakeprep.operators.reshape import COLUMN_KEY, Tables, create_literal_df
from lakeprep.operators.sampling import stratified_sample
from lakeprep.plans.inputs import read_dimension, read_measures, read_unrepaired
from lakeprep.plans.outliers import OutlierReport
from lakeprep.sources import files
from lakeprep.sources.scratch import unique_scratch_path
from lakeprep.sources.zone import MissingTableError, Zone
from lakeprep.spec import OutlierCheck

SAMPLE_ROWS_PER_STRATUM = 20


def run_profile(
    spark: SparkSession,
    raw_zone: str,
    report_folder: str,
    tables: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Profile the given raw tables (all by default), then write and return the report.

    The report has one Parquet table per section: ``preview``, ``schema``, ``columns`` (size and
    missing values), ``sparse_rows``, ``duplicates``, ``stray_characters``, ``places``, ``outliers``
    and ``outlier_counts`` if any table has a check, and a ``summary`` with one row per column.
    """
    files.require_no_overlap(spark, raw_zone, report_folder)
    raw_tables = Zone(spark, raw_zone).read_all(tables)
    if not raw_tables:
        raise MissingTableError(f"{raw_zone} has no tables to profile")
    sections: dict[str, Callable[[], DataFrame]] = {
        "preview": lambda: profiling.preview(raw_tables),
        "schema": lambda: profiling.profile_schemas(raw_tables).coalesce(1),
        "columns": lambda: profiling.profile_missing_values(raw_tables),
        "sparse_rows": lambda: profiling.count_sparse_rows(raw_tables).drop(
            "row_count"
        ),
        "duplicates": lambda: profiling.count_duplicates(raw_tables),
        "stray_characters": lambda: profiling.count_invalid_characters(
            raw_tables, retail.TEXT_COLUMNS
        ),
        "places": lambda: profiling.get_distinct_values(
            raw_tables, retail.PLACE_COLUMNS
        ),
    }
    checks = [
        check
        for check in retail.OUTLIER_CHECKS
        if _is_check_applicable(check, raw_tables)
    ]
    report_zone = Zone(spark, report_folder)

    def write_sections(
        builders: dict[str, Callable[[], DataFrame]],
    ) -> dict[str, DataFrame]:
        return run_concurrently(
            spark, lambda name: report_zone.write(name, builders[name]()), builders
        )

    def write_outliers() -> dict[str, DataFrame]:
        outliers = OutlierReport.of(raw_tables, checks)
        return write_sections(
            {"outliers": outliers.rows, "outlier_counts": outliers.per_segment}
        )

    write_tasks = [
        lambda: write_sections(sections),
        *([write_outliers] if checks else []),
    ]
    results = run_concurrently(spark, lambda task: task(), write_tasks).values()
    report = {name: df for result in results for name, df in result.items()}
    report["summary"] = report_zone.write("summary", _build_summary(report, checks))
    return report


def profile_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full profile of the eleven raw tables and return the per-column summary."""
    return run_profile(
        spark, folder, unique_scratch_path(spark, "profile"), retail.TABLES
    )["summary"]


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ten-row preview of each raw table."""
    return profiling.preview(_read_raw_tables(spark, folder))


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw table's size, column names and empty columns that can be dropped."""
    return profiling.profile_shapes(_read_raw_tables(spark, folder))


def missing_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of null or NaN values per raw column.

    Blank strings do not count as missing. Columns that round to 0.00 percent are excluded.
    """
    missing_df = profiling.profile_missing_values(
        _read_raw_tables(spark, folder)
    ).filter("missing_pct > 0")
    return missing_df.select(*COLUMN_KEY, "missing_count", "row_count", "missing_pct")


def missing_value_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that are null or NaN together and so cannot be imputed from each other."""
    return profiling.profile_missing_patterns(_read_raw_tables(spark, folder))


def rows_with_many_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rows with two or more nulls, which may not be repairable."""
    return profiling.rows_with_nulls(_read_raw_tables(spark, folder))


def many_null_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with two or more nulls per raw table, omitting tables that have none.

    Duplicate rows are counted individually. Blank strings and NaN do not count as null.
    """
    counts_df = profiling.count_sparse_rows(_read_raw_tables(spark, folder))
    return counts_df.filter("sparse_rows > 0").withColumnRenamed(
        "sparse_rows", "flagged_rows"
    )


def duplicate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicate rows in each raw table.

    A row that occurs three times adds one to ``duplicate_groups`` and two to ``surplus_rows``.
    """
    return profiling.count_duplicates(_read_raw_tables(spark, folder))


def stray_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by frequency the invalid characters that prevent casting numeric, ID and date columns.

    Only the first sequence of characters other than digits, dots and hyphens in each value counts.
    """
    return profiling.count_invalid_characters(
        _read_raw_tables(spark, folder), retail.TEXT_COLUMNS
    )


def value_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Count format patterns in numeric, ID and date columns, such as ``9/9/9`` or ``$ 9.9``."""
    return profiling.count_value_formats(
        _read_raw_tables(spark, folder), retail.TEXT_COLUMNS
    )


def zone_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct values of the location columns, sorted so spelling variants are adjacent."""
    tables = Zone(spark, folder).read_all(["cliente", "sucursal", "proveedor"])
    return profiling.get_distinct_values(tables, retail.PLACE_COLUMNS)


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a data type for each raw column that fits at least 95 percent of its values."""
    return profiling.suggest_types(_read_raw_tables(spark, folder))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each raw column's cardinality to identify key, categorical and constant columns."""
    return sketches.estimate_distinct_counts(_read_raw_tables(spark, folder))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys and placeholders that reach 1 percent of a column in the large tables."""
    tables = Zone(spark, folder).read_all(["venta", "compra", "gasto", "cliente"])
    return sketches.find_frequent_values(tables)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return count, range, mean, stddev, median, and zero and negative counts for each measure."""
    measures_df = create_literal_df(
        spark,
        ((table, name) for table, names in retail.MEASURES.items() for name in names),
        "table_name string, column_name string",
    )
    summary_df = distributions.summarize(
        read_measures(spark, folder), COLUMN_KEY, "value"
    )
    return lookup(measures_df, summary_df, COLUMN_KEY).fillna(
        0, ["n", "zero_count", "negative_count"]
    )


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram per measure: 20 bins from the 5th to 95th percentile, plus one per tail."""
    return distributions.histogram(read_measures(spark, folder), COLUMN_KEY, "value")


def measure_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate sale price, quantity, delivery lead time, customer age and list price.

    Raw sales are deduplicated but not repaired, so outliers distort ``pearson`` but barely affect
    ``spearman``. Age and list price are the minimum recorded for the customer and the product.
    """
    date_columns = ("fecha", "fechaentrega")
    join_keys = ("idcliente", "idproducto")
    sales_df = read_unrepaired(
        spark, folder, "venta", *date_columns, *join_keys, "precio", "cantidad"
    )
    sales_df = sales_df.withColumn(
        "wait_days", F.datediff("fechaentrega", "fecha")
    ).drop(*date_columns)
    ages_df = read_dimension(spark, folder, "cliente", "idcliente", edad="edad")
    prices_df = read_dimension(
        spark, folder, "producto", "idproducto", list_price="precio"
    )
    enriched_df = lookup(
        lookup(sales_df, ages_df, ["idcliente"]), prices_df, ["idproducto"]
    )
    return compute_correlations(
        enriched_df, ["precio", "cantidad", "wait_days", "edad", "list_price"]
    )


def stratified_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of raw sales by branch and channel for manual review.

    Each stratum contributes up to 20 distinct rows, so small branches are also represented.
    """
    sales_df = Zone(spark, folder).read("venta")
    return stratified_sample(
        sales_df, ["idsucursal", "idcanal"], SAMPLE_ROWS_PER_STRATUM
    )


def _read_raw_tables(spark: SparkSession, folder: str) -> Tables:
    return Zone(spark, folder).read_all(retail.TABLES)


def _is_check_applicable(check: OutlierCheck, tables: Tables) -> bool:
    required_columns = {check.segment, *check.columns}
    return check.table in tables and required_columns <= set(
        tables[check.table].columns
    )


def _build_summary(report: Tables, checks: list[OutlierCheck]) -> DataFrame:
    """Build the summary from the written report sections to avoid rescanning the raw tables.

    A count is zero where its check found nothing, and null where the check does not apply.
    """
    findings = [
        report["stray_characters"].selectExpr(
            *COLUMN_KEY, "'stray' AS kind", "value_count AS n"
        ),
        report["places"].selectExpr(*COLUMN_KEY, "'zone' AS kind", "1L AS n"),
    ]
    if checks:
        counts_df = report["outlier_counts"]
        findings.append(
            counts_df.selectExpr(*COLUMN_KEY, "'outlier' AS kind", "outlier_count AS n")
        )

    checked_columns = [
        f"{check.table}.{name}" for check in checks for name in check.columns
    ]
    is_applicable = {
        "stray": ~F.col("column_name").isin(*retail.TEXT_COLUMNS),
        "zone": F.col("column_name").isin(*retail.PLACE_COLUMNS),
        "outlier": F.concat_ws(".", *COLUMN_KEY).isin(checked_columns),
    }
    totals_df = (
        union_all(findings)
        .groupBy(*COLUMN_KEY)
        .agg(
            *(
                F.expr(f"sum(n) FILTER (WHERE kind = '{kind}') AS {kind}")
                for kind in is_applicable
            )
        )
    )
    column_stats_df = lookup(report["columns"], report["duplicates"], ["table_name"])
    return lookup(column_stats_df, totals_df, COLUMN_KEY).select(
        *COLUMN_KEY,
        "position",
        "data_type",
        "row_count",
        "duplicate_groups",
        "missing_pct",
        *(
            F.when(is_applicable[kind], F.zeroifnull(kind)).alias(f"{kind}_count")
            for kind in is_applicable
        ),
    )
