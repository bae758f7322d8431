"""Ingest, profile, clean and publish a retailer's data lake."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeprep import retail
from lakeprep.plans import deliveries
from lakeprep.plans.clean import describe_cleaned, run_clean
from lakeprep.plans.dimensions import run_keyed_model
from lakeprep.plans.ingest import UnwrittenTableError, run_ingest
from lakeprep.plans.inputs import RepairedInputError
from lakeprep.plans.lake import run_lake
from lakeprep.plans.profile import run_profile
from lakeprep.plans.publish import run_publish, trace_column_lineage
from lakeprep.plans.refresh import run_refresh
from lakeprep.plans.sales import run_star_table
from lakeprep.plans.validation import run_sales_validation
from lakeprep.queries import QUERIES
from lakeprep.session import build_session
from lakeprep.sources import files
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.landing import Landing
from lakeprep.sources.scratch import temporary_scratch
from lakeprep.sources.zone import MissingTableError, Zone
from lakeprep.spec import MissingColumnError, TableSpec
from lakeprep.streaming import deliveries as file_streams
from lakeprep.streaming import rows as row_streams
from lakeprep.streaming.runner import (
    Arrivals,
    Destination,
    read_parquet_stream,
    read_landing_stream,
)

MAX_DISPLAY_ROWS = 120
REPORT_SORT_COLUMNS = ("table_name", "row_no", "column_name", "position", "segment")

USAGE_ERRORS = (
    MissingTableError,
    MissingColumnError,
    RepairedInputError,
    UnwrittenTableError,
    files.OverlapError,
)

# For each table that takes deliveries: how it is opened and how they are merged into it.
UPSERT_HANDLERS = {
    "venta": (deliveries.open_sales_table, deliveries.run_sales_upsert),
    "gasto": (deliveries.open_expense_table, deliveries.run_expense_refresh),
    "producto": (deliveries.open_catalog_table, deliveries.run_catalog_upsert),
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load delivered files into all-text raw tables."""
    loaded = run_ingest(
        spark, args.landing_zone, args.raw_zone, quarantine=args.quarantine
    )
    _show(
        loaded.files.groupBy("table_name", "status")
        .count()
        .orderBy("table_name", "status")
    )
    loaded.require()


def profile(spark: SparkSession, args: Namespace) -> None:
    """Write a report on what the raw tables need before they can be typed."""
    report = run_profile(spark, args.raw_zone, args.report_folder, args.tables)
    for section, rows in report.items():
        print(
            f"{section}: {rows.count()} rows in {files.join(args.report_folder, section)}"
        )
        _show(
            rows.orderBy([name for name in REPORT_SORT_COLUMNS if name in rows.columns])
        )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate, rename, repair and type the raw tables."""
    _show(
        describe_cleaned(
            run_clean(spark, args.raw_zone, args.cleaned_zone, args.tables)
        )
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Declare the cleaned zone as external warehouse tables."""
    print(*run_publish(spark, args.cleaned_zone, args.database), sep="\n")


def lake(spark: SparkSession, args: Namespace) -> None:
    """Ingest, profile, clean and publish in one run."""
    _show(
        run_lake(
            spark, args.lake_root, args.database, args.landing_zone
        ).reconciliation()
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered files into a lake's raw zone, and bring its warehouse up to date."""
    _show(
        run_refresh(
            spark, args.lake_root, args.landing_zone, args.database
        ).reconciliation()
    )


def model(spark: SparkSession, args: Namespace) -> None:
    """Publish facts and dimensions with keys that hold."""
    usage = run_keyed_model(spark, args.cleaned_zone, args.database).member_usage()
    _show(usage.groupBy("dimension", "origin").count().orderBy("dimension", "origin"))


def lineage(spark: SparkSession, args: Namespace) -> None:
    """Show what each raw column has become in the cleaned zone and the warehouse."""
    zones = Zone(spark, args.raw_zone), Zone(spark, args.cleaned_zone)
    _show(trace_column_lineage(*zones, Warehouse(spark, args.database)))


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split the raw sales into accepted and quarantined ones."""
    quarantined = run_sales_validation(spark, args.raw_zone, args.target_zone)[
        "quarantine"
    ]
    _show(quarantined.groupBy("reasons").count().orderBy("count", ascending=False))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered records into a stored table, which is created at the first run."""
    open_table, run_merge = UPSERT_HANDLERS[args.table]
    table = open_table(
        Warehouse.create(spark, args.database), args.target_zone, args.raw_zone
    )
    print(
        *run_merge(table, Landing.open(spark, args.landing_zone)) or ["no change"],
        sep="\n",
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Write the history of the customers' addresses."""
    customers = Zone(spark, args.raw_zone).read("cliente")
    landing = Landing.open(spark, args.landing_zone)
    _show(deliveries.run_address_history(customers, landing, args.target_zone))


def star(spark: SparkSession, args: Namespace) -> None:
    """Write and declare the wide sales table for reporting."""
    warehouse = Warehouse.create(spark, args.database)
    _show(run_star_table(warehouse, args.cleaned_zone, args.target_zone))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the tables in a folder, and show its first rows or store them all."""
    result = QUERIES[args.name](spark, args.folder)
    _show(
        Zone(spark, args.save_in).write(args.name, result) if args.save_in else result
    )


def stream_ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load delivered files into raw tables as they land."""
    return file_streams.start_ingest(
        _files(spark, args), _build_destination(spark, args)
    )


def stream_quality(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep weekly quality figures of the files that land."""
    return file_streams.start_quality_monitor(
        _files(spark, args), _build_destination(spark, args)
    )


def stream_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Raise alerts for outlying sales in the files that land."""
    sales = Zone(spark, args.raw_zone).read("venta")
    destination = _build_destination(spark, args)
    return file_streams.start_outlier_alerts(_files(spark, args), sales, destination)


def stream_catalog(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the catalog current from the price lists that land."""
    warehouse = Warehouse.create(spark, args.database)
    destination = _build_destination(spark, args)
    catalog = deliveries.open_catalog_table(warehouse, args.target_zone, args.raw_zone)
    return file_streams.start_catalog_upsert(_files(spark, args), catalog, destination)


def stream_clean(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Clean the raw rows of one table as they arrive."""
    spec = retail.TABLES[args.table]
    destination = _build_destination(spark, args)
    return row_streams.start_cleaning(
        _read_source_stream(spark, args, spec), spec, destination
    )


def stream_totals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep daily totals of the raw sales that arrive."""
    sales = _read_source_stream(spark, args, retail.VENTA)
    return row_streams.start_daily_totals(sales, _build_destination(spark, args))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakeprep", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *operands: str, **choices: Sequence[str]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for operand in operands:
            subparser.add_argument(
                operand, metavar=operand.upper(), choices=choices.get(operand)
            )
        return subparser

    def stream(run: Callable, *operands: str, **choices: Sequence[str]) -> None:
        subparser = command(
            run, "source", "target_zone", "checkpoint", *operands, **choices
        )
        subparser.add_argument(
            "--interval", help="keep running, with a batch every so often"
        )
        subparser.add_argument("--files-per-batch", type=int, default=1000)

    command(ingest, "landing_zone", "raw_zone").add_argument(
        "--quarantine", help="folder for records with too few or too many fields"
    )
    command(profile, "raw_zone", "report_folder").add_argument("--tables", nargs="+")
    command(clean, "raw_zone", "cleaned_zone").add_argument("--tables", nargs="+")
    command(publish, "cleaned_zone", "database")
    command(lake, "lake_root", "database").add_argument(
        "--landing-zone", help="where the files are, if not in LAKE_ROOT/landing"
    )
    command(refresh, "lake_root", "landing_zone", "database")
    command(model, "cleaned_zone", "database")
    command(lineage, "raw_zone", "cleaned_zone", "database")
    command(validate, "raw_zone", "target_zone")
    command(
        merge,
        "table",
        "landing_zone",
        "raw_zone",
        "target_zone",
        "database",
        table=[*UPSERT_HANDLERS],
    )
    command(history, "landing_zone", "raw_zone", "target_zone")
    command(star, "cleaned_zone", "target_zone", "database")
    stream(stream_ingest)
    stream(stream_quality)
    stream(stream_alerts, "raw_zone")
    stream(stream_catalog, "raw_zone", "database")
    stream(
        stream_clean,
        "table",
        table=[t.name for t in retail.TABLES.values() if not t.repair],
    )
    stream(stream_totals)
    command(query, "name", "folder", name=[*QUERIES]).add_argument(
        "--save-in",
        metavar="ZONE",
        help="store the result there, as a table named after the query",
    )
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeprep").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_scratch(spark):
            if running := args.run(spark, args):
                running.awaitTermination()
    except USAGE_ERRORS as problem:
        raise SystemExit(f"lakeprep: {problem}") from problem


def _files(spark: SparkSession, args: Namespace) -> Arrivals:
    return read_landing_stream(spark, args.source, args.files_per_batch)


def _read_source_stream(
    spark: SparkSession, args: Namespace, spec: TableSpec
) -> DataFrame:
    return read_parquet_stream(
        spark, args.source, spec.raw_schema, args.files_per_batch
    )


def _build_destination(spark: SparkSession, args: Namespace) -> Destination:
    files.require_no_overlap(spark, args.source, args.target_zone)
    return Destination(Zone(spark, args.target_zone), args.checkpoint, args.interval)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
