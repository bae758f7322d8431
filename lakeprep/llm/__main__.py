"""Run a corpus query on a folder of tables, and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakeprep.llm import queries
from lakeprep.queries import discover_queries
from lakeprep.session import build_session
from lakeprep.sources.scratch import temporary_scratch
from lakeprep.sources.zone import Zone


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = discover_queries(queries)
    parser = ArgumentParser(prog="lakeprep.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "folder", help="where documents, labels, benchmark and conversations lie"
    )
    parser.add_argument("target_zone", help="gets a table named after the query")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        result_df = queries_by_name[args.name](spark, args.folder)
        Zone(spark, args.target_zone).write(args.name, result_df).show()


if __name__ == "__main__":
    main()
