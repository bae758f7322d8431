"""Registry of all queries in the library, keyed by name.

A query is a public function with the signature ``(spark, folder)`` in one of the modules below.
New queries are discovered automatically, exposed on the command line and covered by the tests.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lakeprep.plans import (
    clean,
    customers,
    deliveries,
    dimensions,
    ingest,
    lake,
    learning,
    outliers,
    places,
    profile,
    publish,
    refresh,
    validation,
)
from lakeprep.streaming import deliveries as file_streams
from lakeprep.streaming import rows as row_streams

type Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    profile,
    outliers,
    clean,
    publish,
    dimensions,
    lake,
    refresh,
    validation,
    deliveries,
    customers,
    places,
    learning,
    row_streams,
    file_streams,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


QUERIES = {
    name: query
    for module in MODULES
    for name, query in discover_queries(module).items()
}
