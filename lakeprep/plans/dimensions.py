"""Dimensional modelling job: publish facts and dimensions that join without row loss or fan-out."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.operators.cleaning import require_columns
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.joins import lookup, union_all
from lakeprep.operators.members import (
    SurrogateKeys,
    build_dimension_members,
    find_rejected_rows,
)
from lakeprep.operators.reshape import Tables
from lakeprep.plans.clean import run_clean
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.scratch import unique_scratch_path, working_tables
from lakeprep.sources.zone import Zone
from lakeprep.spec import ForeignKey

MODEL_TABLES = "_model"
BORROWED_KEYS = "_borrowed_keys"
QUARANTINE = "_quarantine"

REFERENCES = [
    key for key in retail.FOREIGN_KEYS if key.dimension != retail.CALENDARIO.name
]
FACTS = tuple(dict.fromkeys(key.table for key in REFERENCES))
DIMENSIONS = tuple(dict.fromkeys(key.dimension for key in REFERENCES))


@dataclass(frozen=True)
class KeyedModel:
    """The tables written by a modelling run, keyed by cleaned table name."""

    dimensions: Tables
    facts: Tables
    quarantine: Tables

    def member_usage(self) -> DataFrame:
        """Return each member with its surrogate key, origin and count of referencing fact rows."""
        members = union_all(
            df.select(
                F.lit(name).alias("dimension"),
                F.col(retail.TABLES[name].id_column).alias("id"),
                "member_key",
                "origin",
                "source_rows",
            )
            for name, df in self.dimensions.items()
        )
        join_keys = ["dimension", "member_key"]
        references = _unpivot_foreign_keys(self.facts, _key_column).toDF(*join_keys)
        counts = references.groupBy(*join_keys).agg(F.count("*").alias("fact_rows"))
        return lookup(members, counts, join_keys).fillna(0, ["fact_rows"])


def run_keyed_model(
    spark: SparkSession, cleaned_zone: str, database: str
) -> KeyedModel:
    """Publish seven ``dim_<table>`` tables, one row per member, and three ``fact_<table>`` tables.

    Each fact table gets a ``<dimension>_key`` column per foreign key, which matches exactly one
    ``member_key``. Facts are neither joined nor shuffled, and surrogate keys are stable across
    runs. Tables are written under ``_model`` in the cleaned zone. Dimension rows that have no id or
    were not selected as members go to ``_model/_quarantine``. An interrupted run is safe to retry.
    """
    zone = Zone(spark, cleaned_zone)
    cleaned = zone.read_all([*FACTS, *DIMENSIONS])
    for name, df in cleaned.items():
        require_columns(df, retail.TABLES[name].cleaned_types, name)
    typed = {
        name: cleaned[name].select(*retail.TABLES[name].cleaned_types)
        for name in cleaned
    }
    warehouse = Warehouse.create(spark, database)
    model = zone.section(MODEL_TABLES)

    def publish(table: str, df: DataFrame) -> DataFrame:
        return warehouse.declare(
            table, model.path(table), dict(model.write(table, df).dtypes)
        )

    with working_tables(spark) as store:
        fk_df = store(
            drop_nulls(_unpivot_foreign_keys(typed, lambda key: key.column)).distinct()
        )

        def get_referenced_ids(name: str) -> DataFrame:
            return fk_df.filter(F.col("dimension") == name).select("reference")

        def assign_keys(name: str) -> SurrogateKeys:
            ids = (
                typed[name]
                .select(retail.TABLES[name].id_column)
                .union(get_referenced_ids(name))
            )
            return SurrogateKeys.assign(ids, model.section(BORROWED_KEYS).path(name))

        def publish_dimension(name: str) -> DataFrame:
            id_column = retail.TABLES[name].id_column
            members = build_dimension_members(
                typed[name], id_column, get_referenced_ids(name)
            )
            member_key = surrogate_keys[name].of(id_column).alias("member_key")
            return publish(f"dim_{name}", members.select(member_key, "*"))

        surrogate_keys = run_concurrently(spark, assign_keys, DIMENSIONS)
        dimensions = run_concurrently(spark, publish_dimension, DIMENSIONS)

    def publish_fact(name: str) -> DataFrame:
        fks = (key for key in REFERENCES if key.table == name)
        member_keys = {
            _key_column(fk): surrogate_keys[fk.dimension].of(fk.column) for fk in fks
        }
        return publish(f"fact_{name}", typed[name].withColumns(member_keys))

    def write_quarantine(name: str) -> DataFrame:
        rejected = find_rejected_rows(
            typed[name], retail.TABLES[name].id_column, dimensions[name]
        )
        return model.section(QUARANTINE).write(name, rejected)

    facts = run_concurrently(spark, publish_fact, FACTS)
    return KeyedModel(
        dimensions, facts, run_concurrently(spark, write_quarantine, DIMENSIONS)
    )


def publish_keyed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the tables, publish them with surrogate keys, and list every dimension's members.

    A member is ``stored`` in its dimension, ``inferred`` from a fact that references an id missing
    from the dimension, or the single ``unknown`` member that null foreign keys map to.
    """
    cleaned_zone = unique_scratch_path(spark, "cleaned")
    run_clean(spark, folder, cleaned_zone, [*FACTS, *DIMENSIONS])
    return run_keyed_model(
        spark, cleaned_zone, Warehouse.scratch(spark).database
    ).member_usage()


def _key_column(reference: ForeignKey) -> str:
    return f"{reference.dimension}_key"


def _unpivot_foreign_keys(
    tables: Tables, get_column: Callable[[ForeignKey], str]
) -> DataFrame:
    """Unpivot foreign keys to (``dimension``, ``reference``) rows, in one scan per fact table."""

    def unpivot_fact(fact: str) -> DataFrame:
        pairs = [
            f"'{key.dimension}', {get_column(key)}"
            for key in REFERENCES
            if key.table == fact
        ]
        stack_expr = f"stack({len(pairs)}, {', '.join(pairs)})"
        return tables[fact].selectExpr(f"{stack_expr} AS (dimension, reference)")

    return union_all(map(unpivot_fact, FACTS))
