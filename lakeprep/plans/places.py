"""Cleaning and matching of location data: place names, provinces and coordinates."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.functions.parsing import parse_double, whole
from lakeprep.functions.text import (
    normalize_text,
    normalize_without_spaces,
    one_edit_keys,
)
from lakeprep.operators.cleaning import standardize, normalize_by_rules
from lakeprep.operators.components import roots_by_shared_key
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.joins import lookup, union_all
from lakeprep.operators.nearest import find_nearest_site
from lakeprep.operators.quantiles import value_counts, mode
from lakeprep.operators.windows import with_group_aggregates
from lakeprep.plans.inputs import read_cleaned, read_distinct, read_typed
from lakeprep.sources.scratch import materialize, reusable
from lakeprep.sources.zone import Zone

# Shorter names at edit distance 1 are more likely to be different towns than typos.
SHORTEST_LINKED_NAME = 5


def suggest_place_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Derive synonym rules that map each place spelling to its most frequent equivalent.

    Spellings are equivalent if they differ only in case, accents and spacing.
    """
    spellings_df = _count_spellings(spark, folder, retail.PLACE_KINDS)
    mappings_df = with_group_aggregates(
        spellings_df,
        ["kind", "folded"],
        canonical=mode(),
        canonical_count=F.max("frequency"),
    )
    return mappings_df.filter("value != canonical").selectExpr(
        "kind",
        "value AS spelling",
        "canonical",
        "frequency AS spelling_count",
        "canonical_count",
    )


def unify_cliente_places(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers using both the derived and the manually defined place synonyms.

    A manual rule takes precedence and applies to all equivalent spellings.
    """
    rules_df = reusable(suggest_place_synonyms(spark, folder))
    customers_df = read_distinct(spark, folder, "cliente")
    for kind, columns in retail.PLACE_KINDS.items():
        customers_df = normalize_by_rules(
            customers_df, columns["cliente"], rules_df.filter(rules_df.kind == kind)
        )
    for column in retail.CLIENTE.columns:
        for canonical, spellings in column.synonyms.items():
            is_synonym = normalize_text(column.raw_name).isin(
                *(normalize_text(F.lit(spelling)) for spelling in spellings)
            )
            canonicalized = F.when(is_synonym, canonical).otherwise(
                F.col(column.raw_name)
            )
            customers_df = customers_df.withColumn(column.raw_name, canonicalized)
    return standardize(customers_df, retail.CLIENTE).select(
        *retail.CLIENTE.cleaned_types
    )


def place_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster town names into connected components, using the most frequent name as canonical.

    Normalized names of at least five characters are linked if their Levenshtein distance is 1.
    """
    names_df = materialize(
        _count_spellings(spark, folder, ["localidad"])
        .groupBy(F.col("folded").alias("value"))
        .agg(F.sum("frequency").alias("frequency"))
    )
    node_keys_df = names_df.filter(F.length("value") >= SHORTEST_LINKED_NAME).select(
        F.col("value").alias("node"),
        F.explode(one_edit_keys(F.col("value"))).alias("key"),
    )
    roots_df = roots_by_shared_key(node_keys_df).toDF("value", "root")
    clustered_df = lookup(names_df, roots_df, ["value"]).withColumn(
        "root", F.coalesce("root", "value")
    )
    mappings_df = with_group_aggregates(
        clustered_df, ["root"], canonical=mode(), cluster_size=F.count("*")
    )
    return mappings_df.selectExpr(
        "value AS name", "frequency AS row_count", "canonical", "cluster_size"
    )


def fill_provincia_from_localidad(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing provinces with the most frequent province among customers in the same town.

    Town matching ignores case, accents and spacing. Existing provinces are never overwritten.
    """
    customers_df = read_cleaned(
        spark, folder, "cliente", "idcliente", "localidad", "provincia"
    )
    customers_df = customers_df.withColumn("town", normalize_text("localidad"))
    counts_df = value_counts(customers_df.dropna(subset="town"), ["town"], "provincia")
    modes_df = counts_df.groupBy("town").agg(mode().alias("usual"))
    return lookup(customers_df, modes_df, ["town"]).selectExpr(
        "idcliente",
        "localidad",
        "coalesce(provincia, usual) AS provincia",
        "provincia IS NULL AND usual IS NOT NULL AS is_filled",
    )


def match_empleado_to_sucursal(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each employee's branch id by joining on the normalized branch name.

    ``match_kind`` is ``exact`` for a unique match with an identical name, ``folded`` for one that
    needs normalization, ``none`` for no match and ``ambiguous`` for multiple matches.
    """
    return match_staff_to_branches(spark, folder, "idempleado")


def match_staff_to_branches(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Return the requested cleaned employee columns, followed by the branch match columns."""
    join_key = normalize_without_spaces("sucursal").alias("folded")
    staff_df = read_cleaned(spark, folder, "empleado", *columns, "sucursal").select(
        "*", join_key
    )
    branches_df = read_typed(
        spark, folder, "sucursal", "idsucursal", "sucursal"
    ).select("*", join_key)
    branches_df = branches_df.dropna(subset=["idsucursal", "folded"])
    candidates_df = branches_df.groupBy("folded").agg(
        F.count_distinct("idsucursal").cast("int").alias("candidates"),
        F.min("idsucursal").alias("idsucursal"),
    )
    exact_names_df = branches_df.select(
        "sucursal", F.lit(True).alias("is_exact")
    ).distinct()
    match_count = F.zeroifnull("candidates")
    match_kind = (
        F.when(match_count == 0, "none")
        .when(match_count > 1, "ambiguous")
        .when(F.col("is_exact"), "exact")
    )
    return lookup(
        lookup(staff_df, candidates_df, ["folded"]), exact_names_df, ["sucursal"]
    ).select(
        *columns,
        F.col("sucursal").alias("branch_name"),
        F.when(match_count == 1, F.col("idsucursal")).alias("idsucursal"),
        match_count.alias("candidate_count"),
        match_kind.otherwise("folded").alias("match_kind"),
    )


def repair_cliente_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Fix missing signs and swapped axes when that puts a customer within the country's bounds.

    ``status`` records the fix applied: ``ok`` (none needed), ``sign`` or ``swapped``. Points that
    are ``missing`` or remain ``outside`` the bounds get null coordinates.
    """
    customers_df = read_distinct(spark, folder, "cliente")
    points_df = customers_df.select(
        whole("id").alias("idcliente"),
        parse_double("x").alias("x"),
        parse_double("y").alias("y"),
    )
    x, y = F.col("x"), F.col("y")
    candidates = {
        "ok": (x, y),
        "sign": (-F.abs(x), -F.abs(y)),
        "swapped": (-F.abs(y), -F.abs(x)),
    }
    first_valid = F.coalesce(
        *(
            F.when(
                retail.COUNTRY.contains(lon, lat),
                F.struct(
                    F.lit(status).alias("status"), lon.alias("east"), lat.alias("north")
                ),
            )
            for status, (lon, lat) in candidates.items()
        )
    )
    failure_status = F.when(x.isNull() | y.isNull(), "missing").otherwise("outside")
    return points_df.withColumn("plausible", first_valid).select(
        "idcliente",
        F.coalesce("plausible.status", failure_status).alias("status"),
        F.col("plausible.east").alias("longitud"),
        F.col("plausible.north").alias("latitud"),
    )


def nearest_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest branch to each customer with valid coordinates, by great-circle distance.

    Customers and branches outside the country are excluded. Ties go to the smallest branch id.
    """
    customers_df = read_valid_coordinates(spark, folder, "cliente").toDF(
        "point_id", "longitude", "latitude"
    )
    branches_df = read_valid_coordinates(spark, folder, "sucursal").toDF(
        "site_id", "longitude", "latitude"
    )
    nearest_df = find_nearest_site(customers_df, branches_df, retail.COUNTRY)
    return nearest_df.toDF("idcliente", "idsucursal", "distance_km")


def read_valid_coordinates(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the id, ``longitud`` and ``latitud`` of rows with an id and in-country coordinates."""
    id_column = retail.TABLES[table].id_column
    points_df = drop_nulls(
        read_typed(spark, folder, table, id_column, "longitud", "latitud")
    )
    return points_df.filter(
        retail.COUNTRY.contains(F.col("longitud"), F.col("latitud"))
    )


def _count_spellings(
    spark: SparkSession, folder: str, kinds: Iterable[str]
) -> DataFrame:
    """Return each spelling's raw ``value``, normalized ``folded`` and ``frequency`` by ``kind``."""
    sources = [
        (kind, *source) for kind in kinds for source in retail.PLACE_KINDS[kind].items()
    ]
    raw_tables = Zone(spark, folder).read_all({table for _, table, _ in sources})
    spellings_df = union_all(
        raw_tables[table].select(
            F.lit(kind).alias("kind"), F.col(column).alias("value")
        )
        for kind, table, column in sources
    )
    return (
        value_counts(spellings_df, ["kind"])
        .withColumn("folded", normalize_text("value"))
        .dropna()
    )
