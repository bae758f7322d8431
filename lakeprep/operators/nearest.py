"""Exact nearest-neighbour search on the sphere without a cross join or broadcasting either input.

Points are indexed by a hierarchical grid whose cells split into 8 by 8 sub-cells at each level.
Each cell keeps only the candidate sites that could be nearest to one of its points, and its
sub-cells inherit them. A cell becomes a leaf once it has few points or few candidates. Only dense
areas are subdivided, and there is no maximum search radius, so remote points are still matched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.geo import BoundingBox, chord, chord_to_km, unit_vector
from lakeprep.operators.joins import lookup, union_all
from lakeprep.sources.scratch import materialize, working_tables

BITS_PER_LEVEL = 3
SUB_CELLS = 4**BITS_PER_LEVEL
NUM_LEVELS = 10
CANDIDATE_THRESHOLD = 48

# Up to this level there are at most 4,096 cells, too few join keys to spread evenly across tasks.
MAX_BROADCAST_LEVEL = 2

# Floating-point tolerance for pruning candidates; a few micrometres on the Earth's surface.
DISTANCE_EPSILON = 1e-12


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    region: BoundingBox,
    few: int = CANDIDATE_THRESHOLD,
) -> DataFrame:
    """Return the nearest ``site_id`` and its ``distance_km`` for each ``point_id``.

    Both inputs need a non-null id, ``longitude`` and ``latitude``. If an id has several positions,
    the closest is used. Ties resolve to the smallest ``site_id``. Both result columns are null if
    there are no sites. The grid spans ``region``; points outside it are still matched, but more
    slowly. Cells with at most ``few`` points or candidate sites are not subdivided.
    """
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    grid_col, grid_row = region.grid_cell(
        longitude, latitude, 1 << BITS_PER_LEVEL * NUM_LEVELS
    )
    position = unit_vector(longitude, latitude)
    points = materialize(
        points.select(
            "point_id",
            position.alias("point"),
            grid_col.alias("column"),
            grid_row.alias("row"),
        )
    )
    coarsest_cells = F.expr(f"sequence({SUB_CELLS}L, {2 * SUB_CELLS - 1}L)")
    candidates = (
        sites.groupBy("longitude", "latitude")
        .agg(F.min("site_id").alias("site_id"))
        .select(
            F.explode(coarsest_cells).alias("cell"), "site_id", position.alias("site")
        )
    )

    leaf_dfs = []
    for level in range(1, NUM_LEVELS + 1):
        cells = _occupied_cells(points, level)
        cells = F.broadcast(cells) if level <= MAX_BROADCAST_LEVEL else cells
        pruned = _prune_candidates(candidates, cells, few)
        is_leaf = F.col("is_settled") | F.lit(level == NUM_LEVELS)
        leaf_dfs.append(pruned.filter(is_leaf))
        candidates = pruned.filter(~is_leaf).drop("is_settled")
        if candidates.isEmpty():
            break

    cells = F.explode(
        F.array(*(_cell_id(level + 1) for level in range(len(leaf_dfs))))
    ).alias("cell")
    joined = lookup(
        points.select("point_id", "point", cells), union_all(leaf_dfs), ["cell"]
    )
    sort_key = F.when(
        F.isnotnull("site"), F.struct(chord("point", "site").alias("chord"), "site_id")
    )
    nearest = joined.groupBy("point_id").agg(F.min(sort_key).alias("best"))
    distance = chord_to_km(F.col("best.chord"))
    return nearest.select("point_id", "best.site_id", distance.alias("distance_km"))


def _cell_id(level: int) -> Column:
    """Encode a point's cell id as a leading 1 bit plus the high bits of its grid column and row."""
    prefix_bits = BITS_PER_LEVEL * level
    shift_bits = BITS_PER_LEVEL * (NUM_LEVELS - level)
    return F.expr(
        f"{1 << 2 * prefix_bits}L + shiftleft(shiftright(column, {shift_bits}), {prefix_bits})"
        f" + shiftright(row, {shift_bits})"
    )


def _occupied_cells(points: DataFrame, level: int) -> DataFrame:
    """Return each non-empty cell with its ``parent``, ``points`` count, ``centre`` and ``width``.

    ``centre`` and ``width`` are the midpoint and diagonal of the points' bounding box. Top-level
    cells start with all sites as candidates and are their own parents.
    """

    def build_vector(template: str) -> Column:
        return F.struct(
            *(F.expr(template.format(axis=axis)).alias(axis) for axis in "xyz")
        )

    parent = _cell_id(max(level - 1, 1))
    extents = points.groupBy(parent.alias("parent"), _cell_id(level).alias("cell")).agg(
        F.count("*").alias("points"),
        build_vector("min(point.{axis})").alias("low"),
        build_vector("max(point.{axis})").alias("high"),
    )
    centre = build_vector("(low.{axis} + high.{axis}) / 2").alias("centre")
    return extents.select(
        "parent", "cell", "points", centre, chord("low", "high").alias("width")
    )


def _prune_candidates(candidates: DataFrame, cells: DataFrame, few: int) -> DataFrame:
    """Propagate each cell's sites to its sub-cells (up to 64), pruning any that cannot be nearest.

    Every point is within half the cell's width of its centre. A site whose distance to the centre
    exceeds the closest site's by more than that width is therefore farther from every point.
    """
    joined = lookup(candidates.withColumnRenamed("cell", "parent"), cells, ["parent"])
    distances = joined.dropna(subset="cell").withColumn(
        "distance", chord("centre", "site")
    )
    is_leaf = F.expr(f"least(points, sites) <= {few} OR width = 0 AS is_settled")
    with working_tables(cells.sparkSession) as materialize_temp:
        distances = materialize_temp(distances.drop("parent", "centre"))
        min_distances = distances.groupBy("cell").agg(
            F.min("distance").alias("closest")
        )
        is_candidate = (
            F.col("distance") <= F.col("closest") + F.col("width") + DISTANCE_EPSILON
        )
        pruned = materialize_temp(
            lookup(distances, min_distances, ["cell"]).filter(is_candidate)
        )
        with_counts = lookup(
            pruned, pruned.groupBy("cell").agg(F.count("*").alias("sites")), ["cell"]
        )
        return materialize(with_counts.select("cell", "site_id", "site", is_leaf))
