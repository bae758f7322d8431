"""k-means clustering of geographic points, using Euclidean distance in degrees.

Points are first aggregated into a coarse grid of bounded size. Random restarts on that grid are
cheap and avoid the poor local optimum that a single run may reach. The best centres are then
refined on the full dataset, which takes only a pass or two from such a close initialization.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.geo import BoundingBox

GRID_SIZE = 128
NUM_RESTARTS = 10
ITERATIONS_PER_RESTART = 100
MAX_REFINE_ITERATIONS = 200
# Convergence threshold: maximum distance from a centre to the mean of its zone, in degrees.
TOLERANCE = 0.02


def cluster_points(
    points_df: DataFrame, num_zones: int, region: BoundingBox, seed: int = 0
) -> DataFrame:
    """Add ``zone``, ``centre_longitude`` and ``centre_latitude`` to non-null points.

    Each point is assigned to its nearest centre. No zone is empty, and there are fewer than
    ``num_zones`` only if there are fewer distinct points.
    """
    centres = _refine_centres(
        points_df, _initial_centres(points_df, num_zones, region, seed), num_zones
    )
    return points_df.withColumn("nearest", _nearest_centre(centres)).select(
        *points_df.columns,
        "nearest.zone",
        "nearest.centre_longitude",
        "nearest.centre_latitude",
    )


def _initial_centres(
    points_df: DataFrame, num_zones: int, region: BoundingBox, seed: int
) -> np.ndarray:
    cell = region.grid_cell(F.col("longitude"), F.col("latitude"), GRID_SIZE)
    grid = (
        points_df.groupBy(*cell)
        .agg(F.avg("longitude"), F.avg("latitude"), F.count("*"))
        .collect()
    )
    if not grid:
        return np.zeros((1, 2))
    summary = np.array(sorted(grid))
    rng = np.random.default_rng(seed)
    cells, weights = summary[:, 2:4], summary[:, 4]
    trials = (
        _weighted_kmeans(cells, weights, num_zones, rng) for _ in range(NUM_RESTARTS)
    )
    return min(trials, key=lambda trial: trial[0])[1]


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_zones: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm from one k-means++ initialization and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, 2)), weights
    while len(centres) < num_zones and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)

    for _ in range(ITERATIONS_PER_RESTART):
        assignments = squared_distances(centres).argmin(axis=1)
        masks = [assignments == zone for zone in np.unique(assignments)]
        means = np.array(
            [np.average(cells[m], axis=0, weights=weights[m]) for m in masks]
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return weights @ squared_distances(centres).min(axis=1), centres


def _refine_centres(
    points_df: DataFrame, centres: np.ndarray, num_zones: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points, seeding any missing zone with the farthest point."""
    for _ in range(MAX_REFINE_ITERATIONS):
        zone_stats = (
            points_df.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.zone")
            .agg(
                F.array(F.avg("longitude"), F.avg("latitude")).alias("mean"),
                F.max(F.struct("nearest.distance", "longitude", "latitude")).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        if not zone_stats:
            return centres
        means = np.array([row.mean for row in sorted(zone_stats)])
        distance, *farthest = max(row.farthest for row in zone_stats)
        if len(means) < num_zones and distance > 0:
            centres = np.vstack(
                [centres[sorted(row.zone for row in zone_stats)], farthest]
            )
        elif len(means) < len(centres):
            centres = centres[sorted(row.zone for row in zone_stats)]
        elif np.linalg.norm(means - centres, axis=1).max() > TOLERANCE:
            centres = means
        else:
            return centres
    raise RuntimeError(f"the zones did not settle in {MAX_REFINE_ITERATIONS} passes")


def _nearest_centre(centres: np.ndarray) -> Column:
    candidates = (
        f"struct(pow(longitude - {x!r}D, 2) + pow(latitude - {y!r}D, 2) AS distance, "
        f"{zone} AS zone, {x!r}D AS centre_longitude, {y!r}D AS centre_latitude)"
        for zone, (x, y) in enumerate(centres.tolist())
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
