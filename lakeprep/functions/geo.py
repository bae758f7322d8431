"""Geospatial expressions for longitude and latitude coordinates in degrees."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """A longitude and latitude range with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, longitude: Column, latitude: Column) -> Column:
        return longitude.between(self.west, self.east) & latitude.between(
            self.south, self.north
        )

    def grid_cell(
        self, longitude: Column, latitude: Column, grid_size: int
    ) -> tuple[Column, Column]:
        """Return a point's zero-based (column, row) in a ``grid_size`` by ``grid_size`` grid.

        Points outside the bounding box are clamped to the edge cells.
        """

        def cell_index(value: Column, low: float, high: float) -> Column:
            unclamped = F.floor((value - low) * (grid_size / (high - low)))
            return F.least(F.greatest(unclamped, F.lit(0)), F.lit(grid_size - 1))

        return cell_index(longitude, self.west, self.east), cell_index(
            latitude, self.south, self.north
        )


def unit_vector(longitude: Column, latitude: Column) -> Column:
    """Convert coordinates to a point on the unit sphere, as a struct of ``x``, ``y`` and ``z``."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def chord(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between unit vectors; it sorts like great-circle distance."""
    deltas = [f"({left_col}.{axis} - {right_col}.{axis})" for axis in "xyz"]
    return F.sqrt(F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas)))


def chord_to_km(length: Column) -> Column:
    """Convert a chord length on the unit sphere to great-circle distance on Earth, in km."""
    return F.asin(F.when(length > 2, 1.0).otherwise(length / 2)) * (2 * EARTH_RADIUS_KM)
