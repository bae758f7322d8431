"""Declarative table specifications.

A single spec drives a table's ingestion, cleaning, validation and warehouse definition, which
keeps all four consistent.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from lakeprep.functions.names import quoted

TARGET_TYPES = ("bigint", "int", "float", "date", "string")


class MissingColumnError(ValueError):
    """Raised when a table is missing a column required by its spec."""


@dataclass(frozen=True)
class ColumnSpec:
    """Cleaning and publishing rules for a raw string column.

    Attributes:
        raw_name: Lowercase column name in source files and in the raw zone.
        type: Target data type. If ``None``, the column remains a string, is dropped when it has
            no values, and is never published.
        rename: Name in the cleaned zone, if different from the raw name.
        width: Width of a string column in the warehouse.
        decimal_comma: Whether a comma is accepted as the decimal separator.
        synonyms: Mapping from each canonical value to its exact-match variants.
        publish_as: Name in the warehouse, if different from the cleaned name.
        publish_type: Type in the warehouse, if different from the target type.
    """

    raw_name: str
    type: str | None = "string"
    rename: str | None = None
    width: int | None = None
    decimal_comma: bool = False
    synonyms: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    publish_as: str | None = None
    publish_type: str | None = None

    def __post_init__(self) -> None:
        if self.type is not None and self.type not in TARGET_TYPES:
            raise ValueError(
                f"{self.raw_name}: type {self.type!r} is not one of {TARGET_TYPES}"
            )

    @property
    def name(self) -> str:
        return self.rename or self.raw_name

    @property
    def warehouse_name(self) -> str:
        return self.publish_as or self.name

    @property
    def warehouse_type(self) -> str | None:
        return self.publish_type or self.type


@dataclass(frozen=True)
class RepairSpec:
    """Measures whose outliers and missing values are imputed from other rows in the same segment.

    Attributes:
        segment: Cleaned name of the column that groups comparable rows.
        places: Mapping from each measure to the decimal places used to round its imputed mean.
    """

    segment: str
    places: Mapping[str, int]


@dataclass(frozen=True)
class TableSpec:
    """Cleaning and publishing rules for a table.

    Attributes:
        name: Table name in the raw and cleaned zones.
        columns: Raw columns in schema order; the first is the table's ID column.
        blank_to_null: Whether a value of exactly one space is treated as null.
        repair: Measures to impute, if any.
        publish_as: Name in the warehouse, if different from ``name``.
        partition_by: Partition column of the warehouse table, if any.
        told_apart_by: Raw columns that form a composite key with the ID when distinct entities
            share an ID.
    """

    name: str
    columns: tuple[ColumnSpec, ...] = ()
    blank_to_null: bool = False
    repair: RepairSpec | None = None
    publish_as: str | None = None
    partition_by: str | None = None
    told_apart_by: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.columns[0].name

    @property
    def raw_names(self) -> list[str]:
        return [column.raw_name for column in self.columns]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{quoted(name)} string" for name in self.raw_names)

    @property
    def typed_columns(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.type]

    @property
    def cleaned_types(self) -> dict[str, str]:
        return {column.name: column.type for column in self.typed_columns}

    @property
    def warehouse_name(self) -> str:
        return self.publish_as or self.name


@dataclass(frozen=True)
class OutlierCheck:
    """Raw columns of a table to check for outliers, grouped by ``segment``."""

    table: str
    segment: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a raw fact table column to a raw dimension table column."""

    table: str
    column: str
    dimension: str
    dimension_column: str
