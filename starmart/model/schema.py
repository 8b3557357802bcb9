"""Data types, classes and helpers for defining table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
TEXT = StringType()
MONEY = DecimalType(14, 2)
QUANTITY = DecimalType(12, 3)
PERCENT = DecimalType(5, 2)
FRACTION = DecimalType(5, 4)
MONEY_TOTAL = DecimalType(24, 2)
QUANTITY_TOTAL = DecimalType(22, 3)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. A null can only violate ``required``."""

    name: str
    type: DataType
    required: bool = False
    default: int | str | None = None
    max_bytes: int | None = None
    above: int | None = None
    at_least: int | None = None
    at_most: int | None = None
    allowed: tuple[int | str, ...] = ()
    unique: bool = False
    parent: str | None = None

    @property
    def has_range(self) -> bool:
        return any(
            bound is not None for bound in (self.above, self.at_least, self.at_most)
        )


@dataclass(frozen=True)
class Table:
    """A table definition. The primary key, if any, is the first field.

    ``stamps`` are audit columns that record when or from where a row was loaded. They are stored
    alongside ``fields`` but have no constraints and are excluded from profiling.
    """

    name: str
    fields: tuple[Field, ...]
    stamps: tuple[Field, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.stamps

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.type) for f in self.stored_fields])


def id_field(name: str, parent: str | None = None) -> Field:
    """Define a required id field, which is a foreign key to ``parent`` if given."""
    return Field(name, ID, required=True, parent=parent)


def text(name: str, max_bytes: int, **constraints) -> Field:
    """Define a string field of at most ``max_bytes`` UTF-8 bytes."""
    return Field(name, TEXT, max_bytes=max_bytes, **constraints)


def flag(name: str, **constraints) -> Field:
    """Define an integer field restricted to 0 or 1."""
    return Field(name, INT, allowed=(0, 1), **constraints)
