"""Source table specifications that drive the readers, validation rules and writers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import StructType

from viatica.functions.values import ValueType


@dataclass(frozen=True)
class Field:
    """A source column, included in Silver only if it has a type."""

    name: str
    header: str
    type: ValueType | None = None
    required: bool = False
    non_negative: bool = False


@dataclass(frozen=True)
class DerivedColumn:
    """A Silver column computed from the typed source columns."""

    name: str
    sql_type: str
    compute: Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    """Specification of a source file and the Raw and Silver tables it populates.

    ``primary_key`` must be non-null and unique. ``unique_key`` must be unique unless any of its columns is null.
    ``parent`` defines a foreign key: it must have a row whose primary key matches this table's same-named columns.
    """

    entity: str
    file_name: str
    raw_table: str
    silver_table: str
    quarantine_table: str
    fields: tuple[Field, ...]
    control_column: str
    derived: tuple[DerivedColumn, ...] = ()
    primary_key: tuple[str, ...] = ()
    unique_key: tuple[str, ...] = ()
    parent: TableSpec | None = None
    identity: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def typed_fields(self) -> list[Field]:
        return [field for field in self.fields if field.type]

    @property
    def key(self) -> tuple[str, ...]:
        return self.primary_key or self.unique_key

    @property
    def foreign_key(self) -> tuple[str, ...]:
        return self.parent.primary_key if self.parent else ()

    @property
    def silver_types(self) -> dict[str, str]:
        """The SQL types of the source and derived Silver columns, by column name."""
        field_types = {field.name: field.type.sql_type for field in self.typed_fields}
        return field_types | {column.name: column.sql_type for column in self.derived}

    @property
    def silver_schema(self) -> StructType:
        """The schema of the stored Silver table, including any identity column."""
        types = ({self.identity: "bigint"} if self.identity else {}) | self.silver_types
        return StructType.fromDDL(
            ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
        )

    @property
    def quarantine_schema(self) -> StructType:
        columns = [f"{name} string" for name in self.columns]
        return StructType.fromDDL(", ".join([*columns, "stage int", "reasons string"]))

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]
