"""Table definitions: schemas, keys and change-tracking timestamps."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.functions.ids import cast_id_strict
from tidemark.functions.time import changed_between, timestamp_between

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when stored or supplied columns do not match a table's declared schema."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A named table and its schema.

    ``key`` is the column that upserts match on; a table without one is append-only.
    ``tracking`` lists internal metadata columns that are stored with each row but hidden from readers.
    """

    name: str
    schema: StructType
    key: str | None = None
    tracking: StructType = field(default_factory=StructType)

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def tracked_schema(self) -> StructType:
        return StructType([*self.schema, *self.tracking])

    def require_columns(self, column_names: Iterable[str]) -> None:
        """Raise ``SchemaError`` if a declared column is missing from ``column_names``."""
        missing_columns = set(self.names).difference(column_names)
        if missing_columns:
            raise SchemaError(
                f"{self.name} lacks the declared columns {sorted(missing_columns)}"
            )

    def as_declared(self, df: DataFrame) -> DataFrame:
        """Select the declared columns of ``df`` and cast them to their declared types. A non-integer id fails the job."""
        self.require_columns(df.columns)

        def cast_column(target_field: StructField) -> Column | str:
            actual_type = df.schema[target_field.name].dataType
            if actual_type == target_field.dataType:
                return target_field.name
            if target_field.dataType == LONG and not isinstance(
                actual_type, IntegralType
            ):
                return cast_id_strict(target_field.name).alias(target_field.name)
            return F.col(target_field.name).cast(target_field.dataType)

        return df.select(*map(cast_column, self.schema))

    def schema_for(self, column_names: Iterable[str]) -> StructType:
        """Return the declared schema for the given columns. Raise ``SchemaError`` if any is unknown."""
        column_names = set(column_names)
        unknown_columns = column_names.difference(self.tracked_schema.names)
        if unknown_columns:
            raise SchemaError(f"{self.name} has no columns {sorted(unknown_columns)}")
        return StructType(
            [column for column in self.tracked_schema if column.name in column_names]
        )


@dataclass(frozen=True, kw_only=True)
class TimestampedTable(Table):
    """A source table with a creation timestamp and, if its rows are mutable, a last-updated timestamp.

    If ``keeps_states`` is set, the source retains history: one row per revision of a record, not just the latest.
    """

    created: str
    updated: str | None = None
    keeps_states: bool = False

    def stamp(self) -> Column:
        """Return the row's change timestamp: its update time, falling back to its creation time."""
        return (
            F.coalesce(self.updated, self.created)
            if self.updated
            else F.col(self.created)
        )

    def changed(self, after: datetime | None, until: datetime | None = None) -> Column:
        """Return a predicate for rows whose change timestamp is in ``(after, until]``. None means unbounded."""
        if self.updated:
            return changed_between(self.updated, self.created, after, until)
        return timestamp_between(self.created, after, until)

    def existed_at(self, as_of: datetime) -> Column:
        """Return a predicate for rows that already existed in the source at ``as_of``."""
        if self.keeps_states:
            return self.changed(None, as_of)
        return timestamp_between(self.created, None, as_of)
