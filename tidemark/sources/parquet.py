"""Source for a landing directory with one Parquet file, or one directory of Parquet files, per table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructField, StructType

from tidemark.files import Folder
from tidemark.limits import LOOKUP_BYTES
from tidemark.sources.store import NameMapping, Store
from tidemark.tables import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    SchemaError,
    Table,
)

# By default, a file stream ignores late files whose timestamp is more than a week older than the newest file's.
UNLIMITED_FILE_AGE = "36500d"

# One sentinel per type that never occurs in source data and falls outside every file's min/max statistics.
MISSING_COLUMN_SENTINELS = {
    DATE: "DATE '9999-12-17'",
    DOUBLE: "-1.7976931348623E308D",
    INT: "-2147483629",
    LONG: "-9223372036854775783L",
    TEXT: "'\U0010fffd\U0010fffd'",
    TIMESTAMP: "TIMESTAMP_NTZ '9999-12-31 23:59:59.999983'",
}


class ParquetFolder(Store):
    """Reads tables from ``<root>/<table>.parquet``.

    ``files_per_batch`` splits a stream's backlog across micro-batches; every file is still read. When several
    systems share a landing directory, ``tables`` lists the tables that belong to this store; others are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        files_per_batch: int | None = None,
        tables: Collection[str] | None = None,
        table_names: NameMapping | None = None,
        column_names: Mapping[str, NameMapping] | None = None,
    ):
        super().__init__(spark, table_names, column_names)
        self._folder = Folder(spark, root)
        self._files_per_batch = files_per_batch
        self._tables = tables
        self._passed: dict[str, tuple] = {}

    def holds(self, table: Table) -> bool:
        return self._owns(table) and self._folder.exists(self._entry(table))

    def read(self, table: Table) -> DataFrame:
        reader = self.spark.read.schema(self.own_table(table).schema)
        return self._with_declared_names(
            table, reader.parquet(self._folder.url(self._entry(table)))
        )

    def check(self, table: Table) -> None:
        """Compare every file with the declared schema, under which a missing column would read as nulls.

        That takes Spark jobs, so a table that has passed is checked again only once its files have changed.
        """
        path = self._entry(table)
        physical_table = self.own_table(table)
        super().check(table)
        file_state = self._folder.state(path)
        if self._passed.get(table.name) == file_state:
            return
        actual_schema = self.spark.read.parquet(self._folder.url(path)).schema
        physical_table.require_columns(actual_schema.names)
        for field in physical_table.schema:
            actual_type = actual_schema[field.name].dataType
            if field.dataType == LONG and not isinstance(actual_type, IntegralType):
                raise SchemaError(
                    f"{physical_table.name}.{field.name} is {actual_type.simpleString()}, not a 64-bit integer"
                )
        if self._folder.is_folder(path):
            _require_columns_in_every_file(
                self.spark, self._folder.url(path), physical_table
            )
        self._passed[table.name] = file_state

    def is_small(self, table: Table) -> bool:
        return self._folder.size(self._entry(table)) <= LOOKUP_BYTES.value(self.spark)

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(self.own_table(table).schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        # A file stream requires a directory or a glob pattern, so a single file is passed as a glob.
        path = self._entry(table)
        df = reader.parquet(
            self._folder.url(path if self._folder.is_folder(path) else f"{{{path}}}")
        )
        return self._with_declared_names(table, df)

    def _owns(self, table: Table) -> bool:
        return self._tables is None or table.name in self._tables

    def _entry(self, table: Table) -> str:
        if not self._owns(table):
            raise SchemaError(f"{table.name} is not among the tables of this store")
        return f"{self.own_name(table)}.parquet"

    def _with_declared_names(self, table: Table, df: DataFrame) -> DataFrame:
        return df.toDF(*table.names) if table.name in self.column_names else df


def _require_columns_in_every_file(spark: SparkSession, url: str, table: Table) -> None:
    """Raise ``SchemaError`` if any file is missing a declared column. The check runs on the executors.

    Spark fills a missing column with its schema default, so this sets sentinel defaults and filters for them. Valid
    files are pruned by their statistics and cost only a footer read. Booleans have no spare value for a sentinel,
    so their true values are counted under both defaults; the counts match only if no file is missing the column.
    """

    def read_with_defaults(defaults: Mapping[str, str]) -> DataFrame:
        fields = [
            StructField(
                name, table.schema[name].dataType, metadata={"EXISTS_DEFAULT": value}
            )
            for name, value in defaults.items()
        ]
        return spark.read.schema(StructType(fields)).parquet(url)

    sentinels = {
        column.name: MISSING_COLUMN_SENTINELS[column.dataType]
        for column in table.schema
        if column.dataType != BOOLEAN
    }
    missing_exprs = [f"`{name}` = {value}" for name, value in sentinels.items()]
    invalid_row = (
        read_with_defaults(sentinels)
        .filter(" OR ".join(missing_exprs))
        .selectExpr("_metadata.file_name", *missing_exprs)
        .first()
    )
    if invalid_row:
        missing_cols = [
            name
            for name, is_missing in zip(sentinels, invalid_row[1:], strict=True)
            if is_missing
        ]
        raise SchemaError(
            f"{table.name} lacks the declared columns {missing_cols} in {invalid_row[0]}"
        )
    for bool_col in [name for name in table.names if name not in sentinels]:
        if (
            read_with_defaults({bool_col: "true"}).filter(f"`{bool_col}`").count()
            != read_with_defaults({bool_col: "false"}).filter(f"`{bool_col}`").count()
        ):
            raise SchemaError(
                f"{table.name} lacks the declared columns {[bool_col]} in some of its files"
            )
