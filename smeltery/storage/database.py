"""Relational database access over JDBC."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import ClassVar

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.settings import SERVING_CONNECTIONS, MissingSettingError

_SETTINGS_PREFIX = "spark.smeltery.serving"
URL_SETTING = f"{_SETTINGS_PREFIX}.url"

_ROWS_PER_INSERT = 10_000


class UnsupportedValuesError(ValueError):
    """Raised when the database cannot store values losslessly."""


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


class Transaction:
    """Executes SQL statements within a single database transaction."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as statement:
            return statement.executeLargeUpdate(sql)

    def value(self, sql: str) -> object:
        """Execute a query and return the first column of the first row, or None if there are no rows."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            return result_set.getObject(1) if result_set.next() else None

    def lock(self, table: str) -> None:
        """Lock the table against other writers until the transaction ends. This also avoids row-level locking."""
        self.execute(f'LOCK TABLE "{table}" IN EXCLUSIVE MODE')

    def create_if_missing(
        self,
        table: str,
        column_types: Mapping[str, str],
        primary_key: Sequence[str] = (),
    ) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        metadata = self._connection.getMetaData()
        with closing(
            metadata.getTables(None, self._connection.getSchema(), table, None)
        ) as result_set:
            if result_set.next():
                return False
        column_defs = [
            f'"{name}" {sql_type}' for name, sql_type in column_types.items()
        ]
        constraints = (
            [f"PRIMARY KEY ({quote_identifiers(primary_key)})"] if primary_key else []
        )
        self.execute(
            f'CREATE TABLE "{table}" ({", ".join([*column_defs, *constraints])})'
        )
        return True


@dataclass(frozen=True)
class Database:
    """A JDBC database client.

    `properties` holds JDBC connection properties such as `user`. `connections` caps the connections used per load.
    """

    # Maps Spark types to PostgreSQL column types.
    SQL_TYPES: ClassVar[Mapping[str, str]] = {
        "string": "TEXT",
        "int": "INTEGER",
        "bigint": "BIGINT",
        "double": "DOUBLE PRECISION",
        "date": "DATE",
        "timestamp": "TIMESTAMP WITH TIME ZONE",
    }

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = SERVING_CONNECTIONS.default

    @classmethod
    def named_by(cls, spark: SparkSession) -> Database:
        """Create a client from the JDBC URL and credentials in the Spark conf."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise MissingSettingError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        credentials = {
            name: spark.conf.get(f"{_SETTINGS_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        properties = {name: value for name, value in credentials.items() if value}
        return cls(spark, url, properties, SERVING_CONNECTIONS.of(spark))

    def is_unfit(self, column: Column, dtype: str) -> Column:
        """Return a predicate matching values of Spark type `dtype` that the database would reject or alter."""
        return (
            column.contains("\0") | ~F.is_valid_utf8(column)
            if dtype == "string"
            else F.lit(False)
        )

    def check(self, table: str, df: DataFrame) -> int:
        """Return the row count, or raise `UnsupportedValuesError` if any value cannot be stored losslessly."""
        unsupported_aggs = (
            F.count_if(self.is_unfit(F.col(name), dtype)) for name, dtype in df.dtypes
        )
        row_count, *counts = df.agg(F.count("*"), *unsupported_aggs).first()
        if violations := [
            f"{count} in {table}.{name}"
            for name, count in zip(df.columns, counts)
            if count
        ]:
            raise UnsupportedValuesError(
                f"the database cannot hold some values unchanged: {', '.join(violations)}"
            )
        return row_count

    def column_types(self, schema: StructType) -> dict[str, str]:
        return {
            column.name: self.SQL_TYPES[column.dataType.simpleString()]
            for column in schema
        }

    def loadable_types(
        self, schema: StructType, non_null_columns: Sequence[str] = ()
    ) -> dict[str, str]:
        """Return the SQL column types for a table that `load` can write to."""
        return self.column_types(schema)

    def connect(self) -> JavaObject:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        with closing(self.connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def load(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table using parallel batch inserts from the executors."""
        writer = df.write.options(
            batchsize=_ROWS_PER_INSERT, numPartitions=self.connections
        )
        writer.jdbc(self.url, f'"{table}"', "append", dict(self.properties))

    def read(self, table: str) -> DataFrame:
        """Read a small table, such as a report, over a single connection."""
        return self.spark.read.jdbc(
            self.url, f'"{table}"', properties=dict(self.properties)
        )
