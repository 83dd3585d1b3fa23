"""Read the item history and the catalog over JDBC.

Access is read-only and item numbers are never sent to the database. Keys are matched in Spark, so
results do not depend on the database collation and vendor input cannot cause SQL injection.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwatch import schemas
from shelfwatch.errors import InputError


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC source table and its partitioning. All SQL fragments use the database's dialect.

    ``columns`` maps this library's column names to the database's, where they differ.
    ``split_by`` is an integer column or expression, ideally an indexed ID, whose range is split
    into ``connections`` partitions. Alternatively, ``predicates`` lists non-overlapping conditions,
    one per partition. One of the two is required, to avoid reading a whole table in a single task.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None
    connections: int = 8
    predicates: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.split_by and not self.predicates:
            raise InputError(f"table {self.name} needs split_by or predicates")


@dataclass(frozen=True)
class ItemDatabase:
    """Connection settings. ``options`` are Spark's JDBC options, such as user and password."""

    url: str = field(repr=False)
    history: DatabaseTable
    catalog: DatabaseTable
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_dict(cls, settings: Mapping) -> Self:
        """Build the settings from parsed JSON with the same field names."""
        tables = {
            name: DatabaseTable(**settings[name]) for name in ("history", "catalog")
        }
        return cls(**{**settings, **tables})

    def read_history(self, spark: SparkSession) -> DataFrame:
        df = self._read(spark, self.history, schemas.ITEM_HISTORY.names)
        return df.withColumn("process_date", col("process_date").cast(schemas.TIME))

    def read_catalog(self, spark: SparkSession) -> DataFrame:
        """Read the catalog, preserving the source type of ``catalog_date`` (string or date)."""
        return self._read(spark, self.catalog, schemas.ITEM_CATALOG.names)

    def _read(
        self, spark: SparkSession, table: DatabaseTable, columns: list[str]
    ) -> DataFrame:
        projection = ", ".join(
            f"{table.columns.get(name, name)} AS c{index}"
            for index, name in enumerate(columns)
        )
        if table.predicates:
            select_body = f"{projection}, whole.* FROM {table.name} whole"
            df = self._select(spark, select_body, predicates=list(table.predicates))
            return df.select(df.columns[: len(columns)]).toDF(*columns)

        bounds_sql = f"MIN({table.split_by}) AS low, MAX({table.split_by}) AS high FROM {table.name}"
        ((min_key, max_key),) = self._select(spark, bounds_sql).collect()
        df = self._select(
            spark,
            f"{projection}, {table.split_by} AS split_key FROM {table.name}",
            column="split_key",
            lowerBound=int(min_key or 0),
            upperBound=int(max_key or 0) + 1,
            numPartitions=table.connections,
        )
        return df.drop("split_key").toDF(*columns)

    def _select(
        self, spark: SparkSession, select_body: str, **partitioning: object
    ) -> DataFrame:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        query = f"(SELECT {select_body}) selected"
        return spark.read.jdbc(self.url, query, properties=options, **partitioning)
