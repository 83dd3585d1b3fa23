"""Load the input tables from a directory of Parquet datasets."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch import schemas
from shelfwatch.errors import InputError
from shelfwatch.history.state import ITEM_STATE
from shelfwatch.sources.database import ItemDatabase
from shelfwatch.sources.folders import read_routing_files
from shelfwatch.storage.datasets import Dataset


@dataclass
class Tables:
    """Lazily loads ``<data_dir>/<table>.parquet`` and validates that required columns are present.

    If set, ``database`` supplies the history and catalog instead, and ``config_dir`` supplies the
    routing configs as JSON files. ``state_dir`` is the output directory of ``follow_item_state``.
    """

    spark: SparkSession
    data_dir: str
    database: ItemDatabase | None = None
    config_dir: str | None = None
    state_dir: str | None = None

    @cached_property
    def feed(self) -> DataFrame:
        return self._read("vendor_feed", schemas.VENDOR_FEED)

    @cached_property
    def history(self) -> DataFrame:
        if self.database:
            return self.database.read_history(self.spark)
        return self._read("item_history", schemas.ITEM_HISTORY)

    @cached_property
    def item_states(self) -> DataFrame:
        dataset = Dataset(self.spark, self.state_dir)
        if not dataset.exists():
            raise InputError(f"there are no item states in {self.state_dir}")
        return dataset.read(ITEM_STATE)

    @cached_property
    def catalog(self) -> DataFrame:
        if self.database:
            return self.database.read_catalog(self.spark)
        return self._read("item_catalog", schemas.ITEM_CATALOG)

    @cached_property
    def messages(self) -> DataFrame:
        return self._read("mail_messages", schemas.MAIL_MESSAGES)

    @cached_property
    def attachments(self) -> DataFrame:
        return self._read("mail_attachments", schemas.MAIL_ATTACHMENTS)

    @cached_property
    def workbook_files(self) -> DataFrame:
        return self._read("workbook_files", schemas.WORKBOOK_FILES)

    @cached_property
    def stores(self) -> DataFrame:
        return self._read("stores", schemas.STORES)

    @cached_property
    def routing_configs(self) -> DataFrame:
        if self.config_dir:
            return read_routing_files(self.spark, self.config_dir)
        return self._read("routing_configs", schemas.ROUTING_CONFIGS)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        # Reading with an explicit schema would silently fill missing columns with nulls.
        df = self.spark.read.parquet(f"{self.data_dir}/{table_name}.parquet")
        return schemas.require_columns(df, schema.names, table_name)
