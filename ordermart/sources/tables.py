"""Readers for the source tables, delivered as Parquet datasets in one directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import feed
from ordermart.schemas import SOURCE_SCHEMAS
from ordermart.session import configure
from ordermart.sources.files import HadoopFileSystem


class SourceTables:
    """Reads `<folder>/<table>.parquet`, a file or a directory, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of a source table."""
        return f"{self.folder}/{table_name}.parquet"

    @cached_property
    def exports(self) -> DataFrame:
        """The archive of JSON export files, one per row."""
        return self._read("order_exports")

    @cached_property
    def headers(self) -> DataFrame:
        """Flattened order headers, with no defaults applied."""
        return self._read("order_headers")

    @cached_property
    def lines(self) -> DataFrame:
        """Unpriced order lines; `line_id` is the order in which they were staged."""
        return self._read("order_lines")

    @cached_property
    def feed(self) -> DataFrame:
        """The daily feed of new and updated orders, with header columns named as in `headers`."""
        return read_feed(self.spark, self.path("order_feed"))

    @cached_property
    def legacy_facts(self) -> DataFrame:
        """The legacy fact table, which lacks discount, local revenue, currency and exchange rate."""
        return self._read("legacy_facts")

    @cached_property
    def legacy_customers(self) -> DataFrame:
        """The legacy customer dimension, whose validity periods may overlap or have gaps."""
        return self._read("legacy_customers")

    def _read(self, table_name: str) -> DataFrame:
        return _read_table(self.spark, table_name, self.path(table_name))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the order feed at `path` and flatten its headers."""
    return feed.flatten(_read_table(spark, "order_feed", path))


def _read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS[table_name]).parquet(
        HadoopFileSystem(spark).require(path)
    )
