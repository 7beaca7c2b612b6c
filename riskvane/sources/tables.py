"""Read input tables stored as `<name>.parquet` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskvane.schemas import INPUT_TABLES


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_feeds(spark: SparkSession, table_name: str, *paths: str) -> DataFrame:
    """Read multiple feeds of one input table in a single scan, without deduplicating."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(*paths)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_feeds(spark, table_name, table_path(data_dir, table_name))
