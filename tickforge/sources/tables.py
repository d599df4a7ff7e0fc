"""Read the raw input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tickforge import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of a folder of Parquet tables, columns bound by name."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(root, name))
