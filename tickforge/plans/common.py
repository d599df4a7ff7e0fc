"""Shared loading steps of the table-level jobs."""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tickforge.sources.bars import clean_bars
from tickforge.sources.tables import read_table

AS_OF = "2026-12-31"
REPORT_DATE = "2027-01-01"


def dataset_key(root: str) -> str:
    """A short stable name for a folder of input tables, used to keep per-dataset stores apart."""
    full = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return hashlib.sha1(full.encode()).hexdigest()[:12]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean current bars of the folder's raw bar feed."""
    return clean_bars(read_table(spark, root, "daily_bars"))
