"""Plain Parquet tables of a data folder (zones, manifest, CSV lines)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
