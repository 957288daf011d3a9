"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` under its declared schema.

    A file whose column types differ from the declared schema fails the read
    instead of being coerced; columns are never inferred.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
