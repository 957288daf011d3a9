"""CSV exports and scans under declared schemas.

Timestamps are written with six fractional digits so that a scan loses
nothing; columns are never inferred on the way back in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.frames import union_all

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SAMPLE_ROWS = 250
FILE_ROWS = 1_000_000


def _writer(df: DataFrame):
    # Keep surrounding spaces of text values: the raw feed's text is data.
    # Text may hold line breaks, so a file is read by one task: bound its rows.
    return (df.write.mode("overwrite").option("header", True).option("maxRecordsPerFile", FILE_ROWS)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT))


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def csv_scan(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<folder>/<name>.csv`` with a header under ``schema``; absent gives no rows."""
    try:
        return (spark.read.schema(schema).option("header", True).option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .option("timestampNTZFormat", TIMESTAMP_FORMAT)
                .option("mode", "FAILFAST").csv(csv_path(folder, name)))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _row_counts(spark: SparkSession, counted: dict[str, DataFrame], column: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(column), "row_count") for name, df in counted.items()]
    return union_all(parts)


def csv_export(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write one CSV folder per table (overwriting) and count the rows read back."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        _writer(df).csv(csv_path(folder, name))
    back = {name: csv_scan(spark, folder, name, df.schema) for name, df in tables.items()}
    return _row_counts(spark, back, "table_name")


def sample_export(tables: dict[str, DataFrame], folder: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """Write each table's first ``n`` rows by its first column as ``<name>_sample``.

    The sort and limit plan as a top-k, so only n rows per task move.
    """
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        sample = df.orderBy(F.col(df.columns[0])).limit(n).coalesce(1)
        _writer(sample).csv(csv_path(folder, f"{name}_sample"))
    back = {name: csv_scan(spark, folder, f"{name}_sample", df.schema) for name, df in tables.items()}
    return _row_counts(spark, back, "table_name")

