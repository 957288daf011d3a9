"""Ingest raw reading files under the declared schema and write the typed table."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.operators.cleaning import clean_readings
from meterlake.schemas import READING, RAW_READING


class SchemaMismatch(ValueError):
    """A reading file's columns differ from the declared raw schema."""


def check_columns(found: T.StructType, declared: T.StructType) -> None:
    want = [(f.name, f.dataType) for f in declared.fields]
    got = [(f.name, f.dataType) for f in found.fields]
    if sorted(want, key=str) != sorted(got, key=str):
        raise SchemaMismatch(f"expected columns {want}, found {got}")


def check_files(spark: SparkSession, source: str, declared: T.StructType) -> None:
    """Fail unless every file at ``source`` has exactly the declared columns.

    Tasks read all footers and merge them, which shows columns that are too many or of another
    type.  A column that a file lacks reads as null there, so files without a single value in some
    column are looked at one by one.
    """
    try:
        check_columns(spark.read.option("mergeSchema", True).parquet(source).schema, declared)
    except Py4JJavaError as err:
        raise SchemaMismatch(f"the files at {source} can't be read as one table") from err
    rows = spark.read.schema(declared).parquet(source)
    values = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in declared.names])
    lacking = values.where(F.least(*declared.names) == 0).select("file")
    for row in lacking.toLocalIterator():
        check_columns(spark.read.parquet(unquote(row.file)).schema, declared)


def raw_reading_ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read Parquet reading files at ``source``, clean them and replace the table at ``target``.

    Each file's own columns must match the declared raw schema exactly; the
    data is then read under the declared schema, so nothing is inferred.  Overwriting makes a rerun after a stop give the same
    table.  Returns the written table read back.
    """
    check_files(spark, source, RAW_READING)
    raw = spark.read.schema(RAW_READING).parquet(source)
    clean_readings(raw).write.mode("overwrite").parquet(target)
    return spark.read.schema(READING).parquet(target)
