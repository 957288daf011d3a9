"""Headline figures from the warehouse when it can be read, else from the CSV export."""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import lookups
from meterlake.schemas import WAREHOUSE_SCHEMAS
from meterlake.sources.csv import csv_scan
from meterlake.sources.warehouse import DEFAULT_SCHEMA, bundle_from_tables, read_warehouse

log = logging.getLogger(__name__)


def _try_files(spark: SparkSession, schema: str, name: str) -> None:
    """Fail if files of a warehouse table are missing or damaged: tasks read the footer of each."""
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {schema}.{name}").where("col_name = 'Location'").first()["data_type"]
    found = spark.read.option("mergeSchema", True).parquet(unquote(place))
    if set(found.columns) != set(WAREHOUSE_SCHEMAS[name].names):
        raise ValueError(f"the files of {name} have other columns")


def resolve_tables(spark: SparkSession, csv_folder: str, schema: str = DEFAULT_SCHEMA,
                   strict: bool = False) -> tuple[dict[str, DataFrame], str]:
    """The seven tables and the name of the source they came from (warehouse or csv)."""
    try:
        tables = read_warehouse(spark, schema)
        for name in tables:
            _try_files(spark, schema, name)
        log.info("reading the warehouse schema %s", schema)
        return tables, "warehouse"
    except Exception as err:
        if strict:
            raise
        log.warning("warehouse unavailable (%s); reading the CSV export in %s", err, csv_folder)
    tables = {name: csv_scan(spark, csv_folder, name, s) for name, s in WAREHOUSE_SCHEMAS.items()}
    return tables, "csv"


def source_fallback(spark: SparkSession, csv_folder: str, schema: str = DEFAULT_SCHEMA,
                    strict: bool = False) -> DataFrame:
    """kpi_summary from the first readable source, plus the source used."""
    tables, source = resolve_tables(spark, csv_folder, schema, strict)
    d = bundle_from_tables(spark, tables)
    return lookups.kpi_summary(d).withColumn("source", F.lit(source))

