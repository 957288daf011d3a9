"""The warehouse in the Spark catalog: schema, seven tables and six reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.frames import union_all
from meterlake.model import MeterData
from meterlake.operators import views
from meterlake.operators.calendar import Calendar
from meterlake.schemas import WAREHOUSE_SCHEMAS
from meterlake.sources.view_statements import VIEWS

DEFAULT_SCHEMA = "utility"
VIEW_BUILDERS = {
    "vw_executive_kpis": views.executive_kpis,
    "vw_daily_consumption": views.daily_consumption,
    "vw_monthly_consumption": views.monthly_consumption,
    "vw_meter_health": views.meter_health_view,
    "vw_region_data_quality": views.region_data_quality,
    "vw_anomaly_summary": views.anomaly_summary,
}


def seven_tables(d: MeterData) -> dict[str, DataFrame]:
    """The cleaned and derived tables, parents before children."""
    return d.tables()


def bundle_from_tables(spark: SparkSession, tables: dict[str, DataFrame],
                       calendar: Calendar | None = None) -> MeterData:
    """A bundle over already written tables: health and events are read, not derived."""
    if calendar is None:
        keys = [r[0] for r in tables["dim_date"].select("full_date").collect()]
        calendar = Calendar.of(keys) if keys else Calendar(())
    return MeterData(spark=spark, regions=tables["dim_region"], customers=tables["dim_customer"],
                     meters=tables["dim_meter"], readings=tables["fact_meter_reading"],
                     calendar=calendar, health_table=tables["fact_meter_health"],
                     events_table=tables["fact_data_quality_event"])


def register_views(d: MeterData, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Register the seven tables and six ``vw_*`` views as temporary views.

    Registering again replaces earlier definitions.  Returns each view's row count.
    """
    spark = d.spark
    for name, df in (tables or seven_tables(d)).items():
        df.createOrReplaceTempView(name)
    for name, build in VIEW_BUILDERS.items():
        build(d).createOrReplaceTempView(name)
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("view_name"), "row_count") for name in VIEW_BUILDERS]
    return union_all(parts)


def store_views(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> None:
    """Create or replace the six views in the catalog, where later sessions find them."""
    for name, statement in VIEWS.items():
        text = statement.format(schema=schema, spike=views.SPIKE_REASON, null_spike=views.NULL_SPIKE_REASON)
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {text}")


def warehouse_load(spark: SparkSession, tables: dict[str, DataFrame], schema: str = DEFAULT_SCHEMA,
                   reset: bool = False, location: str | None = None) -> DataFrame:
    """Replace the seven catalog tables of ``schema`` and the six views, stored and temporary.

    With ``reset`` the schema and everything in it is dropped first.  Tables
    are replaced parents first; each holds exactly its source rows afterwards.
    Returns (table_name, row_count) read back from the catalog.
    """
    if reset:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")
    for name in WAREHOUSE_SCHEMAS:
        df = tables[name].select([F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS[name].fields])
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{schema}.{name}")
    loaded = {name: spark.table(f"{schema}.{name}") for name in WAREHOUSE_SCHEMAS}
    register_views(bundle_from_tables(spark, loaded), loaded)
    store_views(spark, schema)
    parts = [loaded[name].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in WAREHOUSE_SCHEMAS]
    return union_all(parts)


def read_warehouse(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> dict[str, DataFrame]:
    return {name: spark.table(f"{schema}.{name}") for name in WAREHOUSE_SCHEMAS}


def _sql() -> dict[str, str]:
    from meterlake.operators.events import EVENTS_CTE_SQL
    from meterlake.operators.views import (ANOMALY_SUMMARY_SQL, DAILY_CONSUMPTION_SQL, EXECUTIVE_KPIS_SQL,
                                           METER_HEALTH_VIEW_SQL, MONTHLY_CONSUMPTION_SQL,
                                           REGION_DATA_QUALITY_SQL)
    counts = EVENTS_CTE_SQL + """
        SELECT 'dim_date' AS table_name, CAST(365 AS BIGINT) AS row_count
        UNION ALL SELECT 'dim_region', count(*) FROM dim_region
        UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
        UNION ALL SELECT 'dim_meter', count(*) FROM dim_meter
        UNION ALL SELECT 'fact_meter_reading', count(*) FROM cleaned
        UNION ALL SELECT 'fact_meter_health', count(*) FROM dim_meter
        UNION ALL SELECT 'fact_data_quality_event', count(*) FROM events"""
    samples = EVENTS_CTE_SQL + """
        SELECT 'dim_date' AS table_name, CAST(250 AS BIGINT) AS row_count
        UNION ALL SELECT 'dim_region', least(count(*), 250) FROM dim_region
        UNION ALL SELECT 'dim_customer', least(count(*), 250) FROM dim_customer
        UNION ALL SELECT 'dim_meter', least(count(*), 250) FROM dim_meter
        UNION ALL SELECT 'fact_meter_reading', least(count(*), 250) FROM cleaned
        UNION ALL SELECT 'fact_meter_health', least(count(*), 250) FROM dim_meter
        UNION ALL SELECT 'fact_data_quality_event', least(count(*), 250) FROM events"""
    views = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql}) v) AS row_count"
        for name, sql in [("vw_executive_kpis", EXECUTIVE_KPIS_SQL),
                          ("vw_daily_consumption", DAILY_CONSUMPTION_SQL),
                          ("vw_monthly_consumption", MONTHLY_CONSUMPTION_SQL),
                          ("vw_meter_health", METER_HEALTH_VIEW_SQL),
                          ("vw_region_data_quality", REGION_DATA_QUALITY_SQL),
                          ("vw_anomaly_summary", ANOMALY_SUMMARY_SQL)])
    return {"counts": counts, "samples": samples, "views": views}


_WAREHOUSE_SQL = _sql()
# Row counts of the seven tables after a load or export (default 2025 calendar).
WAREHOUSE_LOAD_SQL = _WAREHOUSE_SQL["counts"]
CSV_EXPORT_SQL = _WAREHOUSE_SQL["counts"]
JDBC_EXPORT_SQL = _WAREHOUSE_SQL["counts"]
SAMPLE_EXPORT_SQL = _WAREHOUSE_SQL["samples"]
REGISTER_VIEWS_SQL = _WAREHOUSE_SQL["views"]
