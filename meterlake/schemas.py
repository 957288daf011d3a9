"""Declared schemas of the raw and the cleaned tables.  Nothing is inferred."""

from pyspark.sql import types as T

DIM_REGION = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("country", T.StringType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

DIM_METER = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("meter_type", T.StringType()),
    T.StructField("installation_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("expected_readings_per_day", T.IntegerType()),
])

USAGE_PROFILE = T.StructType([
    T.StructField("customer_type", T.StringType()),
    T.StructField("meter_type", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("expected_daily_consumption", T.DoubleType()),
])

# Readings as the meter feed delivers them: value and flags are still text.
RAW_READING = T.StructType([
    T.StructField("reading_id", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("reading_timestamp", T.TimestampNTZType()),
    T.StructField("consumption_value", T.StringType()),
    T.StructField("is_missing", T.StringType()),
    T.StructField("is_estimated", T.StringType()),
    T.StructField("is_anomaly", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
])

READING = T.StructType([
    T.StructField("reading_id", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("reading_timestamp", T.TimestampNTZType()),
    T.StructField("consumption_value", T.DecimalType(14, 3)),
    T.StructField("is_missing", T.BooleanType()),
    T.StructField("is_estimated", T.BooleanType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
])

DAILY_CONSUMPTION = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("meter_type", T.StringType()),
    T.StructField("total_consumption", T.DecimalType(18, 3)),
    T.StructField("active_meters", T.LongType()),
    T.StructField("anomaly_count", T.LongType()),
    T.StructField("missing_reading_count", T.LongType()),
])

MONTHLY_CONSUMPTION = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("meter_type", T.StringType()),
    T.StructField("total_consumption", T.DecimalType(18, 3)),
    T.StructField("avg_daily_consumption", T.DecimalType(18, 3)),
    T.StructField("active_meters", T.LongType()),
])

CUSTOMER_STATEMENT = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("consumption", T.DecimalType(18, 3)),
    T.StructField("adjustment", T.DecimalType(18, 3)),
    T.StructField("billed_consumption", T.DecimalType(18, 3)),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
])

METER_HEALTH = T.StructType([
    T.StructField("health_id", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("latest_reading_timestamp", T.TimestampNTZType()),
    T.StructField("missing_reading_count_30d", T.IntegerType()),
    T.StructField("anomaly_count_30d", T.IntegerType()),
    T.StructField("data_freshness_hours", T.DecimalType(12, 2)),
    T.StructField("health_status", T.StringType()),
    T.StructField("health_score", T.DecimalType(5, 2)),
])

QUALITY_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("detected_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "dim_region": DIM_REGION,
    "dim_customer": DIM_CUSTOMER,
    "dim_meter": DIM_METER,
    "usage_profile": USAGE_PROFILE,
    "fact_meter_reading": RAW_READING,
}

# The seven warehouse tables, parents before children.
WAREHOUSE_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_region": DIM_REGION,
    "dim_customer": DIM_CUSTOMER,
    "dim_meter": DIM_METER,
    "fact_meter_reading": READING,
    "fact_meter_health": METER_HEALTH,
    "fact_data_quality_event": QUALITY_EVENT,
}

READING_COLUMNS = [f.name for f in READING.fields]
