"""Continuous versions of the reading-level jobs.

The feed is a folder of raw reading files read as a file stream under the
declared schema and cleaned with the batch cleaning (a stateless projection).
Rows are appended with ``foreachBatch`` to tables partitioned by batch id: a
replayed batch overwrites its own partition, so a restart from the checkpoint
neither loses nor repeats rows.  Aggregates keep one row per group in Spark's
state store, and each trigger replaces their whole table at once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import epoch_micros
from meterlake.operators.cleaning import READING_KEY, clean_readings, is_delayed
from meterlake.operators.events import RULES
from meterlake.schemas import RAW_READING, READING_COLUMNS
from meterlake.sources.published import publish, read_published

RULE_NAMES = {n: (t, s) for n, t, s, _ in RULES}
# Files a trigger takes at most, so that a backlog is worked off in steps.
FILES = 1_000


def reading_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   files_per_trigger: int = FILES) -> DataFrame:
    """Cleaned readings arriving as raw Parquet files in ``folder``."""
    reader = spark.readStream.schema(RAW_READING).option("pathGlobFilter", pattern)
    return clean_readings(reader.option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, *within: str) -> None:
    """Write one micro-batch as partition batch_id=<id>, replacing an earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*within, "batch_id").parquet(path))


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of batches before ``batch_id`` (none when the table does not exist yet).

    Callers filter on the table's partition columns, so only the partitions
    they need are read.
    """
    try:
        return spark.read.schema(schema + ", batch_id long").parquet(path).filter(
            F.col("batch_id") < batch_id)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch_id long")


def run(query_writer, checkpoint: str, once: bool = True):
    """Start a stream; with ``once`` process what is available and stop."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ daily totals

# Tasks that a very busy meter's readings are spread over.
DEALT = 16


def daily_consumption_totals(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Running totals per (date_key, meter_type) of readings of known meters.

    A stream's joins aren't split while they run, so each meter's readings are dealt into
    ``DEALT`` parts that meet a copy of its row.
    """
    types = meters.select("meter_id", "meter_type", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("part"))
    dealt = readings.withColumn("part", F.pmod(F.xxhash64("reading_id"), F.lit(DEALT)).cast("int"))
    return dealt.join(types, ["meter_id", "part"]).groupBy("date_key", "meter_type").agg(
        F.coalesce(F.sum(F.when(~F.col("is_missing"), F.col("consumption_value"))), F.lit(0))
        .cast("decimal(18,3)").alias("total_consumption"),
        F.count(F.lit(1)).alias("reading_count"))


def stream_daily_consumption(spark: SparkSession, source: str, meters: DataFrame, table: str,
                             checkpoint: str, once: bool = True, pattern: str = "*.parquet"):
    """Keep ``table`` equal to the daily totals of everything received so far.

    The totals live in the state store; every trigger replaces the (small,
    date x meter type) totals table by the complete result.
    """
    totals = daily_consumption_totals(reading_stream(spark, source, pattern), meters)

    return run(totals.writeStream.outputMode("complete").foreachBatch(_publish(table, "daily_totals")), checkpoint, once)


def _publish(table: str, name: str):
    return lambda batch, _batch_id: publish({name: batch}, table) and None


def latest_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_published(spark, table, "daily_totals")


# ------------------------------------------------------------------ freshness

def meter_freshness(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("meter_id").isNotNull()).groupBy("meter_id").agg(
        F.max(F.when(~F.col("is_missing"), F.col("reading_timestamp"))).alias("last_reading_timestamp"),
        F.max("ingestion_timestamp").alias("last_ingestion_timestamp"),
        F.count(F.lit(1)).alias("reading_count"))


def stream_meter_freshness(spark: SparkSession, source: str, table: str, checkpoint: str,
                           once: bool = True, pattern: str = "*.parquet"):
    """Keep ``table`` holding each meter's latest real reading and latest arrival, one row per meter."""
    fresh = meter_freshness(reading_stream(spark, source, pattern))
    return run(fresh.writeStream.outputMode("complete").foreachBatch(_publish(table, "freshness")), checkpoint, once)


def latest_freshness(spark: SparkSession, table: str) -> DataFrame:
    return read_published(spark, table, "freshness")


# ------------------------------------------------------------------ deduplication

def _key_match(left: DataFrame, right: DataFrame):
    return (left["meter_id"].eqNullSafe(right["_m"]) & (left["reading_timestamp"] == right["_t"]))


def first_arrivals(readings: DataFrame) -> DataFrame:
    """Per (meter_id, reading_timestamp) the reading that arrived first; ties go to the smallest."""
    rest = [c for c in READING_COLUMNS if c not in ("ingestion_timestamp", "reading_id")]
    order = [epoch_micros(F.col("ingestion_timestamp")).alias("_ing"), F.col("reading_id").alias("_rid")]
    for c in rest:
        order += [F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c).alias(f"_{c}")]
    kept = readings.groupBy(*READING_KEY).agg(F.min_by(F.struct(*READING_COLUMNS), F.struct(*order)).alias("_k"))
    return kept.select("_k.*")


def stream_dedup_readings(spark: SparkSession, source: str, table: str, checkpoint: str,
                          once: bool = True, pattern: str = "*.parquet"):
    """Append each (meter_id, reading_timestamp) once to ``table``, the first arrival kept.

    The table itself tells which keys are known, so the stream needs no state.  It is partitioned
    by capture month, and a trigger reads back only the keys of the months its own rows fall in.
    """
    month = F.coalesce(F.date_format("reading_timestamp", "yyyyMM").cast("int"), F.lit(0))

    def write(batch: DataFrame, batch_id: int) -> None:
        found = first_arrivals(batch).withColumn("month", month).persist()
        months = [r[0] for r in found.select("month").distinct().collect()]
        known = _earlier(spark, table, "meter_id string, reading_timestamp timestamp_ntz, month int", batch_id)
        known = known.where(F.col("month").isin(months)).select(F.col("meter_id").alias("_m"), F.col("reading_timestamp").alias("_t"))
        fresh = found.join(known, F.col("meter_id").eqNullSafe(F.col("_m")) & F.col("reading_timestamp").eqNullSafe(F.col("_t")), "left_anti")
        _overwrite_batch(fresh.hint("rebalance", "month"), table, batch_id, "month")
        found.unpersist()

    return run(reading_stream(spark, source, pattern).writeStream.foreachBatch(write), checkpoint, once)


# ------------------------------------------------------------------ quality events

EVENT_SCHEMA = "reading_id string, meter_id string, date_key int, event_type string, severity string"


def _events(rows: DataFrame, rule: int) -> DataFrame:
    event_type, severity = RULE_NAMES[rule]
    return rows.select("reading_id", "meter_id", "date_key", F.lit(event_type).alias("event_type"),
                       F.lit(severity).alias("severity"))


def stream_quality_events(spark: SparkSession, source: str, table: str, keys_table: str,
                          checkpoint: str, once: bool = True, pattern: str = "*.parquet"):
    """Append reading-level events (rules 1-5) to ``table`` as readings arrive.

    Duplicate events need history: ``keys_table`` keeps the key and identity
    of every reading seen, partitioned by capture day and batch.  A trigger
    reads back only the capture days its own rows fall on, so its work
    follows its rows rather than the whole history.  When a trigger brings a
    key seen once before, the earlier reading gets its duplicate event then.
    """
    key_schema = "meter_id string, reading_timestamp timestamp_ntz, reading_id string, date_key int"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stateless = (_events(batch.filter("is_missing"), 1)
                     .unionByName(_events(batch.filter("is_anomaly"), 2))
                     .unionByName(_events(batch.filter(F.col("consumption_value") < 0), 4))
                     .unionByName(_events(batch.filter(is_delayed()), 5)))
        keys = batch.select("meter_id", "reading_timestamp", "reading_id", "date_key",
                            F.to_date("reading_timestamp").alias("day"))
        days = [r[0] for r in keys.select("day").distinct().collect()]
        touched = keys.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("_new")).select(
            F.col("meter_id").alias("_m"), F.col("reading_timestamp").alias("_t"), "_new")
        earlier = _earlier(spark, keys_table, key_schema + ", day date", batch_id)
        earlier = earlier.filter(F.col("day").isin(days)) if days else earlier.limit(0)
        before = (earlier.join(touched, _key_match(earlier, touched), "left_semi")
                  .groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("_old"),
                                             F.first("reading_id").alias("_rid"),
                                             F.first("date_key").alias("_dk"))
                  .select(F.col("meter_id").alias("_m2"), F.col("reading_timestamp").alias("_t2"),
                          "_old", "_rid", "_dk"))
        counts = touched.join(before, touched["_m"].eqNullSafe(before["_m2"])
                              & (touched["_t"] == before["_t2"]), "left")
        dup_keys = counts.filter(F.col("_new") + F.coalesce(F.col("_old"), F.lit(0)) > 1)
        new_dups = keys.join(dup_keys, _key_match(keys, dup_keys), "left_semi")
        # The single earlier reading of a key that has just become a duplicate.
        old_dups = dup_keys.filter(F.col("_old") == 1).select(
            F.col("_rid").alias("reading_id"), F.col("_m").alias("meter_id"),
            F.col("_dk").alias("date_key"))
        dups = _events(new_dups.drop("day").unionByName(old_dups, allowMissingColumns=True), 3)
        (keys.hint("rebalance", "day").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(keys_table))
        _overwrite_batch(stateless.unionByName(dups), table, batch_id)
        batch.unpersist()

    return run(reading_stream(spark, source, pattern).writeStream.foreachBatch(write), checkpoint, once)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch_id", "month")


def _sql() -> dict[str, str]:
    from meterlake.operators.cleaning import CLEANED_READINGS_SQL
    from meterlake.operators.events import EVENTS_CTE_SQL
    rest = [c for c in READING_COLUMNS if c not in ("ingestion_timestamp", "reading_id")]
    order = ", ".join(["ingestion_timestamp", "reading_id"] + [f"{c} NULLS FIRST" for c in rest])
    return {
        "daily": f"""WITH {CLEANED_READINGS_SQL}
            SELECT r.date_key, m.meter_type,
                   CAST(coalesce(sum(r.consumption_value) FILTER (WHERE NOT r.is_missing), 0) AS DECIMAL(18,3))
                     AS total_consumption, count(*) AS reading_count
            FROM cleaned r JOIN dim_meter m ON r.meter_id = m.meter_id GROUP BY 1, 2""",
        "fresh": f"""WITH {CLEANED_READINGS_SQL}
            SELECT meter_id, max(reading_timestamp) FILTER (WHERE NOT is_missing) AS last_reading_timestamp,
                   max(ingestion_timestamp) AS last_ingestion_timestamp, count(*) AS reading_count
            FROM cleaned WHERE meter_id IS NOT NULL GROUP BY meter_id""",
        "dedup": f"""WITH {CLEANED_READINGS_SQL},
            ranked AS (SELECT *, row_number() OVER (PARTITION BY meter_id, reading_timestamp ORDER BY {order}) AS rn
                       FROM cleaned)
            SELECT {", ".join(READING_COLUMNS)} FROM ranked WHERE rn = 1""",
        "events": EVENTS_CTE_SQL + """ SELECT sort_id AS reading_id, meter_id, date_key, event_type, severity
            FROM hits WHERE rule <= 5""",
    }


_STREAM_SQL = _sql()
STREAM_DAILY_CONSUMPTION_SQL = _STREAM_SQL["daily"]
STREAM_METER_FRESHNESS_SQL = _STREAM_SQL["fresh"]
STREAM_DEDUP_READINGS_SQL = _STREAM_SQL["dedup"]
STREAM_QUALITY_EVENTS_SQL = _STREAM_SQL["events"]
