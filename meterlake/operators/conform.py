"""Repairs of customer and meter attributes that the warehouse would reject.

A value spelled with other case or spaces becomes the allowed one.  A customer without a valid
region gets the one that most customers of the same city have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.frames import union_all
from meterlake.operators.checks import ALLOWED_VALUES

CHECKED = {"dim_customer": ["customer_type", "region_id"], "dim_meter": ["meter_type", "status"]}


def _spelled(column: str, allowed: list[str]) -> Column:
    """The allowed value that ``column`` differs from in case or outer spaces only, else null."""
    text = F.lower(F.trim(column))
    return F.coalesce(*[F.when(text == value.lower(), F.lit(value)) for value in allowed])


def _city() -> Column:
    """Cities compared without case and outer spaces; a blank one is null."""
    return F.nullif(F.lower(F.trim("city")), F.lit(""))


def _usual_regions(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """The valid region that most customers of each city have; ties go to the smallest id."""
    valid = customers.join(F.broadcast(regions.select("region_id").distinct()), "region_id", "left_semi")
    counts = valid.select(_city().alias("usual_city"), "region_id").where("usual_city IS NOT NULL").groupBy(
        "usual_city", "region_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("usual_city").agg(F.min_by("region_id", F.struct(-F.col("n"), "region_id")).alias("usual_region"))


def proposals(regions: DataFrame, customers: DataFrame, meters: DataFrame) -> dict[str, DataFrame]:
    """Customers and meters with ``new_<column>`` for each checked value: itself if it is allowed,
    else its repair, or null if there is none."""
    def spelled(table: str, column: str) -> Column:
        return _spelled(column, ALLOWED_VALUES[table, column]).alias(f"new_{column}")

    known = F.broadcast(regions.select(F.col("region_id").alias("known_region")).distinct())
    placed = customers.join(known, F.col("region_id") == F.col("known_region"), "left").join(
        _usual_regions(customers, regions), F.col("known_region").isNull() & (_city() == F.col("usual_city")), "left")
    return {
        "dim_customer": placed.select(*customers.columns, spelled("dim_customer", "customer_type"),
                                      F.coalesce("known_region", "usual_region").alias("new_region_id")),
        "dim_meter": meters.select("*", spelled("dim_meter", "meter_type"), spelled("dim_meter", "status"))}


def conformed(proposed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with every repair made.  Rows, and values without a repair, stay as they are."""
    return {name: df.select(*[F.coalesce(f"new_{c}", c).alias(c) if c in CHECKED[name] else F.col(c)
                              for c in df.columns if not c.startswith("new_")]) for name, df in proposed.items()}


def repairs(proposed: dict[str, DataFrame]) -> DataFrame:
    """One row for each checked value that isn't allowed as stored, with its repair or null."""
    parts = []
    for name, df in proposed.items():
        for column in CHECKED[name]:
            new = F.col(f"new_{column}")
            parts.append(df.where(new.isNull() | ~F.col(column).eqNullSafe(new)).select(
                F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("old_value"), new.cast("string").alias("new_value")))
    return union_all(parts)


def _sql() -> str:
    def spelled(table: str, key: str, column: str) -> str:
        cases = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in ALLOWED_VALUES[table, column])
        return f"""SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, {column} AS old_value,
       CASE lower(trim({column})) {cases} END AS new_value FROM {table}"""
    return f"""WITH counts AS (
  SELECT lower(trim(city)) AS place, region_id, count(*) AS n FROM dim_customer
  WHERE region_id IN (SELECT region_id FROM dim_region) AND trim(city) <> '' GROUP BY 1, 2),
usual AS (SELECT place, region_id FROM counts QUALIFY row_number() OVER (PARTITION BY place ORDER BY n DESC, region_id) = 1),
checked AS (
  {spelled("dim_customer", "customer_id", "customer_type")}
  UNION ALL {spelled("dim_meter", "meter_id", "meter_type")}
  UNION ALL {spelled("dim_meter", "meter_id", "status")})
SELECT * FROM checked WHERE new_value IS DISTINCT FROM old_value OR new_value IS NULL
UNION ALL
SELECT 'dim_customer', customer_id, 'region_id', CAST(c.region_id AS VARCHAR), CAST(u.region_id AS VARCHAR)
FROM dim_customer c LEFT JOIN usual u ON u.place = lower(trim(c.city))
WHERE c.region_id IS NULL OR c.region_id NOT IN (SELECT region_id FROM dim_region)"""


CONFORM_DIMENSIONS_SQL = _sql()
