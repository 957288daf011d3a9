"""Tables that every run replaces together: readers see all of the old set or all of the new one.

A folder holds two sets.  A run writes the one that readers don't use and then creates the next
numbered marker, which makes it the current one.  A run that stops before that changes nothing,
and the old set stays readable until the run after the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.files import file_system, touch
from meterlake.schemas import WAREHOUSE_SCHEMAS

MARKER = "_CURRENT-"


def _commits(spark: SparkSession, folder: str) -> int:
    """How many sets were committed so far."""
    fs, root = file_system(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return max((int(n[len(MARKER):]) for n in names if n.startswith(MARKER)), default=0)


def _set(folder: str, commit: int) -> str:
    return f"{folder.rstrip('/')}/{'ab'[commit % 2]}"


def publish(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace the tables in ``folder`` by ``tables``, all at once; returns them read back."""
    spark = next(iter(tables.values())).sparkSession
    commit = _commits(spark, folder) + 1
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{_set(folder, commit)}/{name}")
    touch(spark, f"{folder.rstrip('/')}/{MARKER}{commit}")
    return {name: read_published(spark, folder, name) for name in tables}


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the current set; warehouse tables have their declared schema."""
    commit = _commits(spark, folder)
    if not commit:
        raise FileNotFoundError(f"no tables were published in {folder}")
    reader = spark.read.schema(WAREHOUSE_SCHEMAS[name]) if name in WAREHOUSE_SCHEMAS else spark.read
    return reader.parquet(f"{_set(folder, commit)}/{name}")
