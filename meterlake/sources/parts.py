"""Tables stored in parts, of which a run replaces only those that it touches.

Each part has two places.  A run writes a part to the place that readers don't use, and one commit
then switches all parts of all tables over.  A run that stops before its commit changes nothing.
Parts that a run doesn't name stay as they are, and no table takes more than twice its size.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from meterlake.functions.files import file_system, read_text, write_text

PLACES = ("a", "b")


class PartedTables:
    """The tables in ``folder`` as of its newest commit, with what this run has replaced since.

    ``done`` names the batches applied so far; whoever commits adds its own.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        fs, root = file_system(spark, f"{self.folder}/commits")
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        self.number = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
        stored = json.loads(read_text(spark, f"{self.folder}/commits/{self.number}.json")) if self.number else {}
        self.done: set[str] = set(stored.get("done", []))
        self.places: dict[str, dict[int, str]] = {
            name: {int(part): place for part, place in places.items()} for name, places in stored.get("places", {}).items()}

    def _rows(self, name: str, schema: StructType, places: dict[int, str]) -> DataFrame:
        full = StructType([*schema.fields, StructField("run", LongType()), StructField("place", StringType()),
                           StructField("part", IntegerType())])
        if not places:
            return self.spark.createDataFrame([], full).drop("place")
        chosen = F.lit(False)
        for place in PLACES:
            parts = [part for part, at in places.items() if at == place]
            if parts:
                chosen |= (F.col("place") == place) & F.col("part").isin(parts)
        return self.spark.read.schema(full).parquet(f"{self.folder}/{name}").where(chosen).select(*schema.names, "part", "run")

    def read(self, name: str, schema: StructType, parts: set[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts, with the column ``part``."""
        places = self.places.get(name, {})
        return self._rows(name, schema, {p: at for p, at in places.items() if parts is None or p in parts}).drop("run")

    def replace(self, name: str, schema: StructType, rows: DataFrame, parts: set[int]) -> None:
        """Make ``rows``, which have the column ``part``, all there is of ``parts``."""
        places = self.places.setdefault(name, {})
        free = {part: PLACES[places.get(part) == PLACES[0]] for part in parts}
        second = F.col("part").isin([part for part, place in free.items() if place == PLACES[1]])
        (rows.select(*schema.names, F.lit(self.number + 1).cast("long").alias("run"),
                     F.when(second, PLACES[1]).otherwise(PLACES[0]).alias("place"), "part")
         .hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("place", "part").parquet(f"{self.folder}/{name}"))
        # A part that lost its last row isn't written, so its free place may hold rows of an earlier run.
        written = self._rows(name, schema, free).where(F.col("run") == self.number + 1).select("part").distinct()
        filled = {row.part for row in written.collect()}
        self.places[name] = {p: at for p, at in places.items() if p not in parts} | {p: free[p] for p in filled}

    def commit(self, done: set[str]) -> None:
        """Show readers everything replaced since the last commit, and record the batches ``done``."""
        self.number, self.done = self.number + 1, self.done | done
        write_text(self.spark, f"{self.folder}/commits/{self.number}.json",
                   json.dumps({"done": sorted(self.done), "places": self.places}))
