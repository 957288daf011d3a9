"""Files of the shared store, whatever it is: markers and listings through Hadoop's file systems."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from meterlake.session import shared_dir


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and its path object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step that readers see whole or not at all."""
    fs, marker = file_system(spark, path)
    fs.create(marker, True).close()


def lasting_folder(spark: SparkSession, job: str, source: str, pattern: str | None = None) -> str:
    """The folder below the shared one in which every run of ``job`` over ``source`` keeps its tables.

    With a ``pattern``, jobs that take files in steps get a folder for the very files that match it,
    so that one which was stopped resumes, and replaced files start anew.
    """
    seen = [source.rstrip("/")]
    if pattern:
        fs, p = file_system(spark, f"{source.rstrip('/')}/{pattern}")
        for found in fs.globStatus(p) or []:
            inner = fs.listStatus(found.getPath()) if found.isDirectory() else [found]
            seen += sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in inner)
    return f"{shared_dir(spark)}/{job}-{hashlib.sha256(chr(10).join(seen).encode()).hexdigest()[:12]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears under its name only when it is complete."""
    fs, target = file_system(spark, path)
    _, draft = file_system(spark, f"{path}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.rename(draft, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, source = file_system(spark, path)
    stream = fs.open(source)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
