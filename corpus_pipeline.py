"""From raw documents to token ids: the stages a training corpus passes through.

Each stage takes all documents that the stage before it kept.  It is written as Parquet below
the shared checkpoint folder and read again, so a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import bpe, exact, mixing, simhash, toxicity
from meterlake.llm.frames import keep_documents, with_places
from meterlake.llm.jobs import tokenizer_folder
from meterlake.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, doesn't reject."""
    weights = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.clean_documents(docs, weights)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest doc_id."""
    return keep_documents(docs, exact.exact_duplicates(docs).where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id."""
    found = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return keep_documents(docs, found.where("doc_id <=> component_id").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that mixes the sources to their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, place in the mixture and token ids of every document, sorted by place."""
    placed, files = with_places(docs, "doc_id", "text")
    ranks = (tokenizer_folder() / "byte_bpe_multi_50k.tiktoken").read_bytes()
    ids = bpe.encode_documents(placed, ranks, carried=("place", "file"))
    # Places rise from file to file, so no sample of the encoded texts is needed to sort them.
    return ids.repartitionById(max(1, files), F.col("file").cast("int")).sortWithinPartitions("place").drop("file")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is sorted by place."""
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs.orderBy("place")
