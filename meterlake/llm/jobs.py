"""One job per corpus operator: each reads its table in a folder and returns the result in full."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (alignment, bpe, embeddings, exact, idfiles, language, mixing, passages, sharding, simhash, toxicity,
                           whitening)
from meterlake.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_folder() -> Path:
    """The folder of vocabulary files on the driver's machine; tasks get their contents sent."""
    return Path(os.environ["TOKENIZER_DIR"])


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the learner: one in four, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents over 40 shards of equal weight."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=40)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.95)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that saw three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = toxicity.train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return toxicity.score(docs, weights).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.REJECT_FROM).cast("int").alias("predicted"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files, and digest what reading them gives."""
    path = run_folder(spark, "token-ids")
    idfiles.write_ids(_table(spark, folder, "documents"), (tokenizer_folder() / "word_bpe_49k.json").read_text(), path)
    return idfiles.digests(idfiles.read_ids(spark, path))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return language.backoff_scores(_table(spark, folder, "documents"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place when sources are mixed by the square root of their size."""
    return mixing.mix_order(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur more than once."""
    return passages.remove_repeats(_table(spark, folder, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = (tokenizer_folder() / "byte_bpe_multi_50k.tiktoken").read_bytes()
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, folder, "documents"), ranks), ranks)
    return bpe.digests(decoded)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles are within four bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components, each scaled to variance one."""
    table = _table(spark, folder, "embeddings")
    model = whitening.fit(table, components=4)
    explained = F.lit([] if model is None else model.explained.tolist()).cast("array<double>")
    return whitening.whiten(table, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how usual their links are."""
    docs = _table(spark, folder, "documents")
    vocabulary, pieces = tokenizer_folder() / "byte_bpe_50k.json", tokenizer_folder() / "piece_bpe_32k.model"
    found = alignment.align_documents(docs, vocabulary.read_text(), pieces.read_bytes()).select(
        "doc_id", "n_a", "n_b", "n_groups", F.when(F.col("whole"), F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        "pairs", "times")
    return alignment.weigh_links(found, alignment.block_count(docs))
