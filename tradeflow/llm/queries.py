"""The corpus jobs over the tables `documents`, `labels`, `embeddings` and `benchmark` of a data folder."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.lexical import ranked_search
from tradeflow.llm.licenses import scan_licenses
from tradeflow.llm.mixing import mix_sources
from tradeflow.llm.near_duplicates import near_duplicates
from tradeflow.llm.passages import remove_passages
from tradeflow.llm.pieces import encode, token_counts
from tradeflow.llm.pseudonyms import pseudonymise
from tradeflow.llm.repetition import repetition_rules
from tradeflow.llm.search import top_k
from tradeflow.llm.sharding import shard_documents
from tradeflow.llm.toxicity import learn_toxicity, score_toxicity
from tradeflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
PSEUDONYM_KEY = "corpus pseudonyms"  # set PSEUDONYM_KEY in the environment to keep yours secret


def tokenizer_file(name: str = MODEL) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The key in PSEUDONYM_KEY. The built-in one is for trials: whoever knows it can reverse the pseudonyms."""
    if "PSEUDONYM_KEY" not in os.environ:
        warnings.warn("PSEUDONYM_KEY is not set: pseudonyms get the built-in key, which is public", stacklevel=2)
    return os.environ.get("PSEUDONYM_KEY", PSEUDONYM_KEY)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into the training mix."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def held_out(id_col: str = "doc_id"):
    """A third of all documents, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; the model learns from labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "n_terms", "n_quoted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best neighbours of every twentieth vector."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passage removal takes from every document, with a digest of the rest."""
    kept = remove_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with seeded merge dropout."""
    return encode(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("detections")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key())


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_rules(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for eight shards of near-equal bytes."""
    sharded = shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
