"""Prepare a document corpus for training: filter, de-duplicate, hide personal data, mix and encode.

Each stage takes (spark, docs, data_dir) and returns the documents the next one works on, in
the columns of `documents`; the last returns their piece ids. `run` applies all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.mixing import mix_sources
from tradeflow.llm.near_duplicates import near_duplicates
from tradeflow.llm.pieces import encode
from tradeflow.llm.pseudonyms import pseudonymise
from tradeflow.llm.queries import held_out, pseudonym_key, tokenizer_file
from tradeflow.llm.toxicity import learn_toxicity, score_toxicity
from tradeflow.sources.tables import read_table
from tradeflow.streaming.checkpoints import query_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Only the text decides, so missing and repeated ids do no harm."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    named = docs.withColumn("text_hash", F.xxhash64("text"))
    rejected = score_toxicity(named, model, id_col="text_hash").where("predicted = 1").select("text_hash").distinct()
    return named.join(rejected, "text_hash", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose members are at least 80 % alike: that with the smallest id."""
    dropped = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonymise(docs, pseudonym_key()).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, numbered by `copy`; those it leaves out go.

    Rows without an id, and rows that repeat one, stay as long as any of their kind is taken.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns, "copy")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document; copies of one are cut differently."""
    return encode(docs, tokenizer_file(), copy_col="copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_to_weights),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written below the shared checkpoint folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    out = query_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
