"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  Language and toxicity
filters drop whole documents, near-duplicate groups keep one document each,
passages that occurred before are cut out, and what is left is packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import language, toxicity
from landfall.llm.near_duplicates import near_duplicates
from landfall.llm.packing import pack_documents
from landfall.llm.queries import language_model, toxicity_model
from landfall.llm.repeats import remove_repeats
from landfall.llm.token_counts import read_bytes, tokenizer_file
from landfall.session import checkpoint_dir
from landfall.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a likely language."""
    return docs.where(language.identify(language_model(spark, tables_dir), F.col("text"))["score"] >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return docs.where(toxicity.toxicity(toxicity_model(spark, tables_dir), F.col("text")) < 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents are linked from a similarity of 0.8.
    """
    dropped = near_duplicates(docs, id="doc_id", percent=80).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier.

    Half characters at the edge of a cut go too, and so do documents of which
    nothing is left.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeats(docs, id="doc_id", carry=rest, whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    texts = cut.select(F.col("id").alias("doc_id"), F.col("kept").cast("string").alias("text"), *[F.col("carried")[c].alias(c) for c in rest])
    return texts.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every token of the remaining documents in sequences of 2048."""
    return pack_documents(docs, ids=["doc_id"], tokenizer=read_bytes(spark, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored for the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
