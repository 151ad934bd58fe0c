"""Corpus queries: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import language, toxicity
from landfall.llm.alignment import align_tokens, count_links
from landfall.llm.mixing import queue_documents, serve
from landfall.llm.near_duplicates import near_duplicates
from landfall.llm.nearest import largest_inner_products
from landfall.llm.packing import pack_documents
from landfall.llm.quality import apply_host_rules, measure_documents
from landfall.llm.repeats import remove_repeats
from landfall.llm.sharding import shuffle_into_shards
from landfall.llm.token_counts import count_tokens, read_bytes, tokenizer_file
from landfall.llm.unigram import encode_documents
from landfall.session import cut_lineage
from landfall.sources.tables import read_table


def held_out() -> Column:
    """A fifth of the documents, kept out of all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def uniform_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over 16 shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs, shards=16, keys=["doc_id"]).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document, and whether it and its host pass."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    # The measures are small next to the texts and are read twice: per host and per document.
    measured = cut_lineage(measure_documents(docs).drop("text"))
    return apply_host_rules(measured, host="source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure_rate",
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    model = read_bytes(spark, tokenizer_file("piece_bpe_32k.model"))
    counted = count_tokens(docs, ids=["doc_id"], model=model)
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048."""
    docs = read_table(spark, tables_dir, "documents")
    tokenizer = read_bytes(spark, tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(docs, ids=["doc_id"], tokenizer=tokenizer)


def language_model(spark: SparkSession, tables_dir: str) -> language.LanguageModel:
    """Language model of the labelled documents that are not held out."""
    return language.train(read_table(spark, tables_dir, "documents").where(~held_out()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, predicted from its whole text."""
    model = language_model(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    predicted = docs.withColumn("found", language.identify(model, F.col("text")))
    return predicted.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Toxicity model of the documents that are not held out.

    Only the toxic labels mark examples; the labels' toxic share is the prior.
    """
    labels = read_table(spark, tables_dir, "labels").where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.01
    docs = read_table(spark, tables_dir, "documents").where(~held_out()).select("doc_id", "text")
    return toxicity.train(docs, labels.where("toxic = 1"), "doc_id", prior)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from its whole text."""
    model = toxicity_model(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity.toxicity(model, F.col("text")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document to keep."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), id="doc_id", percent=85)
    return groups.withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x).cast("double")))
    return largest_inner_products(rows, "vec_id", scaled, F.col("vec_id") % 50 == 0, k=5)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"), id="doc_id")
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram piece ids of every document, and whether they decode to its text."""
    model = read_bytes(spark, tokenizer_file("piece_bpe_32k.model"))
    return encode_documents(read_table(spark, tables_dir, "documents"), ids=["doc_id"], model=model)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    queued = queue_documents(read_table(spark, tables_dir, "documents"), ids=["doc_id"])
    taken = serve(queued).groupBy("row").agg(F.sum("words").alias("taken"))
    return queued.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    tokenizer, model = (read_bytes(spark, tokenizer_file(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), ["doc_id"], tokenizer, model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), tokenizer, model)
    # The last tokens of a group are its one link.
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
