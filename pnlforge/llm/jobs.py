"""One entry point ``(spark, source_dir) -> DataFrame`` per corpus operator, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.contamination import find_contamination
from pnlforge.llm.jaccard_join import similar_documents
from pnlforge.llm.language import fit_languages, identify_languages
from pnlforge.llm.mixing import mix_sources
from pnlforge.llm.passages import repeated_passages
from pnlforge.llm.pii import find_personal_data
from pnlforge.llm.quality import fit_quality, score_quality
from pnlforge.llm.reply_trees import choose_paths, format_paths, summarise, thread_nodes
from pnlforge.llm.secret_scan import find_secrets
from pnlforge.llm.tables import read_table
from pnlforge.llm.token_counts import count_tokens
from pnlforge.llm.vector_search import nearest_vectors


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from a model that has seen two of three parts of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.shares")


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Every conversation written with the turn template, described by what reads back from it."""
    paths = choose_paths(thread_nodes(messages))
    return summarise(format_paths(paths)).withColumnRenamed("tree_id", "conv_id").drop("path")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats windows of benchmark items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "contamination.*", (F.col("contamination.n_hit") > 0).alias("contaminated")).drop("cleaned", "ranges", "items")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(read_table(spark, source_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    return find_secrets(read_table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets.*")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    found = find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "pii.*").drop("redacted")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, source_dir, "documents").select("doc_id", "text"), path)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "tokens.*")


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that links of at least 85 % shingle similarity connect."""
    return similar_documents(read_table(spark, source_dir, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), "vec_id % 20 = 0")


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share with earlier ones."""
    return repeated_passages(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, from a model that has seen the labels of three of four parts of them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))
