"""Corpus jobs over a folder of tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.llm import (alignment, archives, filter_audit, language, leaks, near_duplicates, packing, repeats, secrets, suffix_tree,
                          token_files, vectors)
from aislekit.llm.common import read_table
from aislekit.llm.encoding import tokenizer_path
from aislekit.session import checkpoint_root, new_run_id


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and linked credential parts of every document."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 2,048 ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token-id files and reads each document's position and checksum back from them."""
    folder = f"{checkpoint_root(spark)}/aislekit-tokens-{new_run_id()}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, folder)


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among the embeddings of each label."""
    return vectors.link_vectors(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the crawled pages to WARC archives and reads every record back."""
    folder = f"{checkpoint_root(spark)}/aislekit-archives-{new_run_id()}"
    archives.write_archives(read_table(spark, data_dir, "pages"), folder)
    return archives.page_records(archives.read_archives(spark, folder))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word runs that earlier documents have."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that training documents hold."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are."""
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    return suffix_tree.score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
