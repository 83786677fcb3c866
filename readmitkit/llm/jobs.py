"""The corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from readmitkit.llm import (
    archives,
    bpe,
    decontamination,
    language,
    language_model,
    passages,
    personal_data,
    quality,
    ranked_search,
    simhash,
    token_counts,
)
from readmitkit.session import checkpoint_dir, path_in
from readmitkit.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document and whether it exceeds 1,024 tokens."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judged_documents(docs, quality.learn_quality(docs, read_table(spark, data_dir, "labels")))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and their decoded bytes, as digests."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.tiktoken"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    return passages.without_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records as they are read back from the archives."""
    return archives.archive_and_read_back(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, exactly or with few changed words."""
    return decontamination.contaminated_documents(read_table(spark, data_dir, "documents"),
                                                  read_table(spark, data_dir, "benchmark"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and spans."""
    return personal_data.personal_data(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of the training documents."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, by ranked search."""
    path = path_in(checkpoint_dir(spark), f"index-{uuid.uuid4().hex}")
    index = ranked_search.build_index(read_table(spark, data_dir, "documents"), path)
    return ranked_search.search(index, read_table(spark, data_dir, "benchmark"))
