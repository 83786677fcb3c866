"""Prepares a corpus of documents for language-model training, in five stages.

Each stage works on what the one before it kept, and is stored before the next
one starts.  Stages but the last return the columns of the input table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.llm import bpe, decontamination, jobs, language, personal_data, simhash
from readmitkit.session import checkpoint_dir, path_in
from readmitkit.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that rows are labelled with, and those without a letter.

    Null and empty texts go too.
    """
    profiles = language.profiles_of_documents(docs)
    found = language.language_of(F.col("text"), profiles)
    # One condition, as Spark would predict once for each of two.
    score = F.when(found["lang_pred"] != language.UNDETERMINED, found["score"])
    return docs.where(score >= language.least_usual_score(docs, profiles))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id.

    Ids can be missing or repeated, so each row gets a key of its own, which is stored to stay the same.
    Null and empty texts count as copies of each other.
    """
    key = "row key"
    path = path_in(checkpoint_dir(spark), f"keyed-{uuid.uuid4().hex}")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = simhash.near_duplicate_groups(keyed, id_column=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    kept = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(F.min_by(key, first).alias(key))
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, exactly or nearly; null and empty texts stay."""
    for index in decontamination.benchmark_blocks(read_table(spark, data_dir, "benchmark")):
        docs = docs.where(F.size(decontamination.benchmark_matches(F.col("text"), index)) == 0)
    return docs


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters again, where they are counted.

    Null texts and their counts stay as they are.
    """
    masked = personal_data.redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    size = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return masked.withColumn("n_chars", size)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document; null and empty texts have none."""
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    rows = docs.select("doc_id", "lang", "source", bpe.encoded(F.col("text"), ranks).alias("token_ids"))
    return rows.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data masking", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage is stored under the checkpoint folder."""
    folder = path_in(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = path_in(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
