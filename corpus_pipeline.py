"""From raw documents to token files for training, in five stages.

1. Texts of poor quality are rejected.
2. Of near-duplicate documents one stays.
3. Documents that contain benchmark items are removed.
4. Sources are mixed, so that large ones don't crowd out small ones.
5. What is left is written as token ids.

Each stage takes the documents that the one before it kept.  ``run`` writes them as
Parquet in between, into a new folder that all executors share, so a lost executor
costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.decontamination import find_benchmark_items
from tillwise.llm.near_duplicates import near_duplicate_classes
from tillwise.llm.quality_classifier import fit_on_labels, score_quality
from tillwise.llm.source_mixing import mix_sources
from tillwise.llm.token_files import token_digests, write_and_read

LEAST_QUALITY = 0.7


def good_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier accepts; it learns from those that have labels."""
    network = fit_on_labels(documents, tables.read(spark, data_dir, "labels"))
    score = tables.free_name(documents, "score")
    return score_quality(documents, network, score).where(F.col(score) >= LEAST_QUALITY).select(documents.columns)


def one_of_each(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id.

    Of rows that repeat an id with the same text, or have no id and the same text, one stays.
    """
    copies = near_duplicate_classes(documents).where("class_id != doc_id").select("doc_id")
    kept = documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    repeated = tables.settled(documents.groupBy("doc_id").count().where("count > 1").select(F.struct("doc_id").alias("id")))
    if repeated.isEmpty():
        return kept
    again = F.struct("doc_id").eqNullSafe(F.col("id"))
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def free_of_benchmarks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark item.  They are told apart by their text, so they need no id."""
    key = tables.free_name(documents, "text_hash")
    keyed = documents.withColumn(key, F.xxhash64("text"))
    found = find_benchmark_items(keyed.select(F.col(key).alias("doc_id"), "text"), tables.read(spark, data_dir, "benchmark"))
    found = tables.settled(found.select(F.col("doc_id").alias(key)))
    return keyed.join(found, key, "left_anti").select(documents.columns)


def mixed(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents, repeated or left out to balance their sources, in random order."""
    return mix_sources(documents)


def tokenized(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """What the token files hold of each document: its place, length and checksum."""
    return token_digests(write_and_read(documents))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mixing", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one does."""
    documents = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = tables.new_folder(spark, name.replace(" ", "_"))
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
