"""Prepare a corpus for training: judge, deduplicate, decontaminate, mix and tokenise.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it keeps, with all
their columns; the last returns each document's place in the token store. :func:`run` stores
every stage's result as Parquet and hands it to the next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm import decontaminate, mixing, queries, similarity_join, site_quality, tokens
from tiermart.llm.storage import new_folder, stored


def _only(docs: DataFrame, doc_ids: DataFrame, how: str = "left_semi") -> DataFrame:
    chosen = doc_ids.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, F.col("doc_id") == F.col("_chosen"), how)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of low quality and toxic ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _only(docs, site_quality.judge_quality(docs, labels).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies."""
    groups = similarity_join.SimilarityJoin(docs).groups()
    return _only(docs, groups.where(F.col("doc_id") == F.col("component_id")))


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _only(docs, decontaminate.find_benchmark_passages(docs, benchmark), "left_anti")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out domains that exceed their share of the tokens; no document is used twice.

    The domains are learnt from all labelled documents, as few low or toxic ones are left in ``docs``.
    """
    examples = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rates = mixing.mix_to_targets(docs, queries.quality_domains(spark, sf_dir), queries.MIX, whole_domain="high", examples=examples)
    return _only(docs, rates.where(mixing.taken(F.col("doc_id"), F.col("rate"))))


def tokenised_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus to a token store and return each document's place, length and checksum in it."""
    path = new_folder(spark, "token-store")
    tokens.write_token_store(docs, path, queries.tokenizer_file("word_bpe_49k.json"))
    return tokens.document_digests(spark, path)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("mixing to target weights", mixed_documents),
    ("token store", tokenised_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
