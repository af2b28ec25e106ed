"""Corpus jobs over a folder of tables: one function per job, ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``documents.parquet`` and, where a job needs them, ``labels.parquet``,
``benchmark.parquet`` and ``conversations.parquet``. Intermediate tables go to the folder that
the session's ``spark.checkpoint.dir`` names. Tokenizer files are read from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm import (
    collocations, decontaminate, fertility, lang_id, line_dedup, mixing, sharding, similarity_join, site_quality, substring_dedup, tokens, vocabulary_audit,
)
from tiermart.llm.storage import new_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's place, length and checksum."""
    path = new_folder(spark, "token-store")
    tokens.write_token_store(_table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return tokens.document_digests(spark, path)


def text_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count words, symbols and repeats of every document and keep those that read like their language."""
    return fertility.apply_quality_rules(_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    A checksum of doc_id sets a quarter aside (``held_out``), on which accuracy can be measured.
    """
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = lang_id.learn_dictionaries(docs.where(~held_out))
    return lang_id.identify_languages(docs, dictionaries).withColumn("held_out", held_out)


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop long lines that five documents or more share; give each document's counts and remaining text's digest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def site_aware_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality and toxicity of every document from its text, its source and the source's part in its language."""
    return site_quality.judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def quality_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled documents by domain: toxic, high or low quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "high").when(F.col("quality") == 0, "low")
    return _table(spark, source_dir, "labels").select("doc_id", domain.alias("domain"))


#: Wanted shares of the tokens of a training corpus. A little toxic text lets a model learn to tell it.
MIX = {"high": 0.92, "low": 0.05, "toxic": 0.03}


def quality_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates at which all documents together meet the wanted shares of high, low and toxic text."""
    return mixing.mix_to_targets(_table(spark, source_dir, "documents"), quality_domains(spark, source_dir), MIX)


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that share three quarters of their 5-word shingles, directly or through others."""
    return similarity_join.SimilarityJoin(_table(spark, source_dir, "documents")).groups()


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or nearly so, and where."""
    return decontaminate.find_benchmark_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def repeated_string_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut 50-byte strings that an earlier document has; give each document's counts and remaining bytes' digest."""
    cut = substring_dedup.remove_repeated_strings(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_vocabularies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in vocabulary, and the terms that set each one off."""
    return vocabulary_audit.audit_sources(_table(spark, source_dir, "documents"))


def collocations_by_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrases of two or three words that stand together more often than chance has it, best first."""
    return collocations.mine_collocations(_table(spark, source_dir, "documents"))


#: Shards of a training corpus.
SHARDS = 24


def corpus_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in shards of equal row counts that can be skipped by language, source and size.

    ``size`` is what a document takes: its UTF-8 bytes and 8 more for its length. ``grown_shard``
    is null, as one shard more would move documents between all shards.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source"
    )
    properties = {"lang": sharding.text_order("lang"), "source": sharding.text_order("source"), "size": F.col("size")}
    return sharding.assign_shards(docs, properties, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
