"""Tokenise a corpus into a binary token store with random access.

Documents are range-partitioned by id, tokenised in id order and written in segments. A
segment holds the ids of whole documents as directly addressable codes, so a reader can
fetch any token or any document without decoding the rest. Segments are rows of a Parquet
folder, which gives atomic commits and works on every file system that Spark writes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm import textblocks as tb
from tiermart.llm.pieces import letter_bpe
from tiermart.llm.token_codes import Codes, encode

#: Ids that a segment holds before the next one begins; a longer document has a segment of its own.
SEGMENT_TOKENS = 500_000

SEGMENT_SCHEMA = "part int, before bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"

def _segments(tokenizer_path: str, end_id: int, segment_tokens: int):
    schema = pa.schema(
        [("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = letter_bpe(tokenizer_path)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        ids: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            row = [part, before, sum(lengths), doc_ids, lengths, encode(np.concatenate(ids))]
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, schema)], schema=schema)

        for batch in batches:
            for block in tb.text_blocks(batch, "text"):
                found, at = tokenizer.encode(*tb.utf8(block.column("text")))
                for doc_id, a, b in zip(block.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    doc_ids.append(doc_id)
                    lengths.append(b - a + 1)
                    ids += [found[a:b], np.array([end_id], dtype=np.uint32)]
                if sum(lengths) >= segment_tokens:
                    yield segment()
                    before, doc_ids, lengths, ids = before + sum(lengths), [], [], []
        if doc_ids:
            yield segment()

    return run


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Tokenise ``docs`` (doc_id, text) into a token store at ``path``, in ascending doc_id order.

    ``end_id`` follows each document's ids. A null or empty text has that id alone. Rows with a
    null doc_id come first; rows that share a doc_id all stay, in no set order. Other columns
    are ignored. ``path`` must not exist yet.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    segments = ordered.mapInArrow(_segments(tokenizer_path, end_id, segment_tokens), SEGMENT_SCHEMA)
    segments.write.option("compression", "zstd").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The store's segments with ``start``, the number of ids in all segments before each."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One total per written partition, whatever the size of the corpus.
    totals = sorted(segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = np.cumsum([0, *(r["n"] for r in totals)])
    shift: Column = F.lit(0).cast("bigint")
    if totals:
        shifts = [0] * (totals[-1]["part"] + 1)
        for r, b in zip(totals, before.tolist()):
            shifts[r["part"]] = b
        shift = F.element_at(F.lit(shifts).cast("array<bigint>"), F.col("part") + 1)
    return segments.withColumn("start", shift + F.col("before"))


def _documents(digest: bool):
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]
    schema = pa.schema([*fields, ("ids_crc32", pa.int64()) if digest else ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["codes"]).all().astype("<u4")
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                parts = [ids[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                last = pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()) if digest else pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), last], schema=schema)

    return run


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token store: doc_id, start (ids before it in the store), n_tokens, ids."""
    return read_segments(spark, path).mapInArrow(_documents(False), "doc_id bigint, start bigint, n_tokens bigint, ids array<int>")


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_documents`, with the CRC-32 of each document's ids (little-endian uint32) in place of them."""
    return read_segments(spark, path).mapInArrow(_documents(True), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
