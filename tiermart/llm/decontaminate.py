"""Find passages of evaluation benchmarks in a corpus.

Every benchmark item gets a SimHash fingerprint of its words. A document is read through windows
as long as the items, their fingerprints are looked up in an index of the items', and what lies
within the search radius is verified by the exact similarity of weighted word shingles. The
index splits fingerprints into blocks: two fingerprints within the radius differ by at most one
bit in some block, so looking up each block and its one-bit neighbours finds all of them.

A window can only reach the similarity if it shares a shingle with an item, so windows are laid
where the two line up on one. The work is done where the documents are read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm import textblocks as tb

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
#: Fingerprints have 8 blocks of 8 bits, so 15 differing bits leave one block with at most one.
RADIUS = 15
#: Items held in memory at a time; a larger benchmark is searched for in several passes.
ITEMS_PER_PASS = 50_000

_U64 = np.uint64
_BITS = _U64(1) << np.arange(64, dtype=_U64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tb.utf8(texts)
    starts, ends, firsts = tb.word_spans(data, offsets)
    return tb.span_hashes(data, starts, ends), firsts


def fingerprints(words: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit SimHash of each run of word hashes; every occurrence of a word adds to its weight."""
    result = np.zeros(len(begins), dtype=_U64)
    for at in range(0, len(begins), 4096):
        first, n = begins[at : at + 4096], lengths[at : at + 4096]
        edge = np.cumsum(n) - n
        run = words[np.arange(int(n.sum())) - np.repeat(edge, n) + np.repeat(first, n)]
        ones = np.add.reduceat(((run[:, None] & _BITS) != 0).astype(np.int32), edge, axis=0)
        result[at : at + 4096] = np.where(2 * ones > n[:, None], _BITS, _U64(0)).sum(axis=1, dtype=_U64)
    return result


class FingerprintIndex:
    """Finds all indexed fingerprints within :data:`RADIUS` bits of a query."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        self.blocks = []
        for b in range(8):
            values = (prints >> _U64(8 * b) & _U64(255)).astype(np.int64)
            order = np.argsort(values, kind="stable")
            self.blocks.append((order, np.searchsorted(values[order], np.arange(257))))

    def near(self, fingerprint: int) -> np.ndarray:
        found = []
        for b, (order, at) in enumerate(self.blocks):
            value = fingerprint >> 8 * b & 255
            for probe in (value, *(value ^ 1 << k for k in range(8))):
                found.append(order[at[probe] : at[probe + 1]])
        candidates = np.unique(np.concatenate(found))
        return candidates[np.bitwise_count(self.prints[candidates] ^ _U64(fingerprint)) <= RADIUS]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(place[: len(a)], minlength=len(values)), np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


class Benchmark:
    """Items of one pass, ready to be looked for."""

    def __init__(self, names: list, texts: pa.Array) -> None:
        words, firsts = _words(texts)
        long = np.flatnonzero(np.diff(firsts) >= SHINGLE_WORDS)
        self.names = [names[i] for i in long]
        self.length = np.diff(firsts)[long]
        self.index = FingerprintIndex(fingerprints(words, firsts[:-1][long], self.length)) if len(long) else None
        shingles, owner = tb.shingle_hashes(words, firsts, SHINGLE_WORDS)
        edges = np.searchsorted(owner, np.arange(len(firsts)))
        self.shingles = [shingles[edges[i] : edges[i + 1]] for i in long]
        flat = np.concatenate([*self.shingles, np.zeros(0, _U64)])
        item = np.repeat(np.arange(len(long)), [len(x) for x in self.shingles])
        place = np.concatenate([*(np.arange(len(x)) for x in self.shingles), np.zeros(0, np.int64)])
        order = np.argsort(flat, kind="stable")
        self.known, self.item, self.place = flat[order], item[order], place[order].astype(np.int64)

    def windows(self, shingles: np.ndarray, place: np.ndarray, firsts: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """(text, first word, words) of the windows that line up with an item on a shared shingle."""
        low = np.searchsorted(self.known, shingles, side="left")
        hit = np.flatnonzero(self.known[np.minimum(low, len(self.known) - 1)] == shingles)
        low = low[hit]
        n = np.searchsorted(self.known, shingles[hit], side="right") - low
        hit = np.repeat(hit, n)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        text = owner[hit]
        begin = np.maximum(place[hit] - self.place[entry], firsts[text])
        end = np.minimum(begin + self.length[self.item[entry]], firsts[text + 1])
        return np.unique(np.stack([text, begin, end - begin], axis=1), axis=0)


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())])


def _search(benchmark):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = benchmark.value
        for batch in batches:
            for block in tb.text_blocks(batch, "text"):
                words, firsts = _words(block.column("text"))
                shingles, owner = tb.shingle_hashes(words, firsts, SHINGLE_WORDS)
                if not len(shingles):
                    continue
                edges = np.searchsorted(owner, np.arange(len(firsts)))
                place = np.arange(len(shingles)) - edges[owner] + firsts[owner]
                windows = items.windows(shingles, place, firsts, owner)
                windows = windows[windows[:, 2] >= SHINGLE_WORDS]
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                prints = fingerprints(words, windows[:, 1], windows[:, 2])
                for (text, begin, n), fingerprint in zip(windows.tolist(), prints.tolist()):
                    at = edges[text] + begin - firsts[text]
                    for item in items.index.near(fingerprint).tolist():
                        similarity = weighted_similarity(shingles[at : at + n - SHINGLE_WORDS + 1], items.shingles[item])
                        if similarity >= MIN_SIMILARITY and similarity > best.get((text, item), (0.0,))[0]:
                            best[text, item] = (similarity, int(begin - firsts[text]), n)
                if best:
                    doc_ids = block.column("doc_id").to_pylist()
                    rows = [(doc_ids[text], items.names[item], begin, n, similarity) for (text, item), (similarity, begin, n) in best.items()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)], schema=_FOUND)

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in the texts of ``docs`` (doc_id, text).

    Returns, per document and item that it holds, the most similar window: doc_id, item_id,
    ``first_word`` (counted from 0), ``n_words`` and ``similarity`` of at least 0.75. Case
    and white space don't matter. Null texts and items of fewer than five words match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text")).where(F.col("text").isNotNull())
    passes = -(-items.count() // ITEMS_PER_PASS)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    ddl = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"
    found = spark.createDataFrame([], ddl)
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        held = Benchmark(some.column("item_id").to_pylist(), some.column("text").combine_chunks())
        if held.names:
            found = found.union(texts.mapInArrow(_search(spark.sparkContext.broadcast(held)), ddl))
    return found
