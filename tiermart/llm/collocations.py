"""Mine texts for phrases whose words stand together more often than chance has it.

Phrases are counted level by level. A phrase can only be frequent if its first words are, so the
phrases of ``k`` words that may be frequent come from the continuations of those with ``k - 1``.
These candidates are broadcast as a trie; tasks match it at every word of their texts at once, add up the
matches, and note by which words they continue, provided that the words after the first may be frequent as well. Spark sums the
counts of all tasks.

A broadcast trie has a bounded size. More candidates than fit into one are split over several,
and the texts are read once for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm.double_array import DoubleArray
from tiermart.llm.storage import stored
from tiermart.llm.textblocks import span_hashes, text_blocks, utf8

UNKNOWN = "und"
MIN_COUNT = 10
MAX_WORDS = 3
TOP_PHRASES = 2000
#: A phrase that makes up this percentage of a shorter one inside it replaces it.
ABSORBED_PERCENT = 50
SCALE = 1_000_000

#: Bytes of candidate phrases in one trie.
TRIE_BYTES = 8_000_000
#: Bytes of text matched at once, and those taken from a batch before.
_BLOCK_BYTES, _BATCH_BYTES = 500_000, 2_000_000
#: Phrases gathered before they are counted.
_HELD_PHRASES = 200_000
#: Marks for hashes of candidates. With more candidates than marks, texts yield needless phrases, but all needed ones.
_MARKS = 1 << 27

_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A-Z become a-z, tabs spaces, and all that ends a piece of text a newline.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS))
_COUNTS = "lang string, phrase string, words int, n bigint"


def _plain_blocks(texts: list[bytes]) -> Iterator[np.ndarray]:
    """``texts`` in blocks of lower-case words with one space between them and newlines between pieces."""
    text = b"\n".join(texts).translate(_PLAIN)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    start = 0
    while start < len(text):
        stop = text.find(b"\n", start + _BLOCK_BYTES)
        stop = len(text) if stop < 0 else stop
        yield np.frombuffer(text, dtype=np.uint8, count=stop - start, offset=start)
        start = stop + 1


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and piece of every word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = (data != 32) & (data != 10)
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    return starts, np.flatnonzero(edges == -1), np.searchsorted(np.flatnonzero(data == 10), starts)


def _phrases(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1], dtype=np.int32) + np.repeat((starts - offsets[:-1]).astype(np.int32), ends - starts)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def _rows(lang: str, phrases: pa.Array, words: int, n: pa.Array) -> pa.RecordBatch:
    size = len(phrases)
    return pa.RecordBatch.from_arrays([pa.array([lang] * size, pa.string()), phrases.cast(pa.binary()).cast(pa.string()), pa.array(np.full(size, words, np.int32)), n], ["lang", "phrase", "words", "n"])


def _bits(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of each span's hash in ``marks``."""
    places = span_hashes(data, starts, ends, fold_case=False) % np.uint64(8 * len(marks))
    return places >> np.uint64(3), (places & np.uint64(7)).astype(np.uint8)


def _mark(phrases: pa.Array, marks: np.ndarray) -> None:
    for start in range(0, len(phrases), 50_000):
        data, offsets = utf8(phrases.slice(start, 50_000))
        byte, bit = _bits(data, offsets[:-1], offsets[1:], marks)
        np.bitwise_or.at(marks, byte, np.uint8(1) << bit)


def _marked(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> np.ndarray:
    byte, bit = _bits(data, starts, ends, marks)
    return marks[byte] >> bit & 1 == 1


def _scan(words: int, tries: Broadcast | None, extend: bool):
    """Count candidates, phrases of ``words`` words, in texts; with ``extend`` also all phrases that are one word longer.

    ``tries`` holds each language's candidates as a trie and as an array, and the marks of all candidates, also those of other
    tries. Without tries ``words`` is 0, and every word of a text is an extension.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates, marks = tries.value if tries else ({}, None)
        longer: dict[str, list[pa.Array]] = {}

        def extensions(lang: str) -> pa.RecordBatch:
            found = pc.value_counts(pa.chunked_array(longer.pop(lang)))
            return _rows(lang, found.field("values"), words + 1, found.field("counts"))

        counts = {lang: np.zeros(len(phrases), dtype=np.int64) for lang, (_, phrases) in candidates.items()}
        for batch in (block for batch in batches for block in text_blocks(batch, "text", _BATCH_BYTES)):
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                if tries and lang not in candidates:
                    continue
                for data in _plain_blocks(batch.column("text").filter(pc.equal(langs, lang)).to_pylist()):
                    starts, ends, piece = _words(data)
                    at = np.arange(max(0, len(starts) - max(0, words - 1)))
                    if tries:
                        at = at[piece[at] == piece[at + words - 1]]
                        found = candidates[lang][0].match(data, starts[at], ends[at + words - 1])
                        at, found = at[found >= 0], found[found >= 0]
                        counts[lang] += np.bincount(found, minlength=len(counts[lang]))
                    if extend:
                        at = at[at + words < len(starts)]
                        at = at[piece[at] == piece[at + words]]
                        if tries:
                            at = at[_marked(data, starts[at + 1], ends[at + words], marks)]
                        longer.setdefault(lang, []).append(_phrases(data, starts[at], ends[at + words]))
                if sum(map(len, longer.get(lang, []))) > _HELD_PHRASES:
                    yield extensions(lang)
            # Workers are used again, and Arrow would keep what earlier blocks took.
            pa.default_memory_pool().release_unused()
        for lang in list(longer):
            yield extensions(lang)
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield _rows(lang, candidates[lang][1].take(pa.array(seen)), words, pa.array(n[seen]))
        pa.default_memory_pool().release_unused()

    return run


def _sorted_phrases(candidates: DataFrame) -> pa.Table:
    table = candidates.select("lang", F.col("phrase").cast("binary").alias("phrase")).toArrow()
    return table.sort_by([("lang", "ascending"), ("phrase", "ascending")])


def _tries(table: pa.Table) -> dict[str, tuple[DoubleArray, pa.Array]]:
    """A trie and the sorted phrases of each language."""
    tries = {}
    for lang in table["lang"].unique().to_pylist():
        phrases = table.filter(pc.equal(table["lang"], lang))["phrase"].combine_chunks().cast(pa.large_binary())
        _, offsets, data = phrases.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[phrases.offset : phrases.offset + len(phrases) + 1]
        tries[lang] = DoubleArray(np.frombuffer(data, dtype=np.uint8), offsets), phrases
    return tries


def count_phrases(texts: DataFrame, min_count: int, max_words: int, trie_bytes: int = TRIE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that ``texts`` (lang, text as bytes) hold ``min_count`` times or more.

    Returns them as lang, phrase, words, n, and the number of all words by language.
    """
    spark = texts.sparkSession

    def scan(words: int, tries: Broadcast | None) -> DataFrame:
        rows = texts.mapInArrow(_scan(words, tries, words < max_words), _COUNTS)
        counts = rows.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
        # Rare words still count towards a language's total; nothing needs rare phrases.
        return stored(counts.where(F.col("n") >= min_count) if tries else counts, f"phrases-{words}")

    longer = scan(0, None)
    totals = longer.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = []
    for words in range(1, max_words + 1):
        candidates = longer.where((F.col("words") == words) & (F.col("n") >= min_count))
        size = candidates.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0
        parts = 1 + size // trie_bytes
        marks = np.zeros(_MARKS // 8, dtype=np.uint8)
        candidates = candidates.withColumn("part", F.pmod(F.xxhash64("lang", "phrase"), F.lit(parts)))
        for part in range(parts):
            _mark(_sorted_phrases(candidates.where(F.col("part") == part))["phrase"].combine_chunks(), marks)
        scans = []
        for part in range(parts):
            tries = spark.sparkContext.broadcast((_tries(_sorted_phrases(candidates.where(F.col("part") == part))), marks))
            scans.append(scan(words, tries))
            tries.unpersist()
        longer = reduce(DataFrame.unionByName, scans)
        frequent.append(longer.where(F.col("words") == words))
    return reduce(DataFrame.unionByName, frequent), totals


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with a, l, r and score of the cut at which their parts attract each other least.

    Counts may have 15 digits: their products fit into decimals.
    """
    cuts = phrases.where("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("_left", F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("cut"))).withColumn("_right", F.substring("phrase", F.length("_left") + 2, F.length("phrase")))
    for part, count in (("_left", "l"), ("_right", "r")):
        counts = phrases.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("n").alias(count))
        cuts = cuts.join(counts, (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("_part"))).drop("_lang", "_part")
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("n", "l", "r"))
    score = F.call_function("div", a * a * F.lit(SCALE).cast("decimal(7,0)"), left * right)
    weakest = cuts.groupBy("lang", "phrase", "words", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    return weakest.select("lang", "phrase", "words", "a", "weakest.l", "weakest.r", "weakest.score")


def _absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """lang and phrase of those that a longer frequent phrase contains and replaces."""
    words = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: F.array_join(F.slice(words, first, size), " ")),
        )
    )
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return most.join(phrases, ["lang", "phrase"]).where(100 * F.col("longer") >= percent * F.col("n")).select("lang", "phrase")


def mine_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP_PHRASES, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (text, lang).

    Returns lang, rank, phrase, a, l, r, n, score. A phrase has 2 to ``max_words`` words of one
    piece of text, between marks such as full stops, commas and line ends; A-Z count as a-z. It occurs ``a`` times,
    ``min_count`` at least. Of all cuts in two the one with the lowest a * a / (l * r) counts, in
    millionths, where its parts occur ``l`` and ``r`` times. ``n`` is the number of words of the language. Phrases
    are left out that lie within a longer one with ``absorbed_percent`` of their occurrences. Ties
    are ranked by ``a``, then by phrase. Documents without a language count as ``und``; null texts
    hold no words; repeated rows count each time; other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text")).where(F.col("text").isNotNull())
    phrases, totals = count_phrases(texts, min_count, max_words)
    left = _scored(phrases).join(_absorbed(phrases, absorbed_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
