"""Remove byte strings that already stand in an earlier document.

Every string of :data:`LENGTH` bytes that also starts in a document with a smaller id is cut
out, overlaps included. Positions are far too many to sort across a cluster, so strings meet by
anchors: of the grams in a string the one with the least hash, which is the same wherever the
string stands. An anchor whose whole surroundings stand in an earlier document settles all strings around it at once.
Only where surroundings differ, at the edges of repeated passages, are the bytes themselves
compared, by bucket-pointer refinement. Equal strings have their anchor at the same place. So strings
are put into buckets by their bytes before the anchor, and these are refined by sorting on the
bucket of the later offset where the anchor stands. All lengths reuse the buckets of one sorting, and strings
that are alone in a bucket take no further part.

A phrase that very many documents hold, each with other text around it, has too many pieces for
one task. Its strings are dealt out by their own hashes, and the smallest doc_id of each is
found by partial sums. Likewise, each task settles what it can of a common anchor before it sends the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm import textblocks as tb
from tiermart.llm.storage import stored

LENGTH = 50
GRAM = 16
#: Grams in a string, less one: how far a string can begin before its anchor.
REACH = LENGTH - GRAM
#: Anchors that one task compares at a time, and that a task gathers before it sends them.
RANGE_ANCHORS = 1_000_000
#: Surroundings of one gram that a task sends to be compared with those of other tasks. Two would
#: do to show that they differ; the rest go straight to the comparison by bytes.
SENT_AROUND = 100
#: Pieces around one gram that one task compares. Strings of a gram with more are dealt out singly.
MOST_PIECES = 100_000

_U64 = np.uint64
_ANCHOR = np.dtype([("gram", "<u8"), ("around", "<u8"), ("doc_id", "<i8"), ("position", "<i4")])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, gram hash, hash of the surroundings) of the anchors of all texts in ``data``."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, _U64), np.zeros(0, _U64)
    at = np.arange(len(data) - GRAM + 1)
    grams = tb.span_hashes(data, at, at + GRAM, fold_case=False) | _U64(1)
    least = _sliding(grams, REACH + 1, np.minimum)
    # Strings that would cross into the next text don't count.
    text = np.searchsorted(offsets, np.arange(len(least)), side="right") - 1
    least[np.arange(len(least)) + LENGTH > offsets[text + 1]] = 0
    padded = np.concatenate([np.zeros(REACH, _U64), least, np.zeros(REACH, _U64)])
    chosen = np.flatnonzero(_sliding(padded, REACH + 1, np.maximum) == grams)
    text = np.searchsorted(offsets, chosen, side="right") - 1
    begins, ends = np.maximum(chosen - REACH, offsets[text]), np.minimum(chosen + LENGTH, offsets[text + 1])
    around = tb.mix(tb.span_hashes(data, begins, ends, fold_case=False) + (chosen - begins).astype(_U64))
    return chosen, grams[chosen], around


def _by_surroundings(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``rows`` in order of gram, surroundings and doc_id; for each its gram's number, whether it is
    the first with its surroundings, and whether an earlier document has these."""
    rows = rows[np.lexsort((rows["doc_id"], rows["around"], rows["gram"]))]
    new_gram = np.ones(len(rows), dtype=bool)
    new_gram[1:] = rows["gram"][1:] != rows["gram"][:-1]
    new_around = new_gram.copy()
    new_around[1:] |= rows["around"][1:] != rows["around"][:-1]
    earliest = rows["doc_id"][np.flatnonzero(new_around)][np.cumsum(new_around) - 1]
    return rows, np.cumsum(new_gram) - 1, new_around, rows["doc_id"] > earliest


def split_common(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors to compare with those of other tasks, and anchors of common grams that need no such
    comparison: gram 0 where an earlier document has the surroundings, else to compare by bytes."""
    order = np.argsort(rows["gram"], kind="stable")
    gram = rows["gram"][order]
    begins = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    count = np.diff(np.append(begins, len(gram)))
    common = np.repeat(count > SENT_AROUND, count)
    if not common.any():
        return rows, rows[:0]
    several, number, new_around, settled = _by_surroundings(rows[order[common]])
    place = np.cumsum(new_around)
    place -= place[np.searchsorted(number, number)]
    several["gram"][settled] = 0
    decided = settled | (place >= SENT_AROUND)
    return np.concatenate([rows[order[~common]], several[~decided]]), several[decided]


def _send(ranges: int):
    def packed(rows: np.ndarray) -> pa.RecordBatch:
        rows, decided = split_common(rows)
        # Decided anchors have ranges of their own, below 0, which spread them by document.
        target = np.concatenate([
            (rows["gram"] // _U64(2) % _U64(ranges)).astype(np.int64),
            -1 - (tb.mix(decided["doc_id"].astype(_U64)) % _U64(ranges)).astype(np.int64),
        ])
        rows = np.concatenate([rows, decided])
        order = np.argsort(target, kind="stable")
        names, begins = np.unique(target[order], return_index=True)
        rows = rows[order]
        blobs = [rows[a:b].tobytes() for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(rows)])]
        return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(blobs, pa.binary())], names=["range", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in tb.text_blocks(batch, "text"):
                data, offsets = tb.utf8(block.column("text"))
                position, gram, around = anchors(data, offsets)
                text = np.searchsorted(offsets, position, side="right") - 1
                rows = np.empty(len(position), dtype=_ANCHOR)
                rows["gram"], rows["around"], rows["position"] = gram, around, position - offsets[text]
                rows["doc_id"] = block.column("doc_id").to_numpy()[text]
                held.append(rows)
                size += len(rows)
                if size > RANGE_ANCHORS:
                    yield packed(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield packed(np.concatenate(held))

    return run


def _settle(table: pa.Table) -> pa.Table:
    """Anchors whose surroundings an earlier document has (null gram), and those to compare by bytes."""
    rows = np.frombuffer(b"".join(table.column("packed").to_pylist()), dtype=_ANCHOR)
    if table.column("range")[0].as_py() < 0:
        return _verdicts(rows, rows["gram"] == 0, rows["gram"] > 0)
    rows = rows[np.argsort(rows["gram"], kind="stable")]
    same = rows["gram"][1:] == rows["gram"][:-1]
    rows = rows[np.append(same, False) | np.insert(same, 0, False)]
    rows, gram, new_around, settled = _by_surroundings(rows)
    unsure = ~settled & (np.bincount(gram, new_around)[gram] > 1 if len(rows) else settled)
    return _verdicts(rows, settled, unsure)


def _verdicts(rows: np.ndarray, settled: np.ndarray, unsure: np.ndarray) -> pa.Table:
    chosen = settled | unsure
    grams = pa.array((rows["gram"] // _U64(2)).astype(np.int64)[chosen], mask=settled[chosen])
    return pa.table({"doc_id": rows["doc_id"][chosen], "position": rows["position"][chosen].astype(np.int64), "gram": grams})


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, doc_id, asked in zip(batch.column("text"), batch.column("doc_id").to_pylist(), batch.column("asked").to_pylist()):
            data = text.as_buffer().to_pybytes()
            positions = [a["position"] for a in asked]
            pieces = [data[max(0, p - REACH) : p + LENGTH] for p in positions]
            columns = [pa.array([a["gram"] for a in asked], pa.int64()), pa.array([doc_id] * len(asked), pa.int64()), pa.array(positions, pa.int64()), pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["gram", "doc_id", "position", "piece"])


def _begin(pieces: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Where each piece begins in its document."""
    return np.maximum(pieces.column("position").to_numpy() - REACH, 0)


def _refined(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``rows`` (one string each), and how many first bytes each shares with the one before it in that order."""
    n, width = rows.shape
    grams = np.zeros((n, -(-width // 8) * 8), dtype=np.uint8)
    grams[:, :width] = rows
    order = np.lexsort(grams.view(">u8").astype(_U64).T[::-1])
    same = rows[order[1:]] == rows[order[:-1]]
    return order, np.append(0, np.where(same.all(axis=1), width, same.argmin(axis=1)))


def _bucket(refined: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """Bucket of each string by its first ``depth`` bytes; -1 for one that is alone."""
    order, shared = refined
    new = shared < depth
    new[:1] = True
    number = np.cumsum(new) - 1
    number[np.bincount(number)[number] < 2] = -1
    bucket = np.empty_like(number)
    bucket[order] = number
    return bucket


def repeated_strings(data: np.ndarray, offsets: np.ndarray, anchor: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the string that begins 0 to :data:`REACH` bytes before each piece's anchor.

    ``anchor`` is the place of the anchor in its piece. One row per piece and one column per distance.
    """
    at, last = offsets[:-1] + anchor, max(0, len(data) - 1)
    behind = np.stack([data[np.minimum(at + k, last)] for k in range(LENGTH)], axis=1)
    before = np.stack([data[np.maximum(at - k, 0)] for k in range(1, REACH + 1)], axis=1)
    behind, before = _refined(behind), _refined(before)
    repeated = np.zeros((len(at), REACH + 1), dtype=bool)
    for distance in range(REACH + 1):
        bucket, later = _bucket(before, distance), _bucket(behind, LENGTH - distance)
        asked = np.flatnonzero((bucket >= 0) & (later >= 0) & (anchor >= distance) & (at + LENGTH - distance <= offsets[1:]))
        if not len(asked):
            continue
        bucket = bucket[asked] * len(at) + later[asked]
        order = np.argsort(bucket)
        bucket, asked = bucket[order], asked[order]
        begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        earliest = np.minimum.reduceat(doc_id[asked], begins)
        repeated[asked, distance] = doc_id[asked] > np.repeat(earliest, np.diff(np.append(begins, len(asked))))
    return repeated


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every string of :data:`LENGTH` bytes in the pieces."""
    for batch in batches:
        for block in tb.text_blocks(batch, "piece"):
            data, offsets = tb.utf8(block.column("piece"))
            at = np.arange(max(0, len(data) - LENGTH + 1))
            piece = np.searchsorted(offsets, at, side="right") - 1
            whole = at + LENGTH <= offsets[piece + 1]
            at, piece = at[whole], piece[whole]
            strings = tb.span_hashes(data, at, at + LENGTH, fold_case=False).view(np.int64)
            begin = _begin(block)[piece] + at - offsets[piece]
            yield pa.RecordBatch.from_arrays([pa.array(strings), pa.array(block.column("doc_id").to_numpy()[piece]), pa.array(begin)], names=["string", "doc_id", "begin"])


def _common_strings(pieces: DataFrame) -> DataFrame:
    """Spans of the strings in ``pieces`` that an earlier document has, found without gathering pieces."""
    strings = stored(pieces.mapInArrow(_single_strings, "string bigint, doc_id bigint, begin bigint"), "common-strings")
    owners = strings.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = strings.join(owners, "string").where(F.col("doc_id") > F.col("first"))
    return repeated.select("doc_id", "begin", (F.col("begin") + LENGTH).alias("end"))


def _refine(table: pa.Table) -> pa.Table:
    """Spans of the pieces that an earlier document has, from buckets of equal strings."""
    data, offsets = tb.utf8(table.column("piece").combine_chunks())
    doc_id, position = table.column("doc_id").to_numpy(), table.column("position").to_numpy()
    # In order of where the strings begin, between two columns without any.
    repeated = np.pad(repeated_strings(data, offsets, position - _begin(table), doc_id)[:, ::-1], ((0, 0), (1, 1)))
    piece, first = np.nonzero(repeated[:, 1:] & ~repeated[:, :-1])
    _, beyond = np.nonzero(repeated[:, :-1] & ~repeated[:, 1:])
    begin = position[piece] - REACH
    return pa.table({"doc_id": doc_id[piece], "begin": begin + first, "end": begin + beyond - 1 + LENGTH})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, cuts in zip(batch.column("text"), batch.column("cuts")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            cut = np.zeros(len(data) + 1, dtype=np.int64)
            if cuts.is_valid:
                edges = cuts.values.flatten()
                np.add.at(cut, edges[0].to_numpy(), 1)
                np.add.at(cut, np.minimum(edges[1].to_numpy(), len(data)), -1)
            gone = np.cumsum(cut)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.insert(gone[:-1], 0, False)).sum()) if len(gone) else 0)
            kept.append(data[~gone].tobytes())
        columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document has out of ``docs`` (doc_id, text).

    Strings are judged on the texts as given, in UTF-8, and never cross documents. Returns one
    row per input row: doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (separate runs removed) and
    ``kept``, the remaining bytes, which may end or begin within a character. A null text is an
    empty one. Rows with a null doc_id are returned whole and rows that share one count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    named = texts.where(F.col("doc_id").isNotNull())
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, size // (16 * RANGE_ANCHORS))
    sent = named.mapInArrow(_send(ranges), "range bigint, packed binary")
    found = stored(sent.groupBy("range").applyInArrow(_settle, "doc_id bigint, position bigint, gram bigint"), "anchors")
    around = found.where(F.col("gram").isNull()).select("doc_id", F.greatest(F.col("position") - REACH, F.lit(0)).alias("begin"), (F.col("position") + LENGTH).alias("end"))
    asked = found.where(F.col("gram").isNotNull()).groupBy("doc_id").agg(F.collect_list(F.struct("position", "gram")).alias("asked"))
    pieces = named.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(_cut_pieces, "gram bigint, doc_id bigint, position bigint, piece binary")
    common = [r["gram"] for r in found.where(F.col("gram").isNotNull()).groupBy("gram").count().where(F.col("count") > MOST_PIECES).select("gram").collect()]
    if common:
        around = around.union(_common_strings(pieces.where(F.col("gram").isin(common))))
        pieces = pieces.where(~F.col("gram").isin(common))
    edges = pieces.groupBy(F.pmod("gram", F.lit(8 * ranges)).alias("range")).applyInArrow(_refine, "doc_id bigint, begin bigint, end bigint")
    cuts = around.union(edges).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("cuts")).withColumnRenamed("doc_id", "_doc_id")
    marked = texts.join(cuts, F.col("doc_id") == F.col("_doc_id"), "left").select("doc_id", "text", F.octet_length("text").cast("bigint").alias("n_bytes"), "cuts")
    return marked.mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
