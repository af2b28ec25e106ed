"""Vectorised text kernels shared by the corpus operators.

Executors receive texts as Arrow batches. These helpers cut a batch into blocks of
bounded size and find words, word hashes and word shingles for a whole block at once
with numpy, so no Python code runs per word.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. These six are single bytes in UTF-8, so byte positions are exact for
any text. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a single longer text makes a block of its own.
BLOCK_BYTES = 1_000_000

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


#: One random value per byte; A-Z share those of a-z, which makes hashes ignore ASCII case.
BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _BASE)
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=_U64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if len(table) <= 4 * BLOCK_BYTES:  # tables for very long texts are not kept
            _powers[name] = table
    return table


def text_blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts add up to about ``max_bytes`` at most."""
    if batch.num_rows == 0:
        return
    _, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offsets at which each begins (one more than texts)."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index at which each text's words begin."""
    inside = ~IS_SPACE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each byte span; with ``fold_case`` A-Z count as a-z."""
    n = len(data) + 1
    values = (FOLDED_BYTE_VALUES if fold_case else BYTE_VALUES)[data]
    sums = np.zeros(n, dtype=_U64)
    np.cumsum(values * _power_table("up", _BASE, n)[: n - 1], out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, n)[starts]
    return mix(raw + (ends - starts).astype(_U64))


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words of each text, and each shingle's text index.

    ``firsts`` are the indexes at which each text's words begin, one more than texts. A text
    with fewer than ``n`` words gives one shingle of all of them; one without words gives none.
    """
    counts = np.diff(firsts)
    per_text = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    ends = np.cumsum(per_text)
    at = np.arange(len(owner)) - np.repeat(ends - per_text, per_text) + firsts[owner]
    length = np.minimum(counts, n)[owner]
    total = np.zeros(len(owner), dtype=_U64)
    for k in range(n):
        has = length > k
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else total
        total += np.where(has, mix(word + _U64(k + 1)), _U64(0)) * _U64(2 * k + 1)
    return mix(total + length.astype(_U64)), owner


def distinct_per_text(values: np.ndarray, owner: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the offsets at which each text's begin.

    ``owner`` must be in ascending order.
    """
    values = values.copy()
    edges = np.searchsorted(owner, np.arange(n_texts + 1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    kept = np.concatenate([[0], np.cumsum(new)])
    return values[new], kept[edges]
