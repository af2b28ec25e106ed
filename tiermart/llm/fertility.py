"""Quality rules on how well a public vocabulary fits a text.

A tokenizer's fertility shows whether a text looks like the language it was built for: prose
takes few tokens per character, hardly any byte fallback and a rich mix of tokens, while
markup debris, encoded data and broken encodings don't. Normal values differ between
languages, so each language has bands of its own, taken from all its documents in the corpus. The
fewer there are, the more the bands of all documents in the same script count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.llm import textblocks as tb
from tiermart.llm.pieces import sentence_pieces
from tiermart.llm.storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A band reaches this many interquartile ranges beyond the quartiles. For documents shorter than
#: the median it widens with the square root of the ratio, as means over fewer tokens vary more.
BAND_WIDTH = 2.5
#: The bands of a script weigh as much as those of so many documents of the language.
SCRIPT_WEIGHT = 100

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: Least reach of each band, for corpora whose documents hardly differ.
MARGINS = {"chars_per_token": 0.05, "byte_share": 0.02, "token_entropy": 0.1}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
#: First bytes of letters in UTF-8, as far as the byte tells.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF0)]] = True
#: Script of each run of 128 code points, named by one of its runs; -1 for marks and symbols.
_SCRIPT = np.arange(512)
for _first, _last, _name in [
    (0x0000, 0x037F, 0x0000), (0x1E00, 0x1EFF, 0x0000),  # Latin
    (0x1F00, 0x1FFF, 0x0380),  # Greek
    (0x0480, 0x04FF, 0x0400),  # Cyrillic
    (0x0600, 0x077F, 0x0600), (0xFB80, 0xFDFF, 0x0600), (0xFE80, 0xFEFF, 0x0600),  # Arabic
    (0x1200, 0x137F, 0x1200),  # Ethiopic
    (0x3080, 0x30FF, 0x3080), (0x3400, 0x9FFF, 0x3080), (0xF900, 0xFAFF, 0x3080),  # Chinese and Japanese
    (0xAC00, 0xD7FF, 0xAC00),  # Korean
    (0x2000, 0x2BFF, -1), (0x3000, 0x307F, 0x3080), (0xE000, 0xF8FF, -1), (0xFF00, 0xFFFF, -1),
]:
    _SCRIPT[_first >> 7 : (_last >> 7) + 1] = _name >> 7


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeated_words(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a 3-word window found twice or more in it."""
    windows, owner = tb.shingle_hashes(words, firsts, 3)
    _, group, count = np.unique(tb.mix(windows + owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = np.flatnonzero(count[group] > 1)
    skipped = firsts[:-1] - np.searchsorted(owner, np.arange(len(firsts) - 1))
    at = twice + skipped[owner[twice]]
    covered = np.zeros(len(words) + 1, dtype=bool)
    for k in range(3):
        covered[at + k] = True
    return _per_text(covered[:-1], firsts)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    filled = np.concatenate([[0], np.cumsum(~tb.IS_SPACE[data])])
    some = filled[ends] > filled[starts]
    starts, ends = starts[some], ends[some]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    keys = tb.mix(tb.span_hashes(data, starts, ends, fold_case=False) + owner.astype(np.uint64))
    repeated = np.ones(len(keys), dtype=bool)
    repeated[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(owner[repeated], minlength=len(offsets) - 1)


def scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the script that most letters of each text belong to; 0, as for Latin, without letters."""
    at = np.flatnonzero(_LETTER[data])
    lead, following = data[at].astype(np.int64), data[np.minimum(at + 1, len(data) - 1)].astype(np.int64)
    run = np.where(lead < 0x80, 0, np.where(lead < 0xE0, (lead & 31) >> 1, (lead & 15) << 5 | (following & 63) >> 1))
    script, text = _SCRIPT[run], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[at]
    known = script >= 0
    counts = np.bincount(text[known] * len(_SCRIPT) + script[known], minlength=(len(offsets) - 1) * len(_SCRIPT))
    return counts.reshape(-1, len(_SCRIPT)).argmax(axis=1)


def _entropy(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Entropy of each text's tokens as a share of the most that so many tokens could have."""
    n = np.diff(at)
    owner = np.repeat(np.arange(len(n)), n)
    keys, count = np.unique((owner << 32) | ids, return_counts=True)
    owner = keys >> 32
    bits = np.bincount(owner, count * np.log2(count), minlength=len(n)) / np.maximum(n, 1)
    most = np.log2(np.maximum(n, 2))
    return np.where(n > 1, (most - bits) / most, 1.0)


def _measure(model_path: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, is_byte = sentence_pieces(model_path)
        for batch in batches:
            for block in tb.text_blocks(batch, "text"):
                data, offsets = tb.utf8(block.column("text"))
                starts, ends, firsts = tb.word_spans(data, offsets)
                ids, at = cache.encode(data, offsets)
                n_tokens, word_chars = np.diff(at), _per_text(_CHARACTER[data] & ~tb.IS_SPACE[data], offsets)
                columns = [
                    np.diff(firsts),
                    word_chars,
                    _per_text(_SYMBOLS[data], offsets),
                    _repeated_lines(data, offsets),
                    _repeated_words(tb.span_hashes(data, starts, ends, fold_case=False), firsts),
                    n_tokens,
                    word_chars / np.maximum(n_tokens, 1),
                    _per_text(is_byte[ids], at) / np.maximum(n_tokens, 1),
                    _entropy(ids.astype(np.int64), at),
                    scripts(data, offsets),
                ]
                own = [block.column("doc_id"), block.column("lang")]
                yield pa.RecordBatch.from_arrays(own + [pa.array(c, f.type) for c, f in zip(columns, list(schema)[2:])], schema=schema)

    return run


def measure_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Counts and tokenizer measures of every text of ``docs`` (doc_id, text, lang).

    ``model_path`` is a sentencepiece model with byte fallback. ``n_repeat_words`` counts words
    in 3-word windows that a text holds twice or more, ``n_dup_lines`` lines with a word that
    equal an earlier one. ``script`` numbers the script of most letters. A null text has no words.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("lang", pa.string()), *((c, pa.int64()) for c in _COUNTS), *((m, pa.float64()) for m in MEASURES), ("script", pa.int64())]
    )
    ddl = ", ".join(["doc_id bigint", "lang string", *(f"{c} bigint" for c in _COUNTS), *(f"{m} double" for m in MEASURES), "script bigint"])
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    return rows.mapInArrow(_measure(model_path, schema), ddl)


def _bands() -> list[Column]:
    """Values from which the bands of a group of documents follow."""
    bands = [F.percentile_approx("n_words", F.lit(0.5), F.lit(1000)).cast("double").alias("typical_words")]
    for m in MEASURES:
        quartiles = F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000))
        reach = F.greatest(BAND_WIDTH * (quartiles[1] - quartiles[0]), F.lit(MARGINS[m]))
        bands += [quartiles[0].alias(f"{m}_low"), quartiles[1].alias(f"{m}_high"), reach.alias(f"{m}_reach")]
    return bands


def apply_quality_rules(docs: DataFrame, model_path: str) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang) by base rules and fertility bands.

    A document fails the base rules with fewer than 50 words, or with more than half of them in
    repeated 3-word windows. Bands are taken from all documents that pass these, per language,
    and are means with the bands of the document's script, weighted by the number of documents of
    the language. With a null language those of the script count alone. Returns one row
    per input row: doc_id, the counts and measures, ``base_failed`` and ``kept``.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = stored(measure_texts(docs, model_path).withColumn("base_failed", failed), "fertility")
    sound = measured.where(~F.col("base_failed"))
    by_language = sound.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.struct(*_bands()).alias("own"))
    by_script = sound.groupBy("script").agg(F.struct(*_bands()).alias("common"))
    # A row per language and one per script, of which there are 512 at most.
    judged = measured.join(F.broadcast(by_language), "lang", "left").join(F.broadcast(by_script), "script", "left")

    def band(name: str) -> Column:
        own, common = F.col(f"own.{name}"), F.col(f"common.{name}")
        return F.coalesce((F.col("n") * own + SCRIPT_WEIGHT * common) / (F.col("n") + SCRIPT_WEIGHT), common)

    wider = F.greatest(F.lit(1.0), F.sqrt(band("typical_words") / F.greatest(F.col("n_words"), F.lit(1))))
    inside = F.lit(True)
    for m in MEASURES:
        reach = band(f"{m}_reach") * wider
        inside &= F.coalesce(F.col(m).between(band(f"{m}_low") - reach, band(f"{m}_high") + reach), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & inside).select("doc_id", *_COUNTS, *MEASURES, "base_failed", "kept")
