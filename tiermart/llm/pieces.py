"""Token ids of whole texts, encoding each distinct piece of text once.

A corpus repeats its words far more often than it coins new ones, and most tokenizers encode
a word alike wherever it stands. :class:`PieceCache` therefore hands a tokenizer only the
pieces it hasn't seen and puts a text's ids together from the stored ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np

from tiermart.llm import textblocks as tb

#: Pieces whose ids a Python worker remembers; beyond that it starts afresh.
CACHE_PIECES = 1_500_000

_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [False] * 128)
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(128)] + [False] * 128)
_JOINING = np.zeros(256, dtype=bool)
_JOINING[[ord("'"), ord("<")]] = True

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Words, cut further between ASCII letters and punctuation, as (starts, ends, first piece of each text).

    For tokenizers that split letters from punctuation before they merge. Words with an
    apostrophe or ``<`` stay whole: contractions and control tokens span both kinds.
    """
    starts, ends, firsts = tb.word_spans(data, offsets)
    if not len(starts):
        return starts, ends, firsts
    letter, mark = _LETTER[data], _MARK[data]
    cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    word = np.searchsorted(starts, cut, side="right") - 1
    inside = (word >= 0) & (cut > starts[word]) & (cut < ends[word])
    cut, word = cut[inside], word[inside]
    joining = np.concatenate([[0], np.cumsum(_JOINING[data])])
    cut = cut[joining[ends[word]] == joining[starts[word]]]
    starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, offsets)


class PieceCache:
    """Encodes texts with ``encode_pieces`` (strings to lists of ids), cut up by ``spans``."""

    def __init__(self, encode_pieces: Callable[[list[str]], Sequence[Sequence[int]]], spans: Callable[[np.ndarray, np.ndarray], Spans] = tb.word_spans) -> None:
        self.encode_pieces, self.spans = encode_pieces, spans
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> None:
        new, at = np.unique(hashes, return_index=True)
        if len(self.known):
            missing = self.known[np.minimum(np.searchsorted(self.known, new), len(self.known) - 1)] != new
            if len(self.known) + missing.sum() > CACHE_PIECES:
                self._forget()
            else:
                new, at = new[missing], at[missing]
        if not len(new):
            return
        raw = data.tobytes()
        encoded = self.encode_pieces([raw[a:b].decode("utf-8") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), dtype=np.uint32, count=int(lengths.sum()))
        place = np.searchsorted(self.known, new)
        self.first = np.insert(self.first, place, len(self.ids) + np.cumsum(lengths) - lengths)
        self.known = np.insert(self.known, place, new)
        self.length = np.insert(self.length, place, lengths)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets at which each text's begin."""
        starts, ends, firsts = self.spans(data, offsets)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        hashes = tb.span_hashes(data, starts, ends, fold_case=False)
        self._learn(hashes, starts, ends, data)
        at = np.searchsorted(self.known, hashes)
        first, length = self.first[at], self.length[at]
        stops = np.cumsum(length)
        ids = self.ids[np.arange(stops[-1]) + np.repeat(first - (stops - length), length)]
        return ids, np.concatenate([[0], stops])[firsts]


_caches: dict[str, PieceCache] = {}


def letter_bpe(path: str) -> PieceCache:
    """The process's cache for a ``tokenizers`` file that lower-cases or not, drops white space
    and splits letters from punctuation."""
    if path not in _caches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        _caches[path] = PieceCache(lambda words: [e.ids for e in model.encode_batch_fast(words, add_special_tokens=False)], letter_runs)
    return _caches[path]


def sentence_pieces(path: str) -> tuple[PieceCache, np.ndarray]:
    """The process's cache for a ``sentencepiece`` model, and which of its ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if path not in _caches:
        _caches[path] = PieceCache(lambda words: model.encode(words, num_threads=1))
    return _caches[path], np.array([model.is_byte(i) for i in range(model.vocab_size())])
