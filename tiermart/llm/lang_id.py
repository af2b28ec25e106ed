"""Language identification by compression.

A text compresses best with a dictionary of its own language. One zstandard raw-content
dictionary is built per language from labelled texts; every text is then compressed with each
of them, and the language that needs the fewest bytes wins. The answer is marked unreliable
when the runner-up comes close. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes of labelled text in each language's dictionary.
DICTIONARY_BYTES = 200_000
#: Labelled documents drawn per language to fill its dictionary.
SAMPLE_DOCUMENTS = 800
#: Compression level: below 6 the search for matches misses too much of the dictionary.
LEVEL = 6
#: Texts are compressed in pieces of this size, so that the dictionary helps all along a long text.
PIECE_BYTES = 16_000
#: Least share by which the winner must undercut the runner-up.
MIN_MARGIN = 0.02


def learn_dictionaries(labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES, documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """One raw-content dictionary per value of ``lang`` in ``labelled`` (doc_id, text, lang).

    Each is made of passages of up to ``documents`` texts, drawn by a hash of doc_id, so it is
    bounded whatever the size of the corpus. A passage starts anywhere in its text, so that
    openings that many texts share do not fill the dictionary, and is short enough for all drawn
    texts to fit. Rows with a null text or lang teach nothing; repeated rows may be drawn more than once.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # With fewer texts than ``documents`` there is room for longer passages; they are cut to fit below.
    share = max(1, 4 * dictionary_bytes // documents)
    first = 1 + F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.lit(1), F.length("text") - share + 1))
    sample = (
        labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
        .select("lang", "doc_id", F.lower(F.substring("text", first.cast("int"), F.lit(share))).alias("passage"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= documents)
    )
    passages: dict[str, dict[str, None]] = {}
    for row in sample.orderBy("lang", "place").collect():
        passages.setdefault(row["lang"], {})[row["passage"]] = None
    dictionaries = {}
    for lang, texts in passages.items():
        fitting = max(1, dictionary_bytes // len(texts) - 1)
        content = b"\n".join(text.encode()[:fitting] for text in texts)
        # zstandard wants at least 8 bytes; a short dictionary is repeated.
        dictionaries[lang] = (content * (8 // len(content) + 1))[-dictionary_bytes:]
    return dictionaries


def _identify(dictionaries: dict[str, bytes], min_margin: float):
    languages = sorted(dictionaries)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("reliable", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for lang in languages:
            dictionary = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        for batch in batches:
            predicted, scores, reliable = [], [], []
            for text, has_letter in zip(batch.column("text"), batch.column("has_letter").to_pylist()):
                if not has_letter or not compressors:
                    predicted.append(UNKNOWN)
                    scores.append(0.0)
                    reliable.append(False)
                    continue
                data = text.as_py().lower().encode()
                sizes = np.zeros(len(compressors))
                for at in range(0, len(data), PIECE_BYTES):
                    piece = data[at : at + PIECE_BYTES]
                    sizes += [len(c.compress(piece)) for c in compressors]
                order = np.argsort(sizes, kind="stable")
                best, second = sizes[order[0]], sizes[order[min(1, len(order) - 1)]]
                margin = 1 - best / second if len(order) > 1 else 1.0
                predicted.append(languages[order[0]])
                scores.append(float(margin))
                reliable.append(bool(margin >= min_margin))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(scores), pa.array(reliable, pa.bool_())], schema=schema)

    return run


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Language of every text of ``docs`` (doc_id, text): doc_id, lang_pred, score, reliable.

    ``score`` is the share by which the winner undercuts the runner-up, 1 with a single
    dictionary. ``reliable`` is false below ``min_margin``. Null texts and texts without a
    letter get ``und`` and score 0, as do all texts when there is no dictionary. Equal sizes go
    to the language that comes first in the alphabet.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(_identify(dictionaries, min_margin), "doc_id bigint, lang_pred string, score double, reliable boolean")
