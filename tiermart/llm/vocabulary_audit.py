"""Audit how the vocabulary of each source departs from the rest of its language.

Two questions are answered per language and source: how far apart are the term frequencies of
any two sources, and which terms does a source use more than its language does. Terms are
counted once; all shares are whole billionths, so results are exact.

The terms that stand out are found without ranking whole vocabularies. A term can only rank
behind another that its source uses at least as often, its language at most as often, and that
comes earlier in the alphabet. Terms behind ``k`` others or more in this sense cannot be among
the first ``k``, so shards of a vocabulary drop them, the rests are merged and thinned again,
and only what remains is ranked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm.storage import stored

#: A language keeps the terms that this many of its documents hold.
MIN_DOCUMENTS = 30
#: Terms reported per source.
TOP_TERMS = 50
#: Added to every count, so that a term which a source lacks has a share too.
SMOOTHING = 5
SCALE = 1_000_000_000

#: Distinct terms that a task holds before it hands its counts on.
_HELD_TERMS = 1_000_000
#: Bytes of a text that are split into terms at once.
_TEXT_BYTES = 4_000_000
#: Terms and sources whose shares are compared in one go.
_TERMS, _SOURCES = 4_000, 256
#: Parts in which the vocabulary of one source is thinned before they are merged.
_SHARDS = 16

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_NOT_TERM = re.compile(rb"[^A-Za-z\x80-\xff]")
_GROUP = ["lang", "source"]


def _text_parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of bounded size that cut no term."""
    start = 0
    while len(text) - start > _TEXT_BYTES:
        gap = _NOT_TERM.search(text, start + _TEXT_BYTES)
        if gap is None:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; an empty term marks each group."""
    occurrences: dict[tuple[str, str], Counter[bytes]] = {}
    documents: dict[tuple[str, str], Counter[bytes]] = {}

    def counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in occurrences.items():
            terms = pa.array([b"", *found], pa.binary()).cast(pa.string())
            n = len(terms)
            held = documents[lang, source]
            columns = [pa.array([lang] * n), pa.array([source] * n), terms, pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(held.__getitem__, found)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            group = lang.as_py(), source.as_py()
            found, held = occurrences.setdefault(group, Counter()), documents.setdefault(group, Counter())
            distinct: set[bytes] = set()
            for part in _text_parts(text.as_py()):
                terms = _TERM.findall(part.lower())  # of bytes, this lowers A-Z alone
                found.update(terms)
                distinct.update(terms)
            held.update(distinct)
        if sum(map(len, occurrences.values())) > _HELD_TERMS:
            yield from counts()
    yield from counts()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of ``count`` in ``total``, in billionths; null where there are no terms."""
    weighted = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(19,0)")
    whole = total + SMOOTHING * terms
    return 1 + F.call_function("div", weighted, F.when(whole > 0, whole).cast("decimal(19,0)"))


def _distances(key: tuple, table: pa.Table) -> pa.Table:
    """Summed differences of the shares of every two sources over one shard of a language's terms.

    Rows without a term give a source's share of the terms that it lacks. Terms that none of
    these sources has add nothing here; the first shard adds the difference of those default
    shares for all terms beforehand.
    """
    _, low, high, shard = (k.as_py() for k in key)
    marks = table.filter(pc.is_null(table["term"]))
    names = marks["source"].to_pylist()
    default = marks["share"].to_numpy()
    block = marks["block"].to_numpy()
    cells = table.filter(pc.is_valid(table["term"]))
    term = pc.dictionary_encode(cells["term"].combine_chunks())
    source = pc.index_in(cells["source"].combine_chunks(), value_set=pa.array(names, pa.string())).to_numpy(zero_copy_only=False)
    shares = np.tile(default, (len(term.dictionary), 1))
    shares[term.indices.to_numpy(zero_copy_only=False), source] = cells["share"].to_numpy()
    missing = (marks["terms"].to_numpy()[:1].sum() if shard == 0 else 0) - len(shares)
    out: dict[str, list] = {"source": [], "item": [], "value": []}
    right = np.flatnonzero(block == high)
    for i in np.flatnonzero(block == low).tolist():
        apart = np.abs(shares[:, right] - shares[:, i : i + 1]).sum(axis=0) + missing * np.abs(default[right] - default[i])
        for j, value in zip(right.tolist(), apart.tolist()):
            if i != j:
                out["source"] += [names[i], names[j]] if low < high else [names[i]]
                out["item"] += [names[j], names[i]] if low < high else [names[j]]
                out["value"] += [value, value] if low < high else [value]
    lang = pa.array([key[0].as_py()] * len(out["value"]), pa.string())
    return pa.table([lang, pa.array(out["source"], pa.string()), pa.array(out["item"], pa.string()), pa.array(out["value"], pa.int64())], ["lang", "source", "item", "value"])


def _source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, the sum of their differences over all kept terms.

    Sources are compared in blocks and terms in shards, so that no task holds all of either.
    """
    blocks = groups.groupBy("lang").agg((1 + F.floor(F.count(F.lit(1)) / _SOURCES)).cast("int").alias("blocks"))
    sized = (
        groups.join(blocks, "lang")
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
        .withColumn("shards", (1 + F.floor(F.col("terms") / _TERMS)).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
    )
    columns = ["lang", "low", "high", "shard", "source", "block", "terms", "term", "share"]
    marks = sized.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    marks = marks.withColumns({"term": F.lit(None).cast("string"), "share": F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0))})
    cells = kept.select(*_GROUP, "term", "share").join(sized, _GROUP).withColumn("shard", F.pmod(F.xxhash64("term"), "shards").cast("int"))
    cells = cells.select(*columns).unionByName(marks.select(*columns))
    parts = cells.groupBy("lang", "low", "high", "shard").applyInArrow(_distances, "lang string, source string, item string, value bigint")
    return parts.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def skyband(n: np.ndarray, lang_n: np.ndarray, k: int) -> np.ndarray:
    """Which terms, given in alphabetical order, are dominated by fewer than ``k`` others.

    A term dominates those after it that have no higher ``n`` and no lower ``lang_n``.
    Comparing with terms already found to be in the skyband is enough: a term that ``k`` others
    dominate is also dominated by ``k`` of these.
    """
    keep = np.zeros(len(n), dtype=bool)
    step = 512
    for start in range(0, len(n), step):
        here = slice(start, start + step)
        before = np.flatnonzero(keep[:start])
        ahead = ((n[before] >= n[here, None]) & (lang_n[before] <= lang_n[here, None])).sum(axis=1)
        ahead += np.tril((n[here] >= n[here, None]) & (lang_n[here] <= lang_n[here, None]), -1).sum(axis=1)
        keep[here] = ahead < k
    return keep


def _thin(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("term")
        return table.filter(pa.array(skyband(table["n"].to_numpy(), table["lang_n"].to_numpy(), k)))

    return run


def _outstanding_terms(kept: DataFrame, k: int) -> DataFrame:
    """Per source a set of terms that holds the ``k`` whose share exceeds that of the language most."""
    schema = "lang string, source string, term string, n bigint, lang_n bigint, value bigint, shard int"
    used_more = kept.where((F.col("n") > 0) & (F.col("share") > F.col("lang_share")))
    rows = used_more.select(*_GROUP, "term", "n", "lang_n", (F.col("share") - F.col("lang_share")).alias("value"), F.pmod(F.xxhash64("term"), F.lit(_SHARDS)).cast("int").alias("shard"))
    thinned = rows.groupBy(*_GROUP, "shard").applyInArrow(_thin(k), schema)
    merged = thinned.groupBy(*_GROUP).applyInArrow(_thin(k), schema)
    return merged.select(*_GROUP, F.col("term").alias("item"), "value")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences in vocabulary between the sources of each language of ``docs`` (text, lang, source).

    Returns lang, source, part, item, value, rank. In part ``pair`` the item is another source of
    the language and the value the sum of differences between their shares of each term; in part
    ``term`` the item is a term and the value how far the source's share exceeds the language's,
    for the ``top_terms`` first. Shares are billionths, smoothed. A term is a run of letters or other characters
    beyond ASCII, with A-Z in lower case; only terms that ``min_documents`` documents of the
    language hold count. Nulls are read as empty strings, a source without terms still has
    pairs, repeated rows count each time, and ties are ranked by item. Other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in _GROUP), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    tallies = texts.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, documents bigint")
    counts = stored(tallies.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")

    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    terms = terms.where(F.col("documents") >= min_documents).drop("documents")
    found = stored(counts.drop("documents").join(terms, ["lang", "term"]), "kept-terms")

    languages = found.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = found.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = counts.where("term = ''").select(*_GROUP).join(totals, _GROUP, "left").join(languages, "lang", "left").fillna(0)
    groups = stored(groups, "vocabularies")
    kept = found.join(groups, _GROUP).withColumns(
        {"share": _share(F.col("n"), F.col("total"), F.col("terms")), "lang_share": _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))}
    )

    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    pairs = _source_distances(kept, groups).withColumn("rank", F.row_number().over(order))
    outstanding = _outstanding_terms(kept, top_terms).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    columns = ("item", "value", "rank")
    return pairs.select(*_GROUP, F.lit("pair").alias("part"), *columns).unionByName(outstanding.select(*_GROUP, F.lit("term").alias("part"), *columns))
