"""Exact Jaccard join of documents on word shingles, with PartEnum signatures.

The domain of shingle hashes is cut into partitions. Two sets whose Jaccard similarity reaches
the threshold differ in few shingles, and each difference spoils one partition at most, so some
partitions must hold exactly the same shingles in both. The content of a partition, hashed
together with its number, is a signature; similar sets share one for certain. Sets are grouped
by size into bands, as the number of differences allowed follows from the size.

A set sends only its first non-empty partitions: one more than the differences allowed plus a
reserve. Signatures that many sets share (boilerplate, large groups of near copies) are set
apart. A set whose reserve exceeds its crowded signatures still meets every similar set in an
uncrowded one. The others meet in the crowded ones.

Similar sets share more signatures than the reserve, so pairs that share fewer are dropped before
their shingles are fetched. Every set is first compared with one partner of each group that it
belongs to; after that, only sets that are still in different components are. Those that meet in
crowded signatures form families, whose blocks of sets are compared by matrix products: each pair of
blocks returns no more links than it has sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm import textblocks as tb
from tiermart.llm.components import connected_components
from tiermart.llm.storage import stored

#: Sets up to this size have one shingle per partition, larger ones up to two.
FINE_SIZE = 256
#: Partitions per shingle of a band's largest set; enough to fill the signatures that it sends.
PARTITIONS = 0.6
#: A band's largest size is this many times its smallest.
BAND_RATIO = 4
#: More sets than this make a signature crowded.
CROWDED = 16
#: Signatures that one task compares at a time, and that a task gathers before it sends them.
RANGE_SIGNATURES = 1_000_000
#: Sets and shingles in a block of a family; one task compares two blocks.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1_000_000
#: Shingles that more sets of a family hold are counted by matrix products, others pair by pair.
COMMON_SHINGLE = 64

_U64 = np.uint64


@dataclass(frozen=True)
class Settings:
    """Shingle length in words, and the least similarity in percent."""

    words: int = 5
    percent: int = 75


def allowed_differences(size: np.ndarray, s: Settings) -> np.ndarray:
    """Most shingles in which a set can differ from a similar one, whichever of them is larger.

    Sets of a and b shingles with similarity t share at least t/(1+t) * (a+b), and b is at most a/t.
    """
    # (a + b)(1 - t)/(1 + t) with b = a/t is a(1 - t)/t.
    return size * (100 - s.percent) // s.percent


def reserve(size: np.ndarray) -> np.ndarray:
    """Signatures that a set sends beyond those it needs: small sets send all they have."""
    return np.where(size <= FINE_SIZE, size, size // 10 + 1)


def _spare(size: Column, s: Settings) -> Column:
    """Signatures that a set shares with every similar one beyond the first.

    Small sets send one signature per shingle, so these are the shingles in common. Sets close to
    the limit of :data:`FINE_SIZE` may have partners above it, and all may have smaller partners.
    """
    small = 100 * size <= s.percent * FINE_SIZE
    return F.when(small, F.ceil(size * s.percent / 100) - 1).otherwise(F.floor(size * s.percent / 1000) + 1)


def _shingle_sets(column: pa.Array, s: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, their offsets, and a fingerprint of each set."""
    data, offsets = tb.utf8(column)
    starts, ends, firsts = tb.word_spans(data, offsets)
    shingles, owner = tb.shingle_hashes(tb.span_hashes(data, starts, ends), firsts, s.words)
    values, at = tb.distinct_per_text(shingles, owner, len(column))
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(tb.mix(values ^ _U64(0x5DEECE66D)))])
    return values, at, tb.mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(_U64))


def _bands(sizes: np.ndarray, s: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(set indexes, bands): every set in its own band, then those with larger partners in the next."""
    edges = FINE_SIZE * BAND_RATIO ** np.arange(40, dtype=np.float64)
    own = np.searchsorted(edges, sizes, side="left")
    everyone = np.arange(len(sizes))
    yield everyone, own
    larger = np.searchsorted(edges, sizes * 100 // s.percent, side="left")
    reach = np.flatnonzero(larger > own)
    yield reach, larger[reach]


def signatures(values: np.ndarray, at: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """(signature, set index) of the sets whose sorted shingles are ``values[at[i]:at[i + 1]]``."""
    sizes = np.diff(at)
    found, owners = [], []
    for members, bands in _bands(sizes, s):
        members, bands = members[sizes[members] > 0], bands[sizes[members] > 0]
        n = sizes[members]
        owner = np.repeat(np.arange(len(members)), n)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + at[members][owner]
        shingle, band = values[place], bands[owner]
        # Partitions are ranges of the hash domain, so the sorted shingles are in partition order.
        parts = (FINE_SIZE * float(BAND_RATIO) ** band * PARTITIONS).astype(np.float64)
        part = np.where(band == 0, shingle, (shingle.astype(np.float64) * (parts / 2.0**64)).astype(_U64))
        first = np.ones(len(part), dtype=bool)
        first[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        begins = np.flatnonzero(first)
        content = np.add.reduceat(tb.mix(shingle), begins) if len(begins) else np.zeros(0, _U64)
        of = owner[begins]
        rank = np.arange(len(begins)) - np.searchsorted(of, np.arange(len(members)))[of]
        sent = rank < (allowed_differences(n, s) + 1 + reserve(n))[of]
        signature = tb.mix(content + tb.mix(part[begins] + band[begins].astype(_U64) * _U64(0x9E3779B97F4A7C15)))
        found.append(signature[sent])
        owners.append(members[of[sent]])
    return np.concatenate(found), np.concatenate(owners)


def _describe(s: Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.text_blocks(batch, "text"):
                _, at, node = _shingle_sets(block.column("text"), s)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(np.diff(at)), pa.array(node.view(np.int64))], names=["doc_id", "n_shingles", "node"])

    return run


def _send(s: Settings, ranges: int):
    """Signatures packed by range of their hash: many small rows would cost more than the work on them."""

    def packed(signature: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        target = signature % _U64(ranges)
        order = np.argsort(target, kind="stable")
        target, rows = target[order], np.stack([signature[order], node[order]], axis=1)
        names, begins = np.unique(target, return_index=True)
        ends = np.append(begins[1:], len(target))
        blobs = [rows[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
        return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(blobs, pa.binary())], names=["range", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, nodes, seen, held = [], [], set(), 0
        for batch in batches:
            for block in tb.text_blocks(batch, "text"):
                values, at, node = _shingle_sets(block.column("text"), s)
                signature, owner = signatures(values, at, s)
                # Copies of a text have the same node: one of them speaks for all.
                new = np.zeros(len(node), dtype=bool)
                for i, name in enumerate(node.tolist()):
                    if name not in seen:
                        seen.add(name)
                        new[i] = True
                found.append(signature[new[owner]])
                nodes.append(node[owner[new[owner]]])
                held += len(found[-1])
                if held > RANGE_SIGNATURES:
                    yield packed(np.concatenate(found), np.concatenate(nodes))
                    found, nodes, seen, held = [], [], set(), 0
        if held:
            yield packed(np.concatenate(found), np.concatenate(nodes))

    return run


_MEETING = pa.schema([("signature", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("times", pa.int64())])


def _meet(table: pa.Table) -> pa.Table:
    """Pairs of nodes in uncrowded signatures with how often they meet, and (signature, node) of the crowded ones."""
    rows = np.frombuffer(b"".join(table.column("packed").to_pylist()), dtype=_U64).reshape(-1, 2)
    signature, node = rows[:, 0], rows[:, 1]
    order = np.argsort(signature, kind="stable")
    signature, node = signature[order], node[order]
    # Signatures of one set only are most of them: leave those before sorting further.
    same = signature[1:] == signature[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False)
    signature, node = signature[shared], node[shared]
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order].view(np.int64)
    new = np.ones(len(node), dtype=bool)
    new[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
    signature, node = signature[new], node[new]
    _, group, count = np.unique(signature, return_inverse=True, return_counts=True)
    crowded = count[group] > CROWDED
    pairs = []
    calm_group, calm = group[~crowded], node[~crowded]
    for gap in range(1, CROWDED):
        both = np.flatnonzero(calm_group[gap:] == calm_group[:-gap])
        if len(both):
            pairs.append(np.stack([calm[both], calm[both + gap]], axis=1))
    pairs, times = np.unique(np.concatenate(pairs), axis=0, return_counts=True) if pairs else (np.zeros((0, 2), np.int64), np.zeros(0, np.int64))
    none, alone = pa.nulls(len(pairs), pa.int64()), pa.nulls(int(crowded.sum()), pa.int64())
    return pa.concat_tables(
        [
            pa.table([none, pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(times)], schema=_MEETING),
            pa.table([pa.array(signature[crowded].view(np.int64)), pa.array(node[crowded]), alone, alone], schema=_MEETING),
        ]
    )


def _sets(s: Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.text_blocks(batch, "text"):
                values, at, node = _shingle_sets(block.column("text"), s)
                sets = [values[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                rows = pa.RecordBatch.from_arrays([block.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])
                # Another text may stand under the same doc_id.
                yield rows.filter(pa.array(node.view(np.int64) == block.column("node").to_numpy()))

    return run


def _compare(s: Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, common = [], []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(left.as_buffer(), _U64), np.frombuffer(right.as_buffer(), _U64)
                both = 0
                if 100 * min(len(x), len(y)) >= s.percent * max(len(x), len(y)):
                    merged = np.concatenate([x, y])
                    merged.sort()
                    both = int((merged[1:] == merged[:-1]).sum())
                common.append(both)
                linked.append(100 * both >= s.percent * (len(x) + len(y) - both))
            rows = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common, pa.int64())], names=["a", "b", "shared"])
            yield rows.filter(pa.array(linked, pa.bool_()))

    return run


def _shared_counts(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many of the shingles ``values`` each two of ``n`` sets have in common."""
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    _, group, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.zeros((n, n), dtype=np.float32)
    rare = count[group] <= COMMON_SHINGLE
    rare_group, rare_owner = group[rare], owner[rare]
    for gap in range(1, COMMON_SHINGLE):
        both = np.flatnonzero(rare_group[gap:] == rare_group[:-gap])
        if not len(both):
            break
        np.add.at(shared, (rare_owner[both], rare_owner[both + gap]), 1)
    shared += shared.T
    _, column = np.unique(group[~rare], return_inverse=True)
    common_owner = owner[~rare]
    for start in range(0, int(column.max(initial=-1)) + 1, BLOCK_SETS):
        a, b = np.searchsorted(column, [start, start + BLOCK_SETS])
        held = np.zeros((n, BLOCK_SETS), dtype=np.float32)
        held[common_owner[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    return shared


def _join_blocks(s: Settings):
    def run(table: pa.Table) -> pa.Table:
        """Links that hold the similar sets among (node, shingles) together."""
        node = table.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), _U64) for x in table.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        shared = _shared_counts(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
        # The counts are whole numbers below 2**24, so they and their sums stay exact.
        linked = np.stack([100 * row.astype(np.int64) >= s.percent * (size + sizes - row.astype(np.int64)) for row, size in zip(shared, sizes)])
        free, a, b = np.ones(len(sets), dtype=bool), [], []
        for root in range(len(sets)):
            reached = [root] if free[root] else []
            free[root] = False
            while reached:
                at = reached.pop()
                new = np.flatnonzero(linked[at] & free)
                free[new] = False
                a += [at] * len(new)
                b += new.tolist()
                reached += new.tolist()
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        low, high = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
        return pa.table({"a": low, "b": high, "shared": shared[a, b].astype(np.int64)})

    return run


def _sorted(df: DataFrame) -> DataFrame:
    """``df`` for a join by sorting. Hashes and links fill far more memory than their compressed files,
    by which Spark would choose to send them whole through its driver."""
    return df.hint("merge")


class SimilarityJoin:
    """Links between the distinct shingle sets of ``docs`` (doc_id, text), and what follows from them.

    Words are runs of characters other than ASCII white space, compared without regard to the
    case of A-Z. A text with fewer words than a shingle has all of them as its only one. Null
    texts and texts without words have no shingle and are linked with nothing. Texts with the same set
    share a ``node``. Other columns of ``docs`` are ignored.
    """

    def __init__(self, docs: DataFrame, settings: Settings = Settings()) -> None:
        self.settings = settings
        self.docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    @cached_property
    def members(self) -> DataFrame:
        """doc_id, n_shingles and node of every row."""
        return stored(self.docs.mapInArrow(_describe(self.settings), "doc_id bigint, n_shingles bigint, node bigint"), "shingle-counts")

    @cached_property
    def _nodes(self) -> DataFrame:
        sets = self.members.where(F.col("n_shingles") > 0)
        return stored(sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "shingle-nodes")

    @cached_property
    def links(self) -> DataFrame:
        """a, b, shared: pairs of nodes that were found similar, with the shingles they share.

        They hold every group of similar sets together; further links inside a group are left out.
        """
        s = self.settings
        total = self.members.agg(F.sum("n_shingles")).first()[0] or 0
        ranges = max(1, total // RANGE_SIGNATURES)
        sent = self.docs.select("text").mapInArrow(_send(s, ranges), "range bigint, packed binary")
        met = stored(sent.groupBy("range").applyInArrow(_meet, "signature bigint, a bigint, b bigint, times bigint"), "meetings")
        crowd = met.where(F.col("signature").isNotNull()).select("signature", F.col("a").alias("node"))
        load = crowd.groupBy("node").agg(F.count(F.lit(1)).alias("crowded")).withColumnRenamed("node", "_node")
        spare = _spare(F.col("n_shingles"), s)
        sets = self._nodes.join(_sorted(load), F.col("node") == F.col("_node"), "left").select("node", F.col("n_shingles").alias("size"), spare.alias("spare"), F.coalesce("crowded", F.lit(0)).alias("crowded"))
        sets = stored(sets, "set-sizes")

        def close(x: str, y: str) -> Column:
            return (100 * F.col(f"{x}.size") >= s.percent * F.col(f"{y}.size")) & (100 * F.col(f"{y}.size") >= s.percent * F.col(f"{x}.size"))

        times = met.where(F.col("signature").isNull()).groupBy("a", "b").agg(F.sum("times").alias("times"))
        enough = F.col("times") + F.least("x.crowded", "y.crowded") > F.least("x.spare", "y.spare")
        calm = times.join(_sorted(sets).alias("x"), F.col("a") == F.col("x.node")).join(_sorted(sets).alias("y"), F.col("b") == F.col("y.node"))
        calm = stored(calm.where(enough & close("x", "y")).select("a", "b"), "pairs")

        # Put a set's signatures in order, rarest first. Two sets with n in common share one even
        # among all but the last n - 1 of each. Only sets whose crowded signatures reach into that
        # part can have missed a partner, and only those signatures matter.
        sizes = crowd.groupBy("signature").agg(F.count(F.lit(1)).alias("members"))
        rarest = Window.partitionBy("node").orderBy("members", "signature")
        dependent = crowd.join(_sorted(sets.where(F.col("crowded") > F.col("spare"))), "node").join(_sorted(sizes), "signature")
        crowd = dependent.withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= F.col("crowded") - F.col("spare"))
        crowd = stored(crowd.select("signature", "node", "size"), "crowded")
        hubs = crowd.groupBy("signature").agg(F.min(F.struct("node", "size")).alias("hub")).select("signature", "hub.node", "hub.size")
        spokes = crowd.alias("x").join(_sorted(hubs).alias("y"), "signature").where((F.col("x.node") != F.col("y.node")) & close("x", "y")).select(F.col("y.node").alias("a"), F.col("x.node").alias("b"))
        first = stored(calm.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").union(spokes).distinct(), "pairs")
        linked = stored(self._verified(first), "links")

        parts = stored(connected_components(linked.select("a", "b")), "parts")
        linked = linked.union(self._family_links(crowd.join(_sorted(parts), "node", "left").withColumn("component", F.coalesce("component", "node"))))
        left, right = parts.toDF("a", "part_a"), parts.toDF("b", "part_b")
        split = calm.join(_sorted(left), "a", "left").join(_sorted(right), "b", "left").where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b")
        rest = stored(split.join(_sorted(first), ["a", "b"], "left_anti"), "pairs")
        return stored(linked if rest.isEmpty() else linked.union(self._verified(rest)), "links")

    def _family_links(self, placed: DataFrame) -> DataFrame:
        """Links among the sets of ``placed`` (signature, node, component).

        A family holds the sets that are connected by signatures found in several components.
        """
        placed = stored(placed.select("signature", "node", "component"), "placed")
        ends = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("hub"))
        meeting = placed.join(_sorted(ends.where(F.col("low") != F.col("high"))), "signature").select("hub", "node")
        families = connected_components(meeting).withColumnRenamed("component", "family").join(_sorted(self._nodes), "node")
        families = stored(families.select("node", "family", "n_shingles"), "families")
        blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
        dealt = families.join(_sorted(families.groupBy("family").agg(blocks.alias("blocks"))), "family")
        dealt = dealt.withColumn("own", F.pmod("node", "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        dealt = dealt.where((F.col("blocks") == 1) | (F.col("own") != F.col("other")))
        dealt = dealt.select("node", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        sets = dealt.join(_sorted(self._shingles(families.select("node"))), "node")
        return sets.groupBy("family", "low", "high").applyInArrow(_join_blocks(self.settings), "a bigint, b bigint, shared bigint")

    def _shingles(self, wanted: DataFrame) -> DataFrame:
        """node and packed shingles of the distinct nodes ``wanted``."""
        texts = _sorted(self._nodes.join(_sorted(wanted), "node").select("node", "doc_id")).join(self.docs, "doc_id")
        return stored(texts.select("node", "text").mapInArrow(_sets(self.settings), "node bigint, shingles binary"), "shingle-sets")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose shingle sets reach the similarity."""
        sets = self._shingles(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
        left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
        return pairs.join(_sorted(left), "a").join(_sorted(right), "b").select("a", "b", "left", "right").mapInArrow(_compare(self.settings), "a bigint, b bigint, shared bigint")

    def groups(self) -> DataFrame:
        """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for every row."""
        parts = connected_components(self.links.select("a", "b"))
        names = self._nodes.join(_sorted(parts), "node", "left").withColumn("component", F.coalesce("component", "node"))
        least = names.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        named = names.join(_sorted(least), "component").select("node", "component_id")
        rows = self.members.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node"))).join(_sorted(named), "node", "left")
        return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
