"""Source vocabularies, collocations and shards against plain computations over small made-up tables."""

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tiermart.llm import collocations, queries, sharding, vocabulary_audit
from tiermart.llm.double_array import DoubleArray
from tiermart.llm.storage import new_folder, stored

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int, phrase string"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcDeéß日", k=rnd.randint(1, 4))) for _ in range(25)]
    texts = [None, "", " \t. ,\n", "one", "a  b\tc;a b c", "x.y" * 400, "tail " * 3000]
    for i in range(400):
        chosen = words[: 5 + i % 5 * 5]
        texts.append("".join(rnd.choice(chosen) + rnd.choice([" ", " ", " ", "  ", ", ", "\n", ".\t"]) for _ in range(rnd.choice([3, 30, 90]))))
    langs = ["p", "q", "p", None, ""]
    made = [(i, t, langs[i % 5] if i % 7 else "p", None if i % 11 == 0 else f"s{i % 6}", "clash", 1, "clash") for i, t in enumerate(texts)]
    return [*made, (None, "a b c", "lone", "only", "clash", 1, "clash"), made[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def vocabularies_by_sql(table):
    con = duckdb.connect()
    con.register("documents", table)
    sql = Path(vocabulary_audit.__file__).with_name("source_vocabularies.sql").read_text()
    return sorted(con.sql(sql).fetchall())


def test_texts_are_cut_between_terms_and_pieces(monkeypatch):
    monkeypatch.setattr(vocabulary_audit, "_TEXT_BYTES", 5)
    monkeypatch.setattr(collocations, "_BLOCK_BYTES", 5)
    text = b"one Two  three, four\tfive" * 9 + b"x" * 40
    assert [w for part in vocabulary_audit._text_parts(text) for w in re.findall(b"[a-zA-Z]+", part)] == re.findall(b"[a-zA-Z]+", text)
    pieces = [p for block in collocations._plain_blocks([text, b"End"]) for p in block.tobytes().split(b"\n")]
    assert pieces == [b"one two three", *[b" four fiveone two three"] * 8, b" four five" + b"x" * 40, b"end"]


def test_source_vocabularies_equal_sql(docs, monkeypatch):
    for name, value in (("_TERMS", 7), ("_SOURCES", 2)):
        monkeypatch.setattr(vocabulary_audit, name, value)
    assert sorted(map(tuple, vocabulary_audit.audit_sources(docs).collect())) == vocabularies_by_sql(docs.toArrow())


def test_source_vocabularies_of_stored_documents_equal_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    expected = vocabularies_by_sql(spark.read.parquet(f"{folder}/documents.parquet").toArrow())
    assert sorted(map(tuple, queries.source_vocabularies(spark, folder).collect())) == expected


def test_skyband_holds_terms_with_few_dominators():
    rnd = np.random.default_rng(1)
    n, lang_n = rnd.integers(0, 30, 1500), rnd.integers(0, 30, 1500)
    ahead = [int(((n[:i] >= n[i]) & (lang_n[:i] <= lang_n[i])).sum()) for i in range(1500)]
    assert vocabulary_audit.skyband(n, lang_n, 10).tolist() == [a < 10 for a in ahead]


def test_double_array_finds_its_strings_only():
    keys = sorted({b"a", b"ab", b"abc", b"b c", "é".encode(), b"\xff\x00", b"zz"})
    tried = [*keys, b"", b"a ", b"abcd", b"c", b"\x00", b"\xff"]
    trie = DoubleArray(np.frombuffer(b"".join(keys), np.uint8), np.cumsum([0, *map(len, keys)]))
    ends = np.cumsum([len(t) for t in tried])
    found = trie.match(np.frombuffer(b"".join(tried), np.uint8), ends - [len(t) for t in tried], ends)
    assert found.tolist() == [*range(len(keys)), *[-1] * 6]


def test_rare_phrases_are_not_stored(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(collocations, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    texts = spark.createDataFrame([("x", bytearray(b"a b a b a c"))], "lang string, text binary")
    collocations.count_phrases(texts, 2, 2)
    assert {(r["phrase"], r["n"]) for df in kept for r in df.collect() if r["words"] == 2} == {("a b", 2), ("b a", 2)}


@pytest.mark.parametrize("trie_bytes", [2500, collocations.TRIE_BYTES])
def test_phrase_counts_and_collocations_equal_direct_search(docs, rows, monkeypatch, trie_bytes):
    monkeypatch.setattr(collocations, "_MARKS", 1 << 12)
    monkeypatch.setattr(collocations.count_phrases, "__defaults__", (trie_bytes,))
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    expected = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= 10}
        absorbed = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * candidates[q]}
        found = []
        for p, a in candidates.items():
            score, cut = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                found.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:40])]
    assert len(expected) > 80
    assert sorted(map(tuple, collocations.mine_collocations(docs, top=40).collect())) == sorted(expected)


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 2), (4, 2)])
def test_curve_visits_each_cell_next_to_the_last(spark, dimensions, bits):
    side = 1 << bits
    cells = spark.range(side**dimensions).select(*(F.floor(F.col("id") / side**j % side).cast("int").alias(f"x{j}") for j in range(dimensions)))
    order = sorted((r["place"], r[:dimensions]) for r in cells.withColumn("place", sharding.curve_index(F.array(*cells.columns), dimensions, bits)).collect())
    assert [p for p, _ in order] == list(range(side**dimensions))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for (_, x), (_, y) in zip(order, order[1:]))


def test_shards_can_be_skipped_by_each_property(spark):
    path = new_folder(spark, "shards")
    points = spark.range(4096).select(F.floor(F.col("id") / 64).alias("x"), (F.col("id") % 64).alias("y"))
    sharding.write_shards(sharding.assign_shards(points, {"x": F.col("x"), "y": F.col("y")}, 16), path)
    ranges = spark.read.parquet(path).groupBy("shard").agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count("*")).collect()
    assert len(ranges) == 16 and all(r[5] == 256 for r in ranges)
    for low in (1, 3):
        assert sum(r[low] <= 5 <= r[low + 1] for r in ranges) <= 6


def test_every_row_has_one_slot(docs, rows):
    properties = {"lang": sharding.text_order("lang"), "source": sharding.text_order("source")}
    for shards in (7, 1000):
        found = sharding.assign_shards(docs.withColumn("shard", F.lit("old")), properties, shards).collect()
        slots = defaultdict(list)
        for r in found:
            slots[r["shard"]].append(r["slot"])
        assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
        sizes = [len(slots[i]) for i in range(shards)]
        assert max(sizes) - min(sizes) <= 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nulls = spark.createDataFrame([(None,) * 7], SCHEMA)
    assert vocabulary_audit.audit_sources(empty).count() == vocabulary_audit.audit_sources(nulls).count() == 0
    assert collocations.mine_collocations(empty).count() == collocations.mine_collocations(nulls).count() == 0
    properties = {"lang": sharding.text_order("lang"), "n": F.col("n")}
    assert sharding.assign_shards(empty, properties, 3).count() == 0
    assert [tuple(r[-2:]) for r in sharding.assign_shards(nulls, properties, 3).collect()] == [(0, 0)]
