"""Each corpus operator against a plain computation over small made-up tables.

The texts are random words; the insults and control strings among them are made up for the test.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiermart.llm import (
    chat_format, components, decontaminate, fertility, lang_id, line_dedup, mixing, similarity_join, site_quality, substring_dedup, token_codes, tokens,
)
from tiermart.llm.storage import new_folder, stored

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, node string"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdeéxyz", k=rnd.randint(1, 7))) for _ in range(400)]
    licence = " ".join(rnd.choices(words, k=14))
    texts = [None, "", " \t\n", "one", "ONE", "a b c d", "a\n\nb\n", "<|endoftext|> don't stop", "日本語 text", "of " * 3000]
    for k in range(12):
        base = rnd.choices(words, k=rnd.choice([20, 70, 300]))
        for copy in range(rnd.choice([1, 2, 25])):
            text = list(base)
            for _ in range(copy % 4):
                text[rnd.randrange(len(text))] = rnd.choice(words)
            lines = [" ".join(text[i : i + 12]) for i in range(0, len(text), 12)]
            texts.append("\n".join([*lines, licence.upper() if copy % 2 else licence] if k % 2 else lines))
    return [(i * 3, t, None if i % 9 == 0 else "xy"[i % 2], f"s{i % 4}", i, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_groups_equal_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        w = split_words(lowered(text))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.SimilarityJoin(docs).groups().collect()}
    assert found == {d: (len(s), group[d]) for d, s in sets.items()}


def test_links_are_followed_without_passing_the_driver(spark):
    edges = stored(spark.createDataFrame([(1, 2), (2, 3)], "u bigint, v bigint"), "edges")
    plan = components._stars(edges, larger=True)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_similar_documents_are_joined_without_passing_the_driver(docs):
    plan = similarity_join.SimilarityJoin(docs).groups()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_strings_equal_direct_search(docs, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, s in enumerate(strings):
            if s in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(strings)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(data, gone) if not g))
    found = substring_dedup.remove_repeated_strings(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected


@pytest.mark.parametrize("most_pieces", [3, 100_000])
def test_strings_of_common_phrases_equal_direct_search(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(substring_dedup, "MOST_PIECES", most_pieces)
    rnd = random.Random(7)
    phrase = "this phrase of more than fifty bytes stands in all of the texts"
    rows = [(i, "".join(rnd.choices("abc ", k=rnd.randint(0, 40))) + phrase[i % 3 :] + "xyz"[i % 2 :] * (i % 30)) for i in range(1000)]
    test_repeated_strings_equal_direct_search(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2), rows)


def test_tasks_send_few_anchors_of_a_common_phrase():
    rnd = random.Random(6)
    phrase = "this phrase stands in all of the texts"
    texts = ["".join(rnd.choices("abcdexyz ", k=60)) + phrase + "".join(rnd.choices("abcdexyz ", k=60)) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": texts})
    compared = defaultdict(int)
    for sent in substring_dedup._send(4)([batch]):
        for target, blob in zip(sent["range"].to_pylist(), sent["packed"].to_pylist()):
            for gram, n in Counter(np.frombuffer(blob, substring_dedup._ANCHOR)["gram"].tolist()).items():
                compared[gram] += n * (target >= 0)
    assert 0 < max(compared.values()) <= 200


def test_shared_lines_stay_in_the_last_document_only(docs, rows):
    def key(line):
        return lowered(line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    expected = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        expected[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in found} == expected


def test_token_store_equals_encoding_whole_texts(spark, docs, rows):
    from tokenizers import Tokenizer

    path, model = tokenizer_file("word_bpe_49k.json"), new_folder(spark, "tokens")
    tokens.write_token_store(docs, model, path, segment_tokens=500)
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: r for r in tokens.read_documents(spark, model).collect()}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[doc_id]["start"], found[doc_id]["ids"]) == (start, ids)
        start += len(ids)


def test_codes_give_any_value():
    values = np.random.default_rng(1).integers(0, 2**32, 3000) >> np.random.default_rng(2).integers(0, 32, 3000)
    codes = token_codes.Codes(token_codes.encode(values))
    assert codes.all().tolist() == values.tolist() == [codes[i] for i in range(len(values))]
    assert len(token_codes.Codes(token_codes.encode(np.zeros(0)))) == 0


def test_benchmark_passages_are_found(spark, docs, rows):
    words = split_words(max((r[1] or "" for r in rows if "of of" not in (r[1] or "")), key=len))
    changed = words[40:70]
    changed[1] = "changed"
    items = [(1, " ".join(words[5:40])), (2, " ".join(changed).upper()), (3, "nothing like this stands in any text"), (4, None), (5, "too short")]
    text = " ".join(words)
    found = decontaminate.find_benchmark_passages(spark.createDataFrame([(7, text), (8, None), (9, "")], "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found.collect()} == {(7, 1, 5), (7, 2, 40)}


def test_chat_texts_read_back(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x<\\\\|", None, "a\nb"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)], "conv_id int, turn int, role string, text string")
    row = chat_format.conversation_digests(turns).first()
    whole = "".join(f"{'assistant' if i % 2 else 'user'}\n{t or ''}\n" for i, t in enumerate(texts))
    assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert row["loss_sha256"] == hashlib.sha256((texts[1] + texts[3]).encode()).hexdigest()


def test_attachments_leave_placeholders(spark):
    parts = [("text", "see <", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None), ("text", "<", None, None, None, None, None), ("text", "|x", None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.format_conversations(turns).withColumn("turns", chat_format.parse_turns(F.col("formatted"))).first()
    assert row["turns"][0]["text"] == "see <<|image|><|x"
    assert [(a["part"], a["ref"], a["tokens"]) for a in row["attachments"]] == [(1, "a.png", 4)]


def test_quality_counts(docs, rows):
    found = {r["doc_id"]: r for r in fertility.apply_quality_rules(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    for doc_id, text, *_ in rows:
        w = split_words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert not (r["base_failed"] and r["kept"])


def test_few_documents_of_a_script_are_kept(spark):
    rnd = random.Random(8)
    english = "the house stands near an old river where people often walk in summer and children play under green trees while boats pass slowly".split()
    greek = "το σπίτι είναι κοντά στο παλιό ποτάμι όπου οι άνθρωποι περπατούν συχνά καλοκαίρι και τα παιδιά παίζουν κάτω από πράσινα δέντρα".split()
    rows = [(i, " ".join(rnd.choices(greek if i < 20 else english, k=120)), "el" if i < 20 else "en") for i in range(600)]
    judged = fertility.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), tokenizer_file("piece_bpe_32k.model"))
    assert judged.where("doc_id < 20 AND kept").count() == 20


def test_scripts_of_texts():
    texts = ["an Ελ", "Ελλάδα a", "Việt Nam", "हिन्दी", "한국어", "日本語の", "中文", "", "12 — €"]
    found = fertility.scripts(*fertility.tb.utf8(pa.array(texts))).tolist()
    assert found[0] == found[2] == found[7] == found[8] == 0
    assert found[5] == found[6] and len(set(found)) == 5


def test_dictionary_holds_a_passage_of_every_drawn_text(spark):
    rnd = random.Random(9)
    texts = ["".join(rnd.choices("abcdeéxyz ", k=rnd.choice([10, 3000]))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    dictionary = lang_id.learn_dictionaries(rows, dictionary_bytes=6000)["x"]
    assert len(dictionary) <= 6000
    assert all(any(t.encode()[i : i + 10] in dictionary for i in range(len(t.encode()))) for t in texts)


def test_languages_and_quality_are_learnt(spark):
    rnd = random.Random(4)
    kinds = {"p": ["ka", "to", "mi", "ru", "sen"], "q": ["björ", "fla", "ngest", "wick", "aum"]}
    rows, labels = [(-1, None, "p", "s"), (-2, "12 3", "q", "s")], []
    for i in range(400):
        lang = "pq"[i % 2]
        words = ["".join(rnd.choices(kinds[lang], k=3)) for _ in range(60)]
        toxic, junk = i % 5 == 0, i % 7 == 0
        rows.append((i, " ".join(words + ["dolt"] * toxic + ["###"] * 20 * junk), lang, f"s{i % 3}"))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = {r["doc_id"]: r["lang_pred"] for r in lang_id.identify_languages(docs, lang_id.learn_dictionaries(docs.where("doc_id < 200"))).collect()}
    assert found[-1] == found[-2] == "und"
    assert sum(found[i] == "pq"[i % 2] for i in range(200, 400)) >= 195
    judged = {r["doc_id"]: r["kept"] for r in site_quality.judge_quality(docs, known.where("doc_id < 250")).collect()}
    assert sum(judged[i] == (i % 5 > 0 and i % 7 > 0) for i in range(250, 400)) >= 145
    domains = known.where("doc_id < 250").select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("fine").alias("domain"))
    mixed = mixing.mix_to_targets(docs, domains, {"fine": 0.9, "toxic": 0.1})
    shares = mixed.select(*(F.sum(F.col("rate") * F.col("tokens") * F.col("domains")[d]).alias(d) for d in ("fine", "toxic"))).first()
    assert shares["toxic"] / (shares["fine"] + shares["toxic"]) == pytest.approx(0.1, abs=0.01)


def test_mixing_thins_out_domains_whose_examples_are_gone(spark, scratch):
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdexyz", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rnd.choices(words, k=60) + ["dolt"] * (i % 4 == 0))) for i in range(800)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet").where("doc_id >= 400 OR doc_id % 4 > 0")
    kept = {r["doc_id"] for r in corpus_pipeline.mixed_documents(spark, docs, scratch).collect()}
    assert {i for i in range(800) if i % 4} <= kept
    assert sum(i % 4 == 0 for i in kept) < 50


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [
        similarity_join.SimilarityJoin(docs).groups(), substring_dedup.remove_repeated_strings(docs), line_dedup.drop_repeated_lines(docs), site_quality.judge_quality(docs, labels),
        fertility.apply_quality_rules(docs, tokenizer_file("piece_bpe_32k.model")), lang_id.identify_languages(docs, {}), mixing.mix_to_targets(docs, labels.selectExpr("doc_id", "'x' AS domain"), {"x": 1.0}),
    ]
    assert [r.count() for r in results] == [0] * len(results)
