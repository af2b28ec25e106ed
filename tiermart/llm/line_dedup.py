"""Drop lines that many documents share, keeping one occurrence of each.

Boilerplate such as menus, licences and disclaimers repeats line by line. Lines travel as
hashes, never as text. A grouping by hash counts the documents that hold a line and makes the one
with the largest id its owner; every other document gets a bitmap of the lines to drop. Texts
are cut down with the bitmaps at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.llm.storage import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines that one word of a bitmap covers.
_WORD = 63


def text_lines(text: Column) -> Column:
    """The parts of ``text`` between newlines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer white space, A-Z in lower case."""
    key = F.trim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, _UPPER, _LOWER))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key hashes, doc_id, positions) of the lines with a key of ``min_chars`` or more."""
    lines = F.transform(text_lines(F.col("text")), lambda line, i: F.struct(i.alias("position"), line_key(line).alias("key")))
    long = F.filter(lines, lambda x: F.char_length(x["key"]) >= min_chars)
    hashed = F.transform(long, lambda x: F.struct(F.xxhash64(x["key"]).alias("h1"), F.xxhash64(F.lit(1), x["key"]).alias("h2"), x["position"].alias("position")))
    return docs.select("doc_id", F.explode(hashed).alias("line")).select("line.h1", "line.h2", "doc_id", "line.position")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines to drop from ``docs`` (doc_id, text), one row per document that loses any.

    ``drop_bits`` holds 63 lines per array element, lowest bit first. A line is dropped when its
    key has ``min_chars`` characters or more, stands in ``min_documents`` documents or more, and
    a larger doc_id holds it too. Rows that share a doc_id count as one document; those with a
    null doc_id are neither counted nor cut.
    """
    lines = stored(_long_lines(docs.where(F.col("doc_id").isNotNull()), min_chars), "lines")
    # Partial sums per task keep a line of every document from gathering in one place.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_document = lines.groupBy("h1", "h2", "doc_id").agg(F.min("position").alias("position"))
    ordered = per_document.repartitionByRange(parts, "h1", "h2", F.col("doc_id").desc(), "position").sortWithinPartitions("h1", "h2", F.col("doc_id").desc(), "position")
    owners = (
        ordered.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("owner"))
        .where(F.col("documents") >= min_documents)
    )
    dropped = lines.join(owners, ["h1", "h2"]).where(F.col("doc_id") != F.col("owner"))
    word = F.floor(F.col("position") / _WORD).cast("int")
    bits = dropped.groupBy("doc_id", word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("position") % _WORD)).alias("bits"))
    words = bits.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    last = F.array_max(F.map_keys("words"))
    return words.select("doc_id", F.transform(F.sequence(F.lit(0), last), lambda i: F.coalesce(F.col("words")[i], F.lit(0).cast("bigint"))).alias("drop_bits"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with shared lines dropped; see :func:`repeated_lines`.

    Adds ``n_lines`` (before dropping) and ``n_dropped``. The lines that stay are joined by
    newlines again. Null texts become empty ones.
    """
    marks = repeated_lines(docs.select("doc_id", "text"), min_chars, min_documents).withColumnRenamed("doc_id", "_doc_id")
    marked = docs.join(marks, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")

    def stays(_line: Column, i: Column) -> Column:
        bits = F.coalesce(F.get("drop_bits", F.floor(i / _WORD).cast("int")), F.lit(0).cast("bigint"))
        return F.call_function("shiftright", bits, i % _WORD).bitwiseAND(F.lit(1)) == 0

    text = F.coalesce(F.col("text"), F.lit(""))
    lines = text_lines(F.col("text"))
    kept = F.when(F.col("drop_bits").isNull(), text).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    dropped = F.coalesce(F.aggregate("drop_bits", F.lit(0).cast("bigint"), lambda total, word: total + F.bit_count(word)), F.lit(0).cast("bigint"))
    n_lines = (F.char_length(text) - F.char_length(F.translate(text, "\n", "")) + 1).cast("bigint")
    return marked.withColumns({"n_lines": n_lines, "n_dropped": dropped, "text": kept}).drop("drop_bits")
