"""Dimension joins.

Every join here is a left outer equi-join: unmatched rows stay with NULLs
and repeated right-hand keys multiply rows. Whether a right side is
broadcast is left to Spark, which knows its size in bytes. In shuffled
joins adaptive execution splits very large partitions; a key that many fact
rows share can be spread over several tasks from the start (``spread_by``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.operators.aggregates import deal_out
from tiermart.operators.keys import materialize

#: A key held by a larger share of the fact rows than this is spread over several tasks.
FREQUENT_SHARE = 0.01
#: Dimensions with more rows than this are not broadcast, so the fact is dealt out for them.
MOST_BROADCAST_ROWS = 1_000_000


def lookup(df: DataFrame, table: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Attach the columns of a lookup table; a miss leaves NULLs."""
    return df.join(table, df[left_on] == table[right_on], "left").drop(table[right_on])


def enrich(master: DataFrame, master_key: str, sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join each ``(source, key)`` to ``master`` on ``master_key = key``.

    Every master row is kept; a source with several rows for one key
    multiplies that master row.
    """
    out = master
    for src, key in sources:
        out = out.join(src, out[master_key] == src[key], "left").drop(src[key])
    return out


def frequent_values(df: DataFrame, columns: Sequence[str], share: float = FREQUENT_SHARE) -> dict[str, list]:
    """Per column the values (NULL too) held by more than ``share`` of all rows, perhaps with a few rarer ones.

    One pass over the columns; at most ``1 / share`` values each are returned.
    """
    return dict(zip(columns, df.freqItems(list(columns), share).first()))


def _join_spread(fact: DataFrame, table: DataFrame, left_on: str, right_on: str, frequent: list, spread_by: str, dealt: bool = False) -> DataFrame:
    """Left-join ``table`` so that fact rows with a ``frequent`` or NULL key don't all meet in one task.

    Such rows get one of several slots by their ``spread_by`` value, and the
    table's rows with a frequent key are there once per slot. All other rows
    have slot 0, so every pair still meets exactly once. With ``dealt`` the
    fact is dealt out into parts that Spark doesn't merge, which bounds the
    memory for sorting them.
    """
    values = [v for v in frequent if v is not None]
    slots = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(left_on)
    slot = F.pmod(F.xxhash64(spread_by), F.lit(slots)).cast("int")
    rare = key.isNotNull() & ~key.isin(values)
    copies = F.when(F.col(right_on).isin(values), F.sequence(F.lit(0), F.lit(slots - 1))).otherwise(F.array(F.lit(0)))
    left = fact.withColumn("_slot", F.when(rare, 0).otherwise(slot))
    if dealt:
        left = deal_out(left, left_on, "_slot")
    right = table.withColumn("_copy_slot", F.explode(copies))
    on = (left[left_on] == right[right_on]) & (left["_slot"] == right["_copy_slot"])
    return left.join(right, on, "left").drop("_slot", "_copy_slot")


def resolve_keys(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str, str, str]],
    spread_by: str | None = None,
) -> DataFrame:
    """Swap natural keys for surrogate keys.

    ``dims`` holds ``(dimension, natural_key, surrogate_key, fact_column)``.
    Only the two key columns of a dimension take part; an unmatched fact
    row is kept once with a NULL surrogate key.

    ``spread_by`` names a fact column with many values, such as the order
    number. With it, rows that share a frequent key are joined in several
    tasks; finding those keys takes a pass over the fact's key columns, and the
    rows of each dimension are counted. A streaming fact is joined as it is.
    """
    frequent = {}
    spread = spread_by is not None and not fact.isStreaming
    if spread:
        frequent = frequent_values(fact, [fact_col for *_, fact_col in dims])
    out = fact
    for dim, natural, surrogate, fact_col in dims:
        keys = dim.select(F.col(natural).alias("_nk"), F.col(surrogate))
        large = spread and keys.count() > MOST_BROADCAST_ROWS
        if large or frequent.get(fact_col):
            out = _join_spread(out, keys, fact_col, "_nk", frequent[fact_col], spread_by, dealt=large).drop("_nk")
        else:
            out = out.join(keys, out[fact_col] == keys["_nk"], "left").drop("_nk")
    return out


def star_join(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], spread_by: str | None = None) -> DataFrame:
    """Attach dimension attributes to facts by surrogate key.

    ``spread_by`` works as in :func:`resolve_keys`; it pays for facts that were not reduced per key before.
    """
    attrs = dim.select(F.col(key).alias("_sk"), *columns)
    if spread_by is not None and not fact.isStreaming:
        frequent = frequent_values(fact, [key])[key]
        if frequent:
            return _join_spread(fact, attrs, key, "_sk", frequent, spread_by).drop("_sk")
    return fact.join(attrs, fact[key] == attrs["_sk"], "left").drop("_sk")


def find_orphans(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Fact rows whose key is NULL or absent from its dimension, each once.

    ``dims`` holds ``(dimension, key)`` pairs; the fact carries the same
    key names. The distinct keys of the fact are checked first and the
    absent ones stored. They are usually few, so Spark can broadcast them
    and whole fact rows need not be shuffled once per dimension.
    """
    out = fact
    cond = F.lit(False)
    for i, (dim, key) in enumerate(dims):
        known = dim.select(F.col(key).alias("_known"))
        used = fact.select(F.col(key).alias(f"_k{i}")).where(F.col(f"_k{i}").isNotNull()).distinct()
        absent = materialize(used.join(known, F.col(f"_k{i}") == F.col("_known"), "left_anti"))
        out = out.join(absent, out[key] == absent[f"_k{i}"], "left")
        cond = cond | F.col(key).isNull() | F.col(f"_k{i}").isNotNull()
    return out.where(cond).select(*fact.columns)
