"""Table-level cleansing operators: NULL keys, padding, composite keys,
current versions, business names and load stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose business key (any of ``keys``) is NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip outer U+0020 spaces from ``cols``; other columns are unchanged."""
    return df.select(*[F.trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def split_composite_key(
    df: DataFrame, col: str, prefix_name: str, rest_name: str, prefix_len: int = 5, sep: str = "-", joiner: str = "_"
) -> DataFrame:
    """Split a key by position: the first ``prefix_len`` characters (``sep``
    replaced by ``joiner``) become ``prefix_name``; the rest after the
    separator character becomes ``rest_name`` (empty when the key is shorter)."""
    prefix = F.replace(F.substring(col, 1, prefix_len), F.lit(sep), F.lit(joiner))
    rest = F.substring(col, prefix_len + 2, 1 << 30)
    return df.withColumns({prefix_name: prefix, rest_name: rest})


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the open-ended (current) version of each entity."""
    return df.where(F.col(end_col).isNull())


def conform_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select, order and rename source columns to business names (``source -> business``)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in names.items()])


def stamp_load_time(df: DataFrame, at: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Append the load time ``at`` (fixed once per run) to every row."""
    return df.select(*df.columns, F.lit(at).cast("timestamp").alias(name))
