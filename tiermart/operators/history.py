"""Latest record per key and validity ranges rebuilt from start dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: Sequence[Column | str],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the whole row with the greatest ``newest`` values per key.

    NULLs in ``newest`` lose to any value. Rows tied on ``newest`` are
    decided by ``tiebreak`` (default: all other columns, ascending, NULLs
    first), so the kept row does not depend on input order. Spark applies
    the ``row_number() = 1`` limit inside each map task before the shuffle,
    so a key held by many rows sends at most one row per task.
    """
    newest_cols = [_c(c) for c in newest]
    named = {c for c in newest if isinstance(c, str)} | set(keys)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in named]
    w = Window.partitionBy(*keys).orderBy(
        *[c.desc_nulls_last() for c in newest_cols], *[F.col(c).asc_nulls_first() for c in tiebreak]
    )
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def derive_validity(df: DataFrame, keys: Sequence[str], start: str, end_name: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``end_name``: the day before the next version's start within the key.

    Versions are ordered by ``start`` (NULLs first), then ``tiebreak``; the
    last version of each key gets a NULL end, meaning it is current. NULL
    keys form one key. One task orders the versions of a key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in tiebreak])
    return df.select(*df.columns, F.date_sub(F.lead(start).over(w), 1).alias(end_name))
