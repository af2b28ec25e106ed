"""Dense surrogate keys without funnelling a table through one partition.

``row_number()`` over an un-partitioned window numbers rows correctly but
moves every row to a single task. Here rows are stored once, then
range-partitioned on the sort key followed by every other column and the
stored position, sorted inside each partition and stored again; each
partition's row count then gives it an offset, and a row's key is its
partition offset plus its position inside the partition. The only data
that crosses partitions besides the range shuffle is one count per
partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _checkpoint_dir(spark) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage: later plans reuse exactly these rows (and any
    keys numbered in them) instead of recomputing them, a lost executor
    re-reads the files rather than replaying the plan, and the optimizer
    sees the real size of the result.
    """
    spark = df.sparkSession
    path = f"{_checkpoint_dir(spark).rstrip('/')}/tiermart-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _asc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def assign_surrogate_key(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` 1..N in ascending ``order`` (NULLs first).

    Rows tied on ``order`` are numbered by their remaining columns, so the
    result does not depend on input order. Exact copies are indistinguishable
    and take consecutive keys; their stored position splits a large block of
    them over several range partitions. Partition and position are stored with
    each row when the ranged rows are materialised, so every later use sees
    the same keys however the files are read back. The key column comes
    first.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = {c for c in order if isinstance(c, str)}
    tiebreak = [c for c in df.columns if c not in order_names]
    # Exact copies of one row differ only in position, and positions are
    # stable only in stored data: store the rows first, then break the last
    # ties by stored position. Routing then depends only on stored content,
    # so a retried task sends every row where the first attempt did, and a
    # block of copies spreads over as many range partitions as its size needs.
    stored = materialize(df).withColumn("_copy", F.monotonically_increasing_id())
    sort_exprs = [_asc(c) for c in order_cols] + [_asc(c) for c in tiebreak] + [F.col("_copy").asc()]
    ranged = (
        stored.repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)

    # One row per partition: a size bound set by the partition count, not by
    # the data. Each partition's shift turns its row positions into keys.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.min("_pos").alias("first")).collect()
    shift = [0] * max(n, max((r["_part"] for r in sizes), default=-1) + 1)
    offset = 0
    for r in sorted(sizes, key=lambda r: r["_part"]):
        shift[r["_part"]] = offset - r["first"] + 1
        offset += r["rows"]
    key = (F.col("_pos") + F.element_at(F.lit(shift).cast("array<bigint>"), F.col("_part") + 1)).alias(name)
    return ranged.select(key, *[F.col(c) for c in df.columns])
