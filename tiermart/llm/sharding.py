"""Cut a corpus into shards that can be skipped by several of their documents' properties.

Files sorted by one column can be pruned by that column alone. Here each document is a point
in a grid of several properties, and documents are sorted along a Hilbert curve through that
grid. Neighbours on the curve are neighbours in every property, so each run of the curve that
makes a shard spans a small range of all of them, which Parquet statistics record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.operators import assign_surrogate_key

#: Each property is cut into 2 ** GRID_BITS ranges that hold about as many documents.
GRID_BITS = 5


def curve_steps(dimensions: int) -> list[int]:
    """How a Hilbert curve runs through the halves of a cell, as one number for each state and half.

    A state is the corner where the curve enters a cell and the axis that it follows; a half is one bit
    per dimension. The entry at ``state << dimensions | half`` is ``next_state << dimensions | place``.
    """
    n, corners = dimensions, 1 << dimensions

    def gray(i: int) -> int:
        return i ^ i >> 1

    def rotated(bits: int, by: int) -> int:
        by %= n
        return (bits << by | bits >> n - by) & corners - 1

    def axis(place: int) -> int:
        # The lowest zero bit of an odd place, or of the one before an even place.
        odd = place if place % 2 else place - 1
        return 0 if place == 0 else ((odd ^ odd + 1).bit_length() - 1) % n

    place_of = {gray(i): i for i in range(corners)}
    steps = []
    for state in range(n * corners):
        corner, along = divmod(state, n)
        for half in range(corners):
            place = place_of[rotated(half ^ corner, -along - 1)]
            entered = gray((place - 1) // 2 * 2) if place else 0
            after = (corner ^ rotated(entered, along + 1)) * n + (along + axis(place) + 1) % n
            steps.append(after << n | place)
    return steps


def curve_index(cell: Column, dimensions: int, bits: int = GRID_BITS) -> Column:
    """Place on the Hilbert curve of a grid cell, an array of coordinates below 2 ** ``bits``."""
    n = dimensions
    steps = F.lit(curve_steps(n)).cast("array<bigint>")

    def descend(seen: Column, level: Column) -> Column:
        halves = (F.call_function("shiftright", cell[j], level).bitwiseAND(F.lit(1)) * (1 << j) for j in range(n))
        step = F.element_at(steps, (seen["state"] * (1 << n) + sum(halves, F.lit(0)) + 1).cast("int"))
        return F.struct((seen["place"] * (1 << n) + step % (1 << n)).alias("place"), F.floor(step / (1 << n)).alias("state"))

    start = F.struct(F.lit(0).cast("bigint").alias("place"), F.lit(0).cast("bigint").alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, descend, lambda seen: seen["place"])


def text_order(text: Column | str) -> Column:
    """A number that grows with ``text`` in alphabetical order, from its first seven bytes."""
    return F.conv(F.rpad(F.hex(text), 14, "0"), 16, 10).cast("bigint")


def _grid_cell(values: Column, bounds: list[list[float]]) -> Column:
    """For each of ``values``, how many of its ``bounds`` lie below it."""
    return F.zip_with(
        values,
        F.lit(bounds).cast("array<array<double>>"),
        lambda value, limits: F.when(value.isNull(), 0).otherwise(F.size(F.filter(limits, lambda limit: limit < value))),
    )


def assign_shards(docs: DataFrame, properties: Mapping[str, Column], shards: int, bits: int = GRID_BITS) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, the place in the shard, from 0 without gaps.

    ``properties`` are numbers computed from the columns of ``docs``; use :func:`text_order` for
    texts. Shards are runs of the Hilbert curve, and their row counts differ by one at most; with fewer
    rows than shards some are empty. A null property counts as the lowest value. Rows in one
    cell of the grid are ordered by all their columns, and equal rows follow each other. An
    existing column ``shard`` or ``slot`` is replaced.
    """
    rows = docs.drop("shard", "slot")
    quantiles = [i / (1 << bits) for i in range(1, 1 << bits)]
    # A few numbers per property, whatever the size of the corpus.
    bounds = rows.agg(*(F.percentile_approx(p, quantiles, 10_000).alias(name) for name, p in properties.items())).first()
    values = F.array(*(value.cast("double") for value in properties.values()))
    cell = _grid_cell(values, [list(bounds[name] or [0] * len(quantiles)) for name in properties])
    # Going through an array of one cell, it is worked out once and not at every level of the curve.
    place = F.transform(F.array(cell), lambda c: curve_index(c, len(properties), bits))[0]
    placed = rows.withColumn("_place", place)
    numbered = assign_surrogate_key(placed, ["_place"], "_row")
    total = numbered.count()
    row = F.col("_row") - 1
    shard = F.floor(row * shards / F.lit(total))
    first = F.ceil(F.col("shard") * total / F.lit(shards))
    return numbered.withColumn("shard", shard.cast("int")).withColumn("slot", (row - first).cast("bigint")).drop("_row", "_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with their shards to ``path``, one folder ``shard=N`` for each.

    ``path`` must not exist yet. Rows come in the order of the curve, so no task has many shards open.
    """
    sharded.write.partitionBy("shard").parquet(path)
