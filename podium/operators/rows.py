"""Row-selection operators: first row per key, ordered top-k, bounded broadcast.

They take column names, so they apply to any DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest size of a join side that is broadcast to every executor, from its row
# count and the width of its columns. A side above it is joined with a shuffle.
BROADCAST_BYTE_LIMIT = 256 << 20
# Bytes that a text column is taken to need in a broadcast row, and any other.
TEXT_BYTES, VALUE_BYTES = 128, 16

# Rows that a task sorts at once, about 130 bytes each for an athlete's row.
SORT_ROWS = 1_000_000


def nulls_last_key(columns: Sequence[str]) -> list[Column]:
    """Struct fields that order rows by ``columns``, ascending with NULLs last."""
    fields = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def sort_slices(df: DataFrame, n_rows: int, limit: int = SORT_ROWS) -> int:
    """In how many slices a task must sort its share of ``n_rows`` rows of ``df``
    so that each slice holds about ``limit`` rows."""
    return max(1, math.ceil(n_rows / max(1, df.rdd.getNumPartitions()) / limit))


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], slices: int = 1
) -> DataFrame:
    """One row per distinct ``keys``: ``values`` of the first row when the group is
    sorted by ``order`` ascending with NULLs last. NULL keys form their own group.

    Implemented as ``min`` over a struct, which aggregates partially on every map
    task before the shuffle, so a key holding a large share of the rows never
    lands in one task whole (a window sort would put the whole group there).
    A minimum that holds text makes Spark sort each task's rows by key. With
    ``slices`` the keys are split by hash and ``df`` is read once for each slice,
    so that large tasks sort in memory instead of spilling to disk.
    """
    if slices > 1:
        sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(slices)))
        # Grouped by slice too, so that the union keeps the tasks of each slice apart.
        parts = [
            first_row_per_key(sliced.where(F.col("_slice") == i), [*keys, "_slice"], order, values).drop("_slice")
            for i in range(slices)
        ]
        return reduce(DataFrame.unionByName, parts)
    order_fields = nulls_last_key(order)
    # A value that is also a sort column is read back from the sort key, so each
    # column crosses the shuffle once.
    extra = [c for c in values if c not in order]
    value_fields = [F.col(c).alias(f"_x{i}") for i, c in enumerate(extra)]
    best = F.min(F.struct(*order_fields, *value_fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)

    def field(c: str) -> Column:
        name = f"_v{list(order).index(c)}" if c in order else f"_x{extra.index(c)}"
        return F.col(f"_best.{name}").alias(c)

    return out.select(*keys, *[field(c) for c in values])


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``. Spark plans this as a per-partition
    top-k followed by a merge, never as a full sort."""
    return df.orderBy(*order).limit(k)


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes of a row of ``df`` in memory."""
    return sum(TEXT_BYTES if isinstance(f.dataType, StringType) else VALUE_BYTES for f in df.schema.fields)


def fits_broadcast(df: DataFrame, n_rows: int, limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``n_rows`` rows of ``df`` are small enough to broadcast."""
    return n_rows * row_bytes(df) <= limit


def bounded_broadcast(df: DataFrame, n_rows: int | None, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast join only when the side's size is known and bounded.

    With an unknown or large count the DataFrame is returned unhinted; Spark then
    plans a shuffle join, and adaptive execution may still broadcast it once the
    real size is measured at run time.
    """
    if n_rows is not None and fits_broadcast(df, n_rows, limit):
        return F.broadcast(df)
    return df
