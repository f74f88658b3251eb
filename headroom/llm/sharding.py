"""Cut a table into shards of nearly equal size by histogram sort.

Rows are ordered by a key that keeps equal groups, such as copies of a text,
together.  The boundaries between shards are found before any row moves: tasks
add up the exact size of rows below candidate boundaries, and each pass tries new
ones between the two nearest to the wanted size.  Then the rows are exchanged
once, by ranges of the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.operators.numbering import numbered
from headroom.session import written

PROBES = 1023  # candidate boundaries per shard and pass
GROUP = 1 << 24  # keys of one group: the upper 40 bits hash the group, the lower 24 bits the row
TOLERANCE = 0.001  # how far the size before a boundary may be off, as a share of a shard


def sizes_below(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact total ``_size`` of the rows whose ``_key`` is below each of the sorted ``probes``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(probes) + 1, dtype=np.int64)
        for batch in batches:
            np.add.at(sums, np.searchsorted(probes, np.array(batch.column(0)), side="right"), np.array(batch.column(1)))
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], names=["bucket", "size"])

    found = keys.select("_key", "_size").mapInArrow(add_up, "bucket long, size long").groupBy("bucket").agg(F.sum("size"))
    sums = np.zeros(len(probes) + 1, dtype=np.int64)
    for bucket, size in found.collect():  # at most one row per probe
        sums[bucket] = size
    return np.cumsum(sums)[:-1]


def find_splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """``shards - 1`` boundaries of ``_key`` with nearly equal sums of ``_size`` between them.

    Boundaries fall between groups where the tolerance allows, otherwise between
    rows; where even a single row is too large, at its nearer end.
    """
    total = keys.agg(F.sum("_size")).first()[0] or 0
    wanted = [total * i / shards for i in range(1, shards)]
    # Per boundary, the nearest probes on either side with the sizes below them.
    low, high = [(-2 ** 63, 0)] * len(wanted), [(2 ** 63 - 1, total)] * len(wanted)
    miss = lambda i: min(wanted[i] - low[i][1], high[i][1] - wanted[i])
    for step in (GROUP, 1):
        while True:
            wide = [i for i in range(len(wanted)) if miss(i) > tolerance * total / shards and high[i][0] - low[i][0] > step]
            if not wide:
                break
            probes = set()
            for i in wide:
                gap = max(step, (high[i][0] - low[i][0]) // (PROBES + 1) // step * step)
                probes.update(range(low[i][0] + gap, high[i][0], gap))
            probes = sorted(probes)
            below = sizes_below(keys, np.array(probes, dtype=np.int64)).tolist()
            for i in wide:
                inside = [(p, b) for p, b in zip(probes, below) if low[i][0] < p < high[i][0]]
                low[i] = max([low[i], *[pb for pb in inside if pb[1] <= wanted[i]]])
                high[i] = min([high[i], *[pb for pb in inside if pb[1] > wanted[i]]])
    return [(low[i] if wanted[i] - low[i][1] <= high[i][1] - wanted[i] else high[i])[0] for i in range(len(wanted))]


def splitters_up_to(key: Column, splitters: list[int], first: int = 0) -> Column:
    """How many of the sorted ``splitters`` are not above ``key``, by bisection."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], splitters_up_to(key, splitters[:middle], first)).otherwise(
        splitters_up_to(key, splitters[middle + 1:], first + middle + 1))


def shard_rows(rows: DataFrame, size: str, group: str, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard without gaps.

    ``size`` names a column of whole numbers from 0 (null counts as 0), whose sums
    come out nearly equal; ``group`` one whose equal values (nulls too) stay in one
    shard unless that would unbalance them, so at most one group is cut per
    boundary.  Equal rows are each placed.  An empty table has an empty result.
    """
    in_group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(GROUP))
    key = F.shiftleft(F.shiftright(F.xxhash64(group), 24), 24) + in_group
    keys = written(rows.select(F.struct(*rows.columns).alias("row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
                               key.alias("_key")), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    placed = numbered(keys.select("row", "_key", splitters_up_to(F.col("_key"), splitters).alias("_shard")), ["_shard"], ["_key"])
    return placed.select("row.*", F.col("_shard").alias("shard"), F.col("place.idx").alias("slot"))
