"""Number rows within their groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.session import written

PARTITION_BITS = 33  # ``monotonically_increasing_id`` holds the partition above these bits, the row below them


def numbered(df: DataFrame, keys: list[str], order: list[str | Column], into: str = "place") -> DataFrame:
    """``df`` with ``into``: a row's ``idx`` (from 0) in its group, the group's ``start`` and its size ``n``.

    Groups have equal ``keys`` (null equals null).  The rows are spread by ranges of
    keys and order, so a group larger than a task's share lies in several partitions,
    and sorted once; then a row's number over all groups is its place in its
    partition plus the sizes of the partitions before.  ``start`` is that number of
    the group's first row: it increases with the keys and is unique to the group.
    One row per partition and one per group are joined back, never more.  Rows
    that are equal in keys and order are numbered in any order.
    """
    row_id, part = f"_{into}_row", f"_{into}_part"
    ordered = df.repartitionByRange(*[F.col(k) for k in keys], *order).sortWithinPartitions(*keys, *order)
    rows = written(ordered.withColumn(row_id, F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn(part, F.shiftright(row_id, PARTITION_BITS))
    sizes = rows.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    shift = F.col("before") - F.shiftleft(F.col(part), PARTITION_BITS)
    rows = rows.join(F.broadcast(before), part).withColumn(row_id, F.col(row_id) + shift).drop("before", part)
    groups = rows.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        F.min(row_id).alias("_start"), F.count(F.lit(1)).alias("_size"))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    place = F.struct((F.col(row_id) - F.col("_start")).alias("idx"), F.col("_start").alias("start"), F.col("_size").alias("n"))
    return rows.join(groups, same).select(*df.columns, place.alias(into))
