"""A daily rollup table into which telemetry batches are merged by series and day.

Layout below the table folder, where ``merge=N`` counts the merges from 0:

* ``days/merge=N/month=…`` – the months that merge ``N`` touched, whole: one row
  per series and day with its largest traffic, sum, count and largest capacity.
  The newest committed version of each month is the table.
* ``seen/merge=N/month=…`` – ids of the samples with traffic in merge ``N``; copies
  of a sample share its day, so a batch is checked only against the ids of the
  months it touches.
* ``_commits/N.B`` – written last: merge ``N`` was batch ``B``.

Merging a committed batch again changes nothing, a batch interrupted before
its commit is redone from scratch as a new merge, and
:meth:`RollupTable.last_committed` tells a restarted loader where to resume.
One loader at a time may merge; readers see the last committed state.  Replaced
versions and interrupted merges stay on disk, unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators.rollup import floor_at_zero
from headroom.sources.telemetry import has_traffic

K = list(SERIES_KEYS)
DAY_KEYS = K + ["day"]
DAYS = ", ".join(f"{k} string" for k in K) + ", day date, max_traffic double, sum_traffic double, n long, max_capacity double"
ID = "sample_id long"


class RollupTable:
    """Daily per-series rollup at ``path``, merged from telemetry batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._hpath = jvm.org.apache.hadoop.fs.Path
        self._fs = self._hpath(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- commit markers --
    def _merges(self) -> dict[int, int]:
        """The number of the merge of each committed batch."""
        found = self._fs.globStatus(self._hpath(f"{self.path}/_commits/*.*"))
        names = [s.getPath().getName().split(".") for s in found or []]
        return {int(batch_id): int(merge) for merge, batch_id in names}

    def _commit_path(self, batch_id: int, merge: int | None = None):
        merge = self._merges()[batch_id] if merge is None else merge
        return self._hpath(f"{self.path}/_commits/{merge:012d}.{batch_id}")

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self._merges()

    def committed(self) -> list[int]:
        return sorted(self._merges())

    def last_committed(self) -> int | None:
        """The highest batch id up to which, from the first one on, none is missing: where to resume after."""
        ids = self.committed()
        return next((b for b in ids if b + 1 not in set(ids)), None)

    # -- merge --
    def _months(self, kind: str, merges: set[int]) -> list[tuple[int, int]]:
        """``(month, merge)`` of each folder of ``kind`` that the given merges wrote, oldest merge first."""
        found = self._fs.globStatus(self._hpath(f"{self.path}/{kind}/merge=*/month=*"))
        folders = [(s.getPath().getName(), s.getPath().getParent().getName()) for s in found or []]
        parts = [(int(month.split("=")[1]), int(merge.split("=")[1])) for month, merge in folders]
        return sorted((p for p in parts if p[1] in merges), key=lambda p: p[1])

    def _next_merge(self) -> int:
        begun = self._fs.globStatus(self._hpath(f"{self.path}/seen/merge=*"))  # written first, so interrupted merges have it too
        return max((int(s.getPath().getName().split("=")[1]) for s in begun or []), default=-1) + 1

    def _load(self, kind: str, schema: str, parts: list[tuple[int, int]]) -> DataFrame:
        if not parts:
            return self.spark.range(0).select(F.lit(None).cast(f"struct<{schema}>").alias("row")).select("row.*")
        root = f"{self.path}/{kind}"
        return self.spark.read.schema(schema).parquet(*[f"{root}/merge={merge}/month={month}" for month, merge in parts])

    def _days(self, merges: set[int], months: set[int] | None = None) -> DataFrame:
        """The newest version of the given months, by default of all."""
        newest = dict(self._months("days", merges))
        return self._load("days", DAYS, [p for p in newest.items() if months is None or p[0] in months])

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one telemetry batch; returns False when it was already merged.  Batches may arrive in any order.

        The batch is read several times: persist one that is costly to compute or could come out differently.
        """
        done = self._merges()
        if batch_id in done:
            return False
        merges, merge = set(done.values()), self._next_merge()
        month = (F.year("day") * 100 + F.month("day")).alias("month")
        counted = batch.where(has_traffic()).select(*K, "sample_id", "ts", F.to_date("ts").alias("day"), "traffic", "capacity")
        ids = counted.select("sample_id", month)
        touched = {r.month for r in ids.select("month").distinct().collect()}
        earlier = [p for p in self._months("seen", merges) if p[0] in touched]
        (ids.repartition("month", F.pmod(F.xxhash64("sample_id"), F.lit(32)))
         .write.partitionBy("month").parquet(f"{self.path}/seen/merge={merge}"))
        own = self._load("seen", ID, [p for p in self._months("seen", {merge})])
        # Only ids are compared with earlier ones; the rows themselves move once, to their series and day.
        again = own.join(self._load("seen", ID, earlier), "sample_id", "left_semi").distinct().persist()
        try:
            again.count()  # with its size known, few ids are broadcast
            new = counted.join(again, "sample_id", "left_anti").repartition(*DAY_KEYS).distinct()
            added = new.groupBy(*DAY_KEYS).agg(
                F.max("traffic").alias("max_traffic"), F.sum("traffic").alias("sum_traffic"),
                F.count(F.lit(1)).alias("n"), F.max("capacity").alias("max_capacity"))
            days = self._days(merges, touched).unionByName(added).groupBy(*DAY_KEYS).agg(
                F.max("max_traffic").alias("max_traffic"), F.sum("sum_traffic").alias("sum_traffic"),
                F.sum("n").alias("n"), F.max("max_capacity").alias("max_capacity"))
            days.select("*", month).write.partitionBy("month").parquet(f"{self.path}/days/merge={merge}")
        finally:
            again.unpersist()
        self._fs.create(self._commit_path(batch_id, merge), False).close()
        return True

    def read(self) -> DataFrame:
        """``K, day, peak, average, n_samples, capacity``: one row per series and day."""
        return self._days(set(self._merges().values())).select(
            *DAY_KEYS, floor_at_zero(F.col("max_traffic")).alias("peak"), (F.col("sum_traffic") / F.col("n")).alias("average"),
            F.col("n").alias("n_samples"), F.col("max_capacity").alias("capacity"))
