"""A table kept current by micro-batches of updated rows.

Each micro-batch writes its updated rows to ``path/updates/batch_id=N`` with
overwrite, so a replayed batch replaces its own output instead of appending
twice.  Every ``fold_every`` batches the whole table as of then is written to
``path/whole/batch_id=N``; readers start from the newest of these and take only
later updates.  The latest row of every key is found by an aggregation
(map-side partial) rather than a sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD_EVERY = 50


def batch_writer(path: str, keys: list[str], changes_only: bool = False,
                 fold_every: int = FOLD_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows, one for each of their keys.

    With ``changes_only``, rows that equal the table's present row of their key are left out.
    """
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if changes_only and batch_id:
            now = _latest(spark, base, keys, batch_id)
            if now is not None:
                same = [batch[c].eqNullSafe(now[c]) for c in batch.columns]
                batch = batch.join(now, same, "left_anti")
        batch.write.mode("overwrite").parquet(f"{base}/updates/batch_id={batch_id}")
        if batch_id % fold_every == fold_every - 1:
            _latest(spark, base, keys, batch_id + 1, fold_before=batch_id).write.mode("overwrite").parquet(
                f"{base}/whole/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row of every key written by :func:`batch_writer`."""
    latest = _latest(spark, path.rstrip("/"), keys)
    if latest is None:
        raise ValueError(f"no batch has been written to {path} yet")
    return latest


def latest_before(spark: SparkSession, path: str, keys: list[str], batch_id: int) -> DataFrame | None:
    """The latest row of every key before batch ``batch_id``, so the same when the batch is replayed; None without any."""
    return _latest(spark, path.rstrip("/"), keys, batch_id)


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches whose output in ``folder`` is complete."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def _latest(spark: SparkSession, base: str, keys: list[str], before: int | None = None,
            fold_before: int | None = None) -> DataFrame | None:
    """The table after all batches below ``before``, from a whole table below ``fold_before`` (default: the same)."""
    fold_before = before if fold_before is None else fold_before
    whole = [b for b in _finished(spark, f"{base}/whole") if fold_before is None or b < fold_before][-1:]
    updates = [b for b in _finished(spark, f"{base}/updates") if (before is None or b < before) and b > max(whole, default=-1)]
    parts = [spark.read.option("basePath", f"{base}/{kind}").parquet(*[f"{base}/{kind}/batch_id={b}" for b in ids])
             for kind, ids in (("whole", whole), ("updates", updates)) if ids]
    if not parts:
        return None
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
