"""Series of one hub whose data is missing on largely the same days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.session import ship_package, task_parallelism, written

K = list(SERIES_KEYS)

LEAST_DAYS = 7       # shorter gaps don't count
SIMILARITY = 0.5
BLOCK = 4096         # series of a hub that one task sets against as many others
CHUNK = 512          # series compared by one matrix product

PAIRS = ("phub string, cmts_a string, macdomain_a string, cmts_b string, macdomain_b string, "
         "n_a long, n_b long, n_common long, similarity double")


def common_days(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Outage days that each series of ``a`` shares with each of ``b``.

    ``starts`` and ``ends`` hold a series' gaps as day numbers, ends exclusive.  Time is
    cut where any gap starts or ends, so a gap of years costs no more than one of a week.
    """
    cuts = np.unique(np.concatenate([*a["starts"], *a["ends"], *b["starts"], *b["ends"]]))

    def dark(side: pd.DataFrame) -> np.ndarray:
        rows = np.repeat(np.arange(len(side)), side["starts"].map(len))
        steps = np.zeros((len(side), len(cuts)), np.float32)
        np.add.at(steps, (rows, np.searchsorted(cuts, np.concatenate(side["starts"].tolist()))), 1)
        np.add.at(steps, (rows, np.searchsorted(cuts, np.concatenate(side["ends"].tolist()))), -1)
        return np.cumsum(steps, axis=1)[:, :-1]

    return ((dark(a) * np.diff(cuts).astype(np.float32)) @ dark(b).T).astype(np.int64)


def joint_outages(gaps: DataFrame, least_days: int = LEAST_DAYS, similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Pairs of a hub's series with ``similarity`` = common outage days / days of either.

    ``gaps`` is :func:`quality.series_gaps`.  Each pair comes once, ``a`` first by
    ``cmts``, then ``macdomain``.  A hub's series are split into blocks of about
    ``block``, and each two blocks are compared by one task.  So what is shuffled are
    the series' gaps, once for each block of their hub, and never pairs.
    """
    ship_package(gaps.sparkSession)
    outages = gaps.where(F.col("gap_days") >= least_days).groupBy(*K).agg(
        F.collect_list(F.struct(F.unix_date("gap_start").alias("start"), (F.unix_date("gap_end") + 1).alias("end"))).alias("gaps"),
        F.sum("gap_days").cast("long").alias("n"))
    outages = written(outages.select(*K, "n", F.col("gaps.start").alias("starts"), F.col("gaps.end").alias("ends")), "outages")
    blocks = outages.groupBy("phub").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own, other = F.col("own"), F.col("other")
    sent = (outages.join(blocks, "phub")
            .withColumn("own", F.pmod(F.xxhash64("cmts", "macdomain"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(*K, "n", "starts", "ends", "own", F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series = pd.concat(list(batches)).sort_values(["cmts", "macdomain"], na_position="first")
        series["place"] = np.arange(len(series))
        series = series.sort_values("n")
        low, high = series["low"].iat[0], series["high"].iat[0]
        sides = [series[series["own"] == block] for block in (low, high)]
        chunks = [[side.iloc[i:i + CHUNK] for i in range(0, len(side), CHUNK)] for side in sides]
        for i, a in enumerate(chunks[0]):
            for j, b in enumerate(chunks[1]):
                too_different = min(a["n"].max(), b["n"].max()) < similarity * max(a["n"].min(), b["n"].min())
                if too_different or (low == high and j < i):
                    continue
                common = common_days(a, b)
                share = common / (a["n"].to_numpy()[:, None] + b["n"].to_numpy() - common)
                found = (common > 0) & (share >= similarity)
                x, y = np.nonzero(np.triu(found, 1) if low == high and i == j else found)
                if len(x):
                    yield named(a.iloc[x], b.iloc[y]).assign(n_common=common[x, y], similarity=share[x, y])

    def named(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        """Each row of ``a`` next to that of ``b``, the series that comes first by name as ``a``."""
        swap = a["place"].to_numpy() > b["place"].to_numpy()
        pairs = {"phub": a["phub"].to_numpy()}
        for c in ("cmts", "macdomain", "n"):
            one, two = a[c].to_numpy(), b[c].to_numpy()
            pairs |= {f"{c}_a": np.where(swap, two, one), f"{c}_b": np.where(swap, one, two)}
        return pd.DataFrame(pairs)

    tasks = task_parallelism(gaps.sparkSession, per_core=8)
    return sent.repartition(tasks, "phub", "low", "high").groupBy("phub", "low", "high").applyInPandas(compare, PAIRS)
