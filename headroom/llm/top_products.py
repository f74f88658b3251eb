"""Exact top-k search by inner product over integer vectors, with MaxScore pruning.

Each vector component is a query term; its posting list holds that component of
every vector of a shard.  For each query the terms are ordered by the most they
can add to a score.  The essential terms are added up for every vector, the
others only for vectors that can still reach the k-th best score.  Shards lie in
a limited number of slots.  Each slot gets the queries once, and a query's best
rows of its shards are merged there before those of all slots are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.session import ship_package, task_parallelism, written

SHARD = 4096
QUERIES = 512
STEP = 8  # terms added between two looks at the bounds
SLOT_SHARDS = 64  # shards that a slot holds at most on average; a task keeps those of one slot in memory

BLOCK = "ids binary, size int, width int, entries binary"
FOUND = "query_id long, vec_id long, score long"


def quantised_blocks(vectors: DataFrame, scale: float, rows: int) -> DataFrame:
    """Vectors as ``floor(scale * x)`` in blocks of at most ``rows``; rows with gaps or non-finite values are left out.

    A block's entries take 1, 2, 4 or 8 bytes each, as its largest one needs.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, entries = held.pop(width)
            whole = np.floor(np.array(entries, dtype=np.float64) * scale).astype("<i8")
            kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= whole.min() and whole.max() <= np.iinfo(t).max)
            return pa.RecordBatch.from_pylist([{
                "ids": np.array(ids, dtype="<i8").tobytes(), "size": len(ids), "width": width,
                "entries": whole.astype(kind).tobytes()}],
                schema=pa.schema([("ids", pa.binary()), ("size", pa.int32()), ("width", pa.int32()), ("entries", pa.binary())]))

        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
                if vec_id is None or not vector or None in vector or not np.isfinite(vector).all():
                    continue
                ids, entries = held.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                entries.append(vector)
                if len(ids) == rows:
                    yield block(len(vector))
        for width in list(held):
            yield block(width)

    return vectors.select("vec_id", "embedding").mapInArrow(pack, BLOCK)


def _matrix(block: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block[f"{prefix}ids"], dtype="<i8")
    entries = block[f"{prefix}entries"]
    return ids, np.frombuffer(entries, dtype=f"<i{len(entries) // (len(ids) * block['width'])}").reshape(len(ids), -1).astype("<i8")


def max_score(query: np.ndarray, postings: np.ndarray, high: np.ndarray, low: np.ndarray, k: int,
              skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all vectors that may be among the ``k`` best of a shard.

    ``postings`` has a row for each term; ``high`` and ``low`` are its largest
    and smallest entries; vectors marked in ``skip`` take no part.
    """
    most = np.maximum(query * high, query * low)
    order = np.argsort(np.minimum(query * high, query * low) - most, kind="stable")  # widest range first
    query, postings, rest = query[order], postings[order], most[order][::-1].cumsum()[::-1]
    alive = np.flatnonzero(~skip)
    some = alive[:8 * k]
    if len(some) <= k:
        return alive, query @ postings[:, alive]
    reach = np.partition(query @ postings[:, some], len(some) - k)[len(some) - k]  # k-th best so far
    # The longest tail of terms that can't reach the k-th best score by themselves is not essential.
    essential = int(np.count_nonzero(np.minimum.accumulate(rest) >= reach))
    score = query[:essential] @ postings[:essential, alive]
    at = essential
    while at < len(query):
        keep = score + rest[at] >= reach
        alive, score = alive[keep], score[keep]
        score = score + query[at:at + STEP] @ postings[at:at + STEP, alive]
        at += STEP
    keep = score >= reach
    return alive[keep], score[keep]


def search_block(block: dict, k: int) -> pa.RecordBatch:
    """Best ``k`` vectors of a shard for every query of a block, ties to smaller ids."""
    ids, vectors = _matrix(block, "")
    query_ids, queries = _matrix(block, "q_")
    bound = int(np.abs(vectors).max()) * int(np.abs(queries).max()) * vectors.shape[1]
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64  # exact in each case
    postings = np.ascontiguousarray(vectors.T, dtype=kind)
    high, low = postings.max(axis=1), postings.min(axis=1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query in zip(query_ids, queries.astype(kind)):
        at, score = max_score(query, postings, high, low, k, ids == query_id)
        best = np.lexsort((ids[at], -score))[:k]
        out.append((np.full(len(best), query_id), ids[at[best]], score[best].astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])


def best_of(parts: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """The ``k`` best rows of each query among those of all parts, ties to smaller ids."""
    query_id, vec_id, score = (np.concatenate([p.column(name).to_numpy() for p in parts]) for name in ("query_id", "vec_id", "score"))
    order = np.lexsort((vec_id, -score, query_id))
    starts = np.flatnonzero(np.diff(query_id[order], prepend=query_id[order[:1]] - 1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    kept = order[place < k]
    return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (query_id, vec_id, score)], names=["query_id", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """For each row with ``is_query``, the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; components are multiplied by
    ``scale`` and rounded down, and scores are exact integers.  Returns
    ``query_id, rank`` (from 1)``, vec_id, score``; ties go to the smaller
    ``vec_id``.  Rows without id, without vector or with a missing or
    non-finite component take no part.  Vectors of another length are not
    compared.  Equal vectors each count.
    """
    ship_package(vectors.sparkSession)
    shards = written(quantised_blocks(vectors, scale, SHARD), "vector-shards")
    queries = written(quantised_blocks(vectors.where(is_query), scale, QUERIES), "query-blocks")
    count = shards.count()
    slots = max(1, min(count, max(task_parallelism(vectors.sparkSession, 4), -(-count // SLOT_SHARDS))))
    # More partitions than slots, so that few tasks get two of them.
    in_slots = lambda blocks: blocks.repartition(8 * slots, "slot", "width")
    shards = in_slots(shards.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int")))
    queries = in_slots(queries.select(F.col("ids").alias("q_ids"), "width", F.col("entries").alias("q_entries"),
                                      F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                found = search_block(block, k)
                if best is not None and block["q_ids"] == ids:
                    best = best_of([best, found], k)
                    continue
                if best is not None:
                    yield best
                ids, best = block["q_ids"], found
        if best is not None:
            yield best

    # Copies of the queries are too many to be broadcast. The merge join gives a query block all shards of its slot in a row.
    pairs = queries.hint("merge").join(shards, ["slot", "width"]).select("width", "ids", "entries", "q_ids", "q_entries")
    found = pairs.mapInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
