"""Remove long passages that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes that starts in two places is a repeat.  Texts
are cut into runs of such windows at places that the bytes alone determine, so
most of a repeated passage is found as equal runs.  The runs over its ends
differ, but windows in common give them the same mark.  Runs of the same mark are
searched exactly: the Burrows-Wheeler transform of their text is extended
backwards, breadth first, which yields the common prefixes of neighbouring
suffixes in increasing order and stops at ``length``.  What then has no common
prefix yet, repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.texts import prefix_sums, schema_with, span_hashes, text_slices
from headroom.session import ship_package, task_parallelism, written

LENGTH = 400
GROUP_BYTES = 1 << 18  # larger groups are searched by hashing each window, which spreads over any number of tasks
TASK_BYTES = 1 << 22  # about as much text goes to one task of the suffix search

SPAN = "text_hash long, start long, stop long"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:n] = values
    forward = np.minimum.accumulate(blocks.reshape(-1, width), axis=1).ravel()
    backward = np.minimum.accumulate(blocks.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def window_runs(texts: list[bytes], length: int, part: int) -> list[np.ndarray]:
    """The windows of all texts as runs marked by one string: text numbers, marks, hashes of the runs, starts and stops.

    A window's mark is the first string of ``part`` bytes with the smallest hash in
    it.  Windows are equal only if their marks are, and a passage is cut into the
    same runs wherever it stands, but for those that reach over its ends.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    at = np.arange(len(data) - part + 1)
    sums = prefix_sums(data)
    hashes = span_hashes(sums, at, at + part)
    bits = np.uint64(len(data).bit_length())
    places = sliding_minimum((hashes >> bits << bits) | at.astype(np.uint64), length - part + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    found, begin = [], 0
    for i, text in enumerate(texts):
        own = places[begin:begin + len(text) - length + 1]
        cuts = np.append(np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])), len(own))
        starts, stops = cuts[:-1], cuts[1:]
        found.append((np.full(len(starts), i), hashes[own[starts]].view(np.int64),
                      span_hashes(sums, begin + starts, begin + stops + length - 1).view(np.int64), starts, stops))
        begin += len(text)
    return [np.concatenate(column) for column in zip(*found)]


def marked_runs(docs: DataFrame, length: int) -> DataFrame:
    """``mark, run, text_hash, start, stop`` for each run of windows of each different text of a task."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch, texts in text_slices(batches):
            new = {h: t for h, t in zip(batch.column("text_hash").to_pylist(), texts) if len(t) >= length and h not in seen}
            seen.update(new)
            if new:
                text, marks, runs, starts, stops = window_runs(list(new.values()), length, length // 2)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (marks, runs, np.array(list(new))[text], starts, stops)],
                                                 names=["mark", "run", "text_hash", "start", "stop"])

    return docs.select("text", "text_hash").mapInArrow(mark, f"mark long, run long, {SPAN}")


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the sorted length until no two are equal."""
    rank, step, n = symbols.astype(np.int64), 1, len(symbols)
    while True:
        key = rank * (max(n, int(rank.max())) + 2)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Positions in the joined texts, each followed by one separator, where a repeated string of ``length`` starts."""
    n_texts = len(texts)
    data = np.concatenate([np.append(np.frombuffer(t, dtype=np.uint8).astype(np.int64) + n_texts, i)
                           for i, t in enumerate(texts)])  # each separator is a symbol of its own
    order = suffix_array(data)
    n = len(data)
    before = data[order - 1]  # the Burrows-Wheeler transform
    back = np.empty(n, dtype=np.int64)
    back[np.argsort(before, kind="stable")] = np.arange(n)  # where the suffix one symbol longer stands
    common = np.full(n + 1, -1, dtype=np.int64)  # -1: no common prefix with the suffix before found yet
    common[[0, n]] = 0
    low, high = np.array([0]), np.array([n])
    for prefix in range(length):
        if not len(low):
            break
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        longer = back[at]
        by_place = np.argsort(longer, kind="stable")
        longer, owner, symbol = longer[by_place], owner[by_place], before[at[by_place]]
        cut = np.flatnonzero((owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1])) + 1
        low, high = longer[np.append(0, cut)], longer[np.append(cut, len(longer)) - 1] + 1
        new = common[high] < 0
        low, high = low[new], high[new]
        common[high] = prefix
    unset = common < 0
    return np.sort(order[unset[:-1] | unset[1:]])


def _covered(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Union of [start, start + length) over sorted starts."""
    if not len(starts):
        return starts, starts
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return starts[np.append(0, cut)], starts[np.append(cut, len(starts)) - 1] + length


def compared_runs(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of all runs that have a copy, and the different runs that may still have windows in common.

    The latter have ``mark``, ``one`` (the place of the run or of one of its copies)
    and ``bytes``, the length of all different runs with that mark.
    """
    place = F.struct(*[c for c in runs.columns if c not in ("mark", "run")])
    different = written(runs.groupBy("mark", "run").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("one")), "different-runs")
    copied = runs.join(different.where("copies > 1").select("run"), "run").select(
        "text_hash", "start", (F.col("stop") + length - 1).alias("stop"))
    groups = different.groupBy("mark").agg(
        F.sum(F.col("one.stop") - F.col("one.start") + length).alias("bytes"), F.count(F.lit(1)).alias("n"),
        F.min("copies").alias("fewest")).where("n > 1 AND fewest = 1").select("mark", "bytes")
    return copied, different.join(groups, "mark").select("mark", "one", "bytes")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte spans of each different text that repeated strings cover: ``text_hash, start, stop``; spans may overlap."""
    copied, left = compared_runs(written(marked_runs(docs, length), "window-runs"), length)
    places = left.groupBy("one.text_hash").agg(F.collect_list(F.struct("one.start", "one.stop", "mark", "bytes")).alias("places"))
    one = docs.groupBy("text_hash").agg(F.min("row").alias("row"))
    texts = docs.join(places.join(one, "text_hash"), ["text_hash", "row"]).select("text_hash", "text", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rows = [{"text_hash": h, "start": p["start"], "mark": p["mark"], "bytes": p["bytes"],
                     "content": t[p["start"]:p["stop"] + length - 1]}
                    for h, t, ps in zip(batch.column("text_hash").to_pylist(), texts, batch.column("places").to_pylist()) for p in ps]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("text_hash", pa.int64()), ("start", pa.int64()), ("mark", pa.int64()), ("bytes", pa.int64()),
                 ("content", pa.binary())]))

    contents = written(texts.mapInArrow(
        cut, "text_hash long, start long, mark long, bytes long, content binary"), "run-texts")

    def search(table: pa.Table) -> pa.Table:
        content = table.column("content").to_pylist()
        ends = np.cumsum([len(c) + 1 for c in content])
        low, high = _covered_by_text(repeated_starts(content, length), ends, length)
        text = np.searchsorted(ends, low, side="right")
        shift = np.array(table.column("start")) - np.append(0, ends[:-1])
        return pa.table({"text_hash": np.array(table.column("text_hash"))[text], "start": low + shift[text], "stop": high + shift[text]})

    small = contents.where(F.col("bytes") <= GROUP_BYTES)
    total = small.agg(F.sum(F.length("content"))).first()[0] or 0
    # Small groups are searched together; they have no window in common, so this changes no result.
    shard = F.pmod(F.xxhash64("mark"), F.lit(1 + total // GROUP_BYTES))
    tasks = max(task_parallelism(docs.sparkSession), total // TASK_BYTES)  # set here: the search takes far longer than its bytes suggest
    small = small.withColumn("shard", shard).repartition(tasks, "shard").groupBy("shard").applyInArrow(search, SPAN)
    return copied.union(small).union(_hashed_repeats(contents.where(F.col("bytes") > GROUP_BYTES), length))


def _covered_by_text(starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Covered spans that end with their text."""
    parts = [_covered(p, length) for p in np.split(starts, np.searchsorted(starts, ends[:-1]))]
    return np.concatenate([a for a, _ in parts]), np.concatenate([b for _, b in parts])


def _hashed_repeats(contents: DataFrame, length: int) -> DataFrame:
    """The same spans for groups of any size, from hashes alone.

    The runs are cut again, by marks nearly as long as a window.  Only the short
    runs at the ends of passages are then left to be compared window by window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "content"):
            text, marks, runs, starts, stops = window_runs(texts, length, length - length // 20)
            sizes = np.array([len(t) for t in texts])
            at = np.arange(sizes.sum())
            at = at[at + length <= np.repeat(np.cumsum(sizes), sizes)]  # the windows of all runs, in order
            hashes = span_hashes(prefix_sums(np.frombuffer(b"".join(texts), dtype=np.uint8)), at, at + length)
            windows = pa.ListArray.from_arrays(np.append(0, np.cumsum(stops - starts)).astype(np.int32), hashes.view(np.int64))
            names, firsts = (batch.column(c).to_numpy()[text] for c in ("text_hash", "start"))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in (marks, runs, names, firsts + starts, firsts + stops)), windows],
                                             names=["mark", "run", "text_hash", "start", "stop", "windows"])

    runs = contents.select("text_hash", "start", "content").mapInArrow(cut, f"mark long, run long, {SPAN}, windows array<long>")
    copied, left = compared_runs(written(runs, "short-runs"), length)
    each = left.select("one.text_hash", "one.start", F.posexplode("one.windows").alias("i", "window"))
    twice = each.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    found = each.join(twice, "window").withColumn("start", F.col("start") + F.col("i"))
    return copied.union(found.select("text_hash", "start", (F.col("start") + length).alias("stop")))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    A byte goes if any ``length``-byte string over it also starts elsewhere, in
    the same text or another; every occurrence goes.  Strings never cross texts.
    Null and empty texts, and those shorter than ``length``, stay as they are.
    Equal rows are each returned and count as copies of each other.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    keyed = docs.select(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(keyed.withColumn("row", F.monotonically_increasing_id()), length)
    spans = spans.groupBy("text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    copies = keyed.where(F.length("text") >= length).groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))
    known = copies.join(spans, "text_hash", "left").where("copies > 1 OR spans IS NOT NULL")
    joined = docs.withColumn("text_hash", F.xxhash64(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")))).join(known, "text_hash", "left")

    columns = docs.columns

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rows = []
            for text, copies, spans in zip(texts, batch.column("copies").to_pylist(), batch.column("spans").to_pylist()):
                text = text or b""
                spans = [(0, len(text))] if (copies or 0) > 1 else sorted((s["start"], s["stop"]) for s in spans or ())
                kept, at, removed, runs = [], 0, 0, 0
                for start, stop in spans:
                    if start > at or not runs:
                        kept.append(text[at:start])
                        runs += 1
                    removed += max(0, stop - max(at, start))
                    at = max(at, stop)
                kept.append(text[at:])
                rows.append((b"".join(kept), len(text), removed, runs))
            new = [pa.array(c, type=t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], *new],
                                             names=[*columns, "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(remove, schema_with(docs, "kept binary, n_bytes long, n_removed long, n_spans long"))
