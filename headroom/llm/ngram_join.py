"""Group documents whose sets of word shingles are nearly equal, by exact T-occurrence search.

Two documents are linked if the Jaccard similarity of their shingle sets
reaches a threshold.  Then their sets differ in at most d shingles.  If the range
of hashes is cut into more than d segments, they agree on all of some segment.
Short segments agree by chance, so sets that share one are paired only if the
numbers of their shingles in 128 buckets differ by no more than d either.  Pairs
form bundles; nothing can link across bundles.  Within a bundle, inverted lists of shingles are
searched with DivideSkip: the short lists of a query are merged with a heap, and
the few documents that occur often enough are looked up in the long lists by
binary search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.components import connected_components
from headroom.llm.texts import mix, shingle_sets, text_slices
from headroom.session import ship_package, written

WIDTH, PERCENT = 4, 85
# A large bundle is cut into six blocks, or more where a block would have over 4,096 sets; each text is sent once per block.
LEAST_BLOCK, USUAL_BLOCKS, MOST_BLOCK = 64, 6, 4096
BUCKETS = 128
MOST_COMPARED = 4096  # sets that share a segment and are compared with each other; more are bundled unseen
BROADCAST_ROWS = 500_000  # up to so many members of bundles are sent to the tasks instead of shuffling all texts


def least_overlap(n: int, m: int, percent: int) -> int:
    """Shingles that sets of n and m must share to be linked."""
    return -(-percent * (n + m) // (100 + percent))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    total = np.add.reduce(mix(shingles)) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def segment_names(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A hash of each segment's shingles; sets that may link have one in common.

    Sizes are divided into classes so that linked sets are in the same or in
    neighbouring classes; a set is cut once for its own class and once for the
    one below, with a number of segments that the class alone determines.
    Segments without shingles say little: a few are allowed for by cutting more
    segments, and only sets with more of them name theirs.
    """
    ratio = 100 / percent
    own = math.floor(math.log(len(shingles)) / math.log(ratio) + 1e-9)
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
    out = []
    for size_class in (own, own - 1):
        differing = math.floor((100 - percent) / (100 + percent) * (1 + ratio) * ratio ** (size_class + 1) + 1e-6)
        spare = 1 + differing // 25
        n = differing + 1 + spare
        cuts = (np.arange(n + 1, dtype=np.float64) * (2.0 ** 64 / n))[1:-1].astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
        empty = at[1:] == at[:-1]
        names = mix(sums[at[1:]] - sums[at[:-1]] + np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    + np.uint64((size_class + 2) << 40))
        out.append(names if empty.sum() > spare else names[~empty])
    return np.concatenate(out)


def bucket_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each bucket, up to 255.

    The counts of two sets differ by no more, in sum, than the sets do.
    """
    buckets = (shingles & np.uint64(BUCKETS - 1)).astype(np.int64)
    return np.minimum(np.bincount(buckets, minlength=BUCKETS), 255).astype(np.uint8).tobytes()


def likely_links(sizes: np.ndarray, counts: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all sets which may link by their sizes and bucket counts.

    Each set in turn takes the sets it may link with out of the rest.  Those left
    are compared with the ones taken only if they are near enough to it.
    """
    may_differ = lambda a, b: a + b - 2 * -(-percent * (a + b) // (100 + percent))
    rest = np.arange(len(sizes))
    widest = may_differ(sizes.max(initial=0), sizes.max(initial=0))
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        apart = np.abs(counts[rest] - counts[first]).sum(axis=1)
        taken = [(first, i) for i in rest[apart <= may_differ(sizes[rest], sizes[first])]]
        yield from taken
        left = ~np.isin(rest, [i for _, i in taken])
        rest, near = rest[left], rest[left & (apart <= 2 * widest)]
        for _, i in taken:
            if not len(near):
                break
            hit = np.abs(counts[near] - counts[i]).sum(axis=1) <= may_differ(sizes[near], sizes[i])
            yield from ((i, j) for j in near[hit])
            near = near[~hit]


def described_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_id, counts`` of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sets = shingle_sets(texts, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], type=pa.int64()),
                 pa.array([set_id(s) for s in sets], type=pa.int64()), pa.array([bucket_counts(s) for s in sets], type=pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "counts"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        describe, "doc_id long, text_hash long, n_shingles long, set_id long, counts binary")


def sets_with_shared_segments(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``segment, set_id`` of all segments that several different sets have."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a task are named once
        for _, texts in text_slices(batches):
            new = {n: s for s in shingle_sets(texts, width) if len(s) and (n := set_id(s)) not in seen}
            seen.update(new)
            if new:
                names = [segment_names(s, percent) for s in new.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(names).view(np.int64)), pa.array(np.repeat(list(new), [len(n) for n in names]))],
                    names=["segment", "set_id"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_shared = np.empty((2, 0), dtype=np.int64), False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.hstack([last, [np.array(c) for c in batch.columns]])
            new = np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])
            held = last.shape[1]
            rows = rows[:, new]
            same = rows[0, 1:] == rows[0, :-1]
            keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if held and last_shared:
                keep[0] = False  # it went out with the batch before
            last, last_shared = rows[:, -1:], bool(keep[-1]) or (rows.shape[1] == 1 and last_shared)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, keep]], names=["segment", "set_id"])

    return (docs.select("text").mapInArrow(name, "segment long, set_id long").repartition("segment")
            .sortWithinPartitions("segment", "set_id").mapInArrow(shared, "segment long, set_id long"))


def agreeing_sets(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect all sets which share a segment and may link."""

    def pairs_of(ids: np.ndarray, sizes: np.ndarray, counts: list[bytes], seen: set[int]) -> list[tuple[int, int]]:
        name = hash(ids.tobytes())
        if len(ids) < 2 or name in seen:
            return []
        seen.add(name)
        if len(ids) > MOST_COMPARED:
            return [(ids[0], i) for i in ids[1:]]
        table = np.frombuffer(b"".join(counts), dtype=np.uint8).reshape(-1, BUCKETS).astype(np.int16)
        return [(ids[a], ids[b]) for a, b in likely_links(sizes, table, percent)]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, ids, sizes, counts = None, [], [], []
        seen: set[int] = set()  # near copies share many segments and are compared once a task
        for batch in batches:
            found = []
            for name, i, n, c in zip(*[column.to_pylist() for column in batch.columns]):
                if name != segment:
                    found += pairs_of(np.array(ids), np.array(sizes), counts, seen)
                    segment, ids, sizes, counts = name, [], [], []
                if len(ids) > MOST_COMPARED:  # the group is too large to compare, so its counts aren't needed
                    found.append((ids[0], i))
                else:
                    ids.append(i), sizes.append(n), counts.append(c)
            yield _edges(found)
        yield _edges(pairs_of(np.array(ids), np.array(sizes), counts, seen))

    segments = written(sets_with_shared_segments(docs, width, percent), "shared-segments")
    sets = described.join(segments.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.first("counts").alias("counts"))
    return (segments.join(sets, "set_id").select("segment", "set_id", "n", "counts").repartition("segment")
            .sortWithinPartitions("segment", "set_id").mapInArrow(pair, "a long, b long"))


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, type=pa.int64()), pa.array(b, type=pa.int64())], names=["a", "b"])


class InvertedLists:
    """Inverted lists over the shingles of a block of sets."""

    def __init__(self, sets: list[np.ndarray]):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.lexsort((owner, every))
        self.size = len(sets)
        self.shingles, starts = np.unique(every[order], return_index=True)
        self.starts = np.append(starts, len(every))
        self.owners = owner[order]
        self.places = np.repeat(np.arange(len(self.shingles)), np.diff(self.starts)) * self.size + self.owners

    def occurring(self, query: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
        """Sets that hold at least ``least`` shingles of ``query``, with their number (DivideSkip)."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        if len(at) < least:
            return
        lengths = self.starts[at + 1] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        # Setting aside more long lists leaves less to merge but more to look up; this balance is DivideSkip's.
        aside = min(least - 1, int(least / (0.0085 * math.log2(lengths.max() + 1) + 1)))
        short, long = at[:len(at) - aside], at[len(at) - aside:]
        merged = heapq.merge(*[self.owners[self.starts[i]:self.starts[i + 1]].tolist() for i in short])
        counts: dict[int, int] = {}
        for owner in merged:
            counts[owner] = counts.get(owner, 0) + 1
        for owner, n in counts.items():
            if n >= least - aside:
                probes = long * self.size + owner
                found = np.minimum(np.searchsorted(self.places, probes), len(self.places) - 1)
                n += int((self.places[found] == probes).sum())
                if n >= least:
                    yield owner, n


def linked_pairs(queries: list[np.ndarray], sets: list[np.ndarray], same: bool, percent: int) -> Iterator[tuple[int, int]]:
    """Enough links (query, set) to connect whatever is linked; pairs already connected are left out."""
    lists = InvertedLists(sets)
    root = list(range(len(queries) + len(sets)))
    shift = 0 if same else len(queries)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def link(q: int, s: int) -> tuple[int, int]:
        root[find(q)] = find(s + shift)
        return q, s

    def linked(q: int, s: int, n: int) -> bool:
        return n >= least_overlap(len(queries[q]), len(sets[s]), percent)

    some = 0  # a set that was linked before
    for q, query in enumerate(queries):
        if len({find(s + shift) for s in range(len(sets)) if not same or s != q}) == 1:
            # The sets are connected with each other, so a link to any one of them is enough.
            if find(q) == find(some + shift):
                continue
            if linked(q, some, len(np.intersect1d(query, sets[some], assume_unique=True))):
                yield link(q, some)
                continue
        for s, n in lists.occurring(query, -(-percent * len(query) // 100)):
            if find(q) != find(s + shift) and linked(q, s, n):
                yield link(q, s)
                some = s


def links_in_bundles(docs: DataFrame, described: DataFrame, bundles: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets of the same bundle, as edges ``a, b``.

    A bundle is cut into blocks; every pair of its blocks is searched in a task of its own.
    """
    one = described.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"))
    members = one.join(bundles.withColumnRenamed("id", "set_id"), "set_id")
    n = F.count(F.lit(1))
    blocks = F.greatest(F.least(F.ceil(n / LEAST_BLOCK), F.lit(USUAL_BLOCKS)), F.ceil(n / MOST_BLOCK))
    sizes = members.groupBy("component").agg(blocks.cast("long").alias("blocks"))
    members = members.join(sizes, "component").select(
        "set_id", "component", "blocks", F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block"),
        F.col("one.doc_id").alias("d"), F.col("one.text_hash").alias("h"))
    members = written(members, "bundle-members")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(members, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    paired = texts.select("set_id", "component", "block", "text", F.explode(others).alias("other")).select(
        "set_id", "component", "block", "text", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def search(table: pa.Table) -> pa.Table:
        low = table.column("low")[0].as_py()
        same = low == table.column("high")[0].as_py()
        # Hashing takes many times a text's size in memory, so it goes slice by slice.
        sets = [s for _, texts in text_slices(table.to_batches()) for s in shingle_sets(texts, width)]
        rows = {n: (b, s) for n, b, s in zip(table.column("set_id").to_pylist(), table.column("block").to_pylist(), sets)}
        first = [(n, s) for n, (b, s) in rows.items() if b == low]
        second = first if same else [(n, s) for n, (b, s) in rows.items() if b != low]
        pairs = list(linked_pairs([s for _, s in first], [s for _, s in second], same, percent)) if first and second else []
        return pa.table({"a": pa.array([first[q][0] for q, _ in pairs], type=pa.int64()),
                         "b": pa.array([second[s][0] for _, s in pairs], type=pa.int64())})

    return paired.groupBy("component", "low", "high").applyInArrow(search, "a long, b long")


def grouped_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, group`` for every document; linked documents have the same ``group``."""
    ship_package(docs.sparkSession)
    described = written(described_sets(docs, width), "shingle-sets")
    bundles = connected_components(agreeing_sets(docs, described.where("n_shingles > 0"), width, percent))
    links = links_in_bundles(docs, described.where("n_shingles > 0"), bundles, width, percent)
    groups = connected_components(links).withColumnRenamed("id", "set_id")
    return described.join(groups, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("group"))


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` for every document.

    A document's set holds its distinct ``width``-word shingles, A-Z lower-cased,
    words being separated by ASCII white space; a shorter text is one shingle.
    Documents link if their sets' Jaccard similarity is at least ``percent`` /
    100; ``component_id`` is the smallest ``doc_id`` reachable by links.  Null and
    empty texts link with nothing.  Rows with a null ``doc_id`` take part, and
    equal rows are each returned.  Sets are compared by 64-bit hashes.
    """
    found = grouped_sets(docs, width, percent)
    least = found.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return found.join(least, "group", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id, and of rows with equal id and text one.

    Different texts under the smallest id are told apart by their hash; a null id
    comes after all others.  Documents without words have no near-duplicates and
    all stay.
    """
    found = grouped_sets(docs, width, percent)
    texts = found.where("n_shingles > 0").groupBy("group", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies")).alias("first")
    kept = texts.groupBy("group").agg(first).select("first.doc_id", "first.text_hash", "first.copies")
    wordless = found.where("n_shingles = 0").select("doc_id", "text_hash", F.lit(1).cast("long").alias("copies")).distinct()
    kept = written(kept.union(wordless).toDF("_id", "_hash", "_copies"), "kept-documents")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    # Only rows that occur several times are compared with each other, so the other texts aren't shuffled for it.
    repeated = kept.where("_copies > 1")
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    once = docs.join(kept.where("_copies = 1"), same, "left_semi")
    return once.union(docs.join(repeated, same).dropDuplicates(["_id", "_hash"]).select(docs.columns))
