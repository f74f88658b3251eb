"""Find benchmark passages in training documents with Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a search
pattern; an item with fewer words is one pattern.  A document is read from
pattern end to pattern end: the last two words under the window look up how far
the search may jump without missing a pattern, so most words are never
compared.  Where the jump is zero, the bucket of patterns ending in these two
words is compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.texts import FOLD_WORDS, text_slices
from headroom.session import ship_package, written

WINDOW = 10
BLOCK_BYTES = 1 << 21  # benchmark text searched for in one pass; its search tables take about a hundred times as much

HIT = "struct<first:int,last:int,item_id:string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    return text.translate(FOLD_WORDS).split() if text else []


class WuManber:
    """Search tables for patterns of one length, given as word tuples with their item ids."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], set[str]]]] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                key = words[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.far), length - end)
            self.bucket[words[-self.block:]].append((words, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Every occurrence as (first word, last word, item id)."""
        shift, far, block, length = self.shift, self.far, self.block, self.length
        end = length
        while end <= len(words):
            key = tuple(words[end - block:end])
            step = shift.get(key, far)
            if step == 0:
                under = tuple(words[end - length:end])
                for pattern, items in self.bucket[key]:
                    if pattern == under:
                        for item in items:
                            yield end - length, end - 1, item
                step = 1
            end += step


def search_tables(items: Iterable[tuple[str, bytes | None]], window: int = WINDOW) -> list[WuManber]:
    """One set of tables for each pattern length that occurs."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[i:i + length])].add(item_id)
    return [WuManber(n, patterns) for n, patterns in by_length.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside any benchmark passage) and ``item_ids`` to ``docs``.

    ``docs`` keeps its rows and columns (earlier columns of these names are
    replaced) and is never shuffled.  ``benchmark`` has ``item_id`` and
    ``text``; items are sent to the tasks in blocks of about ``block_bytes``, an
    item never split.  Each block but the last has its hits written before the next
    one is read, so neither tasks nor the Spark driver ever hold two.  A null or empty text has
    no words; an item without words, or without id, is never found.  Repeated
    items are found under each of their ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_words", "n_hit", "item_ids", "_hits")
    out = docs.withColumn("_hits", F.array().cast(f"array<{HIT}>")).withColumn("n_words", F.lit(0).cast("long"))
    block: list[tuple[str, bytes | None]] = []
    room = block_bytes
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string"), F.encode("text", "UTF-8")).toLocalIterator()
    for item_id, text in items:
        if block and len(text) > room:
            out = written(_search(out, block, window), "benchmark-hits")
            block, room = [], block_bytes
        block.append((item_id, bytes(text)))
        room -= len(text)
    out = _search(out, block, window)
    return (out.withColumn("n_hit", _covered_words(F.col("_hits")))
            .withColumn("item_ids", F.array_sort(F.array_distinct(F.transform("_hits", lambda h: h["item_id"]))))
            .drop("_hits"))


def _search(docs: DataFrame, items: list[tuple[str, bytes | None]], window: int) -> DataFrame:
    """Append the hits of one block of items to ``_hits``."""
    block = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = search_tables(block.value, window)
        for batch, texts in text_slices(batches):
            at_hits, at_words = (batch.schema.get_field_index(c) for c in ("_hits", "n_words"))
            hits, counts = batch.column(at_hits).to_pylist(), []
            for i, text in enumerate(texts):
                words = words_of(text)
                counts.append(len(words))
                hits[i] += [{"first": a, "last": b, "item_id": item} for t in tables for a, b, item in t.find(words)]
            columns = batch.columns
            columns[at_hits] = pa.array(hits, type=batch.schema.field(at_hits).type)
            columns[at_words] = pa.array(counts, type=pa.int64())
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(search, docs.schema)


def _covered_words(hits):
    """Number of words in the union of the hits' word ranges."""
    step = F.aggregate(
        F.array_sort(F.transform(hits, lambda h: F.struct(h["first"], h["last"]))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last")),
        lambda acc, h: F.struct(
            (acc["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(acc["last"], h["first"] - 1))).cast("long").alias("n"),
            F.greatest(acc["last"], h["last"]).alias("last")))
    return step["n"]


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, in the same columns."""
    return find_passages(docs, benchmark, window).where("n_hit = 0").select(docs.columns)
