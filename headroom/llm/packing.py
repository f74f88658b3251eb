"""Pack tokenised documents into training sequences of fixed length, best fit first.

Documents are tokenised once, in parallel, into pieces no longer than a
sequence.  Packing needs only the pieces' lengths: pieces are dealt evenly into
groups, and each group is packed by best-fit decreasing.  A segment tree over
the remaining capacities finds the tightest open sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import sys
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.texts import text_slices
from headroom.session import ship_package, written

SEQUENCE = 1024
END_ID = 2
GROUP_PIECES = 4096  # enough pieces that a group wastes less than one sequence

# How byte-level BPE vocabularies of this family cut a text before merging, and their one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by remaining room, with a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.ids: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += n
            node //= 2

    def put(self, room: int, sequence: int) -> None:
        self.ids[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room that is at least ``need``."""
        node = self.leaves + need
        while not self.count[node]:
            while node % 2:  # a right child: nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.ids[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """For each length, its sequence (numbered from 0) and its offset there."""
    spots: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    still_open, n = OpenSequences(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = still_open.take_tightest(lengths[i])
        if found is None:
            found, n = (capacity, n), n + 1
        room, sequence = found
        spots[i] = (sequence, capacity - room)
        if room > lengths[i]:
            still_open.put(room - lengths[i], sequence)
    return spots


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and cut it into pieces of at most ``sequence`` ids.

    All pieces but a document's first are exactly ``sequence`` long.  Returns a
    row for each piece: ``doc_id, piece, start, length, ids_crc32`` (checksum of
    the little-endian 32-bit ids) and, if asked for, the ids themselves in
    ``ids``.  A null or empty text is a single end id.  ``vocabulary`` is read
    on the Spark driver only.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    schema = PIECE + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks.value,
                                     special_tokens={END_OF_TEXT: len(ranks.value)})
        for batch, texts in text_slices(batches):
            rows: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                text = (text or b"").decode(errors="replace")
                ids = array("I", encoding.encode(text, allowed_special="all") if END_OF_TEXT in text
                            else encoding.encode_ordinary(text))
                ids.append(end_id)
                if sys.byteorder == "big":
                    ids.byteswap()
                start, stop = 0, (len(ids) - 1) % sequence + 1
                for piece in range((len(ids) - 1) // sequence + 1):
                    part = ids[start:stop]
                    for column, value in zip(rows, (doc_id, piece, start, len(part), zlib.crc32(part))):
                        column.append(value)
                    if with_ids:
                        rows[5].append(part.tolist())
                    start, stop = stop, stop + sequence
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            n = 5 + with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(rows[:n], types)], names=names[:n])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``, their place in a sequence.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns don't matter, and
    rows with a null or repeated ``doc_id`` are packed like any other.  The
    pieces of a sequence lie one after the other from offset 0.  No documents,
    no rows.
    """
    pieces = written(token_pieces(docs, vocabulary, sequence, end_id, with_ids), "token-pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    # The written table is read in the same order again if a task is repeated, so the row numbers hold.
    dealt = pieces.withColumn("_group", F.monotonically_increasing_id() % groups)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def pack(table: pa.Table) -> pa.Table:
        spots = best_fit_decreasing(table.column("length").to_pylist(), sequence)
        first = table.column("_group")[0].as_py() << 32
        table = table.drop_columns("_group")
        table = table.append_column("sequence_id", pa.array([first + s for s, _ in spots], type=pa.int64()))
        return table.append_column("offset", pa.array([o for _, o in spots], type=pa.int64()))

    return dealt.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")
