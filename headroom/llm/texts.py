"""Text handling shared by the corpus operators: batches of UTF-8 texts and hashed words.

Tasks receive Arrow record batches.  ``text_slices`` cuts them so that the
arrays made from one slice stay small, however many rows a batch has.
``word_hashes`` hashes every word of a slice with array arithmetic instead of
a Python call per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

# Bytes that separate words: ASCII white space, or every ASCII character but letters and digits.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
NON_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

# Lower-cases A-Z and turns every separator into a space; other bytes stay.
FOLD_WORDS = bytes(32 if c in NON_ALPHANUMERIC else ord(chr(c).lower()) if c < 128 else c for c in range(256))

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def schema_with(docs: DataFrame, columns: str) -> StructType:
    """The schema of ``docs`` and then ``columns``, given as DDL."""
    return StructType(docs.schema.fields + StructType.fromDDL(columns).fields)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of the batches with about ``most`` bytes of text and at most 1,024 rows, and their texts as bytes.

    A row is never split, so one longer text makes a slice of its own.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        ends = np.cumsum(np.array(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            stop = min(stop, start + SLICE_ROWS)
            part = batch.slice(start, stop - start)
            yield part, texts.slice(start, stop - start).to_pylist()
            start = stop


def pieces(text: str, inside: str, most: int = SLICE_BYTES) -> Iterator[str]:
    """A text in pieces of about ``most`` characters, cut only where no character of the class ``inside`` follows."""
    outside, start = re.compile(f"[^{inside}]"), 0
    while start < len(text):
        cut = outside.search(text, start + most)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    up = np.full(n + 1, _BASE, dtype=np.uint64)
    down = np.full(n + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(1, _MASK, size=256, dtype=np.uint64, endpoint=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; ``span_hashes`` takes spans from it."""
    up, _ = _powers(_room(len(data)))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    _, down = _powers(_room(len(sums) - 1))
    return mix((sums[ends] - sums[starts]) * down[starts])


def _room(n: int) -> int:
    """Powers are kept for a few sizes only, so nearby lengths share them."""
    return max(1 << 21, 1 << int(n).bit_length())


def word_hashes(texts: list[bytes | None], separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z lower-cased, and where each text's words start.

    Text ``i`` has the words ``hashes[first[i]:first[i + 1]]``; a null text has none.
    """
    data = np.frombuffer(b" ".join(t.lower() if t else b"" for t in texts) + b" ", dtype=np.uint8)
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = is_word[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    text_starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t or b"") + 1 for t in texts], out=text_starts[1:])
    return span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Each text's set of ``width``-word shingles as sorted distinct 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle; without words the set is empty.
    """
    words, first = word_hashes(texts)
    hashes = np.zeros(len(words), dtype=np.uint64)
    n = max(0, len(words) - width + 1)
    for i in range(width):
        hashes[:n] = hashes[:n] * np.uint64(_BASE) + words[i:i + n]
    hashes = mix(hashes)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(hashes[a:b - width + 1]))
        elif b > a:
            h = np.zeros(1, dtype=np.uint64)
            for w in words[a:b]:
                h = h * np.uint64(_BASE) + w
            out.append(mix(h + np.uint64(b - a)))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out


def byte_grams(texts: list[bytes | None], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets (``bits`` wide) of all three-byte strings, and each text's start and count in them.

    Texts are taken with a space at either end, so a text of n bytes has n of them.
    """
    lengths = np.array([len(t or b"") for t in texts], dtype=np.int64)
    data = np.frombuffer(b" " + b"  ".join(t or b"" for t in texts) + b"   ", dtype=np.uint8).astype(np.uint32)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    starts = np.zeros(len(texts), dtype=np.int64)
    np.cumsum(lengths[:-1] + 2, out=starts[1:])
    return grams * np.uint32(2654435769) >> np.uint32(32 - bits), starts, lengths
