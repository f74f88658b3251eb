"""Score document quality by the votes of similar labelled documents.

A text is described by how often it holds each (hashed) three-byte string, so
that punctuation, case and layout count as well as words.  Latent semantic
analysis of a bounded sample of labelled texts reduces this to a short vector.
Every document is compared with all labelled vectors, and the nearest ones vote
with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.texts import byte_grams, schema_with, text_slices
from headroom.session import ship_package

EXAMPLES = 3000  # at most so many labelled texts are learned from and kept for voting
BITS, SIZE, NEIGHBOURS = 12, 48, 15
BLOCK = 256  # documents compared with all labelled vectors at a time


def gram_counts(texts: list[bytes | None]) -> np.ndarray:
    """Damped counts of the hashed three-byte strings, a row for each text."""
    grams, starts, lengths = byte_grams(texts, BITS)
    row = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts, lengths)
    counts = np.bincount(grams[at].astype(np.int64) + (row << BITS), minlength=len(texts) << BITS)
    return np.log1p(counts.reshape(len(texts), -1).astype(np.float32))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class LabelledVectors:
    """The latent space and the labelled vectors in it."""

    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled texts; the overall share for an empty text."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out = np.empty(len(texts))
        for a in range(0, len(texts), BLOCK):
            alike = unit(unit(gram_counts(texts[a:a + BLOCK])) @ self.space) @ self.vectors.T
            k = min(NEIGHBOURS, alike.shape[1])
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0).astype(np.float64) ** 4
            total = weight.sum(axis=1)
            votes = (weight * self.labels[near]).sum(axis=1)
            out[a:a + BLOCK] = np.where(total > 0, votes / np.where(total > 0, total, 1), self.labels.mean())
        return np.clip(out, 0, 1)


def latent_space(counts: np.ndarray, size: int, seed: int = 3) -> np.ndarray:
    """Term weighting times the leading right singular vectors, found by subspace iteration."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = unit(counts) * rarity
    size = min(size, *weighted.shape)
    basis = np.random.default_rng(seed).normal(size=(weighted.shape[1], size)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    return rarity[:, None] * basis


def learn_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> LabelledVectors:
    """Learn from at most ``examples`` rows of ``labels`` (``doc_id, label``), chosen by a hash of their id.

    Rows without id or label, and labels without a document, are left out.  A model
    learned from no rows scores all texts 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            for a in range(0, len(texts), BLOCK):
                part = batch.slice(a, BLOCK)
                counts = [c.astype("<f2").tobytes() for c in gram_counts(texts[a:a + BLOCK])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label").cast(pa.float64()),
                                                  pa.array(counts, type=pa.binary())], names=["doc_id", "label", "counts"])

    # At most ``examples`` ids are broadcast, whatever the size of the tables.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(describe, "doc_id long, label double, counts binary").collect())
    if not rows:
        return LabelledVectors(np.empty((1 << BITS, 0)), np.empty((0, 0)), np.empty(0))
    rows.sort(key=lambda r: (r["doc_id"], r["counts"]))
    counts = np.stack([np.frombuffer(r["counts"], dtype="<f2") for r in rows]).astype(np.float32)
    space = latent_space(counts, SIZE)
    return LabelledVectors(space, unit(unit(counts) @ space), np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: LabelledVectors) -> DataFrame:
    """Add ``quality_score`` (0 to 1; higher: label 1 likelier) to ``docs``.

    Whole texts are scored, exactly against every labelled vector.  Null and
    empty texts get the labelled texts' share of label 1.  ``docs`` keeps its
    rows and columns (an earlier ``quality_score`` is replaced).
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(texts), type=pa.float64())],
                                             names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, schema_with(docs, "quality_score double"))
