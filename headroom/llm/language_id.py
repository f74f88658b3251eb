"""Identify languages with averaged subword embeddings and a linear softmax.

Every three-byte string of a text, word ends included, is hashed to a bucket
with a learned embedding; a text is the average of its embeddings, classified
by a linear softmax.  Both are trained by stochastic gradient descent on a
bounded sample of labelled texts.  Since average and softmax weights are both
linear, prediction needs only each bucket's share of each language's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.texts import byte_grams, schema_with, text_slices
from headroom.session import ship_package

PER_LANGUAGE = 1000  # about so many texts of each language are learned from,
EXAMPLES = 20_000  # or fewer where that would make more than so many in all,
LEAST_EXAMPLES = 20  # but no fewer than these
BITS, SIZE, EPOCHS, RATE = 15, 16, 4, 0.5
NO_LANGUAGE = "und"

# Lower-cases A-Z and blanks every other ASCII character.
LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
ASCII_LETTER, ANY_LETTER = re.compile(rb"[A-Za-z]"), re.compile(r"[^\W\d_]")

EXAMPLE = "lang string, buckets binary, shares binary"


@dataclass
class LanguageModel:
    """Bucket embeddings, weights by language, and what calibrates and rejects predictions."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Calibrated probabilities, a row for each text; a text without bytes has equal ones."""
        grams, starts, lengths = byte_grams([t.translate(LETTERS) if t else t for t in texts], BITS)
        spans = np.column_stack([starts, starts + lengths]).ravel()
        sums = np.stack([np.add.reduceat(e[grams], spans)[::2] for e in self.embeddings], axis=1) @ self.weights
        return softmax(np.where(lengths[:, None] > 0, sums / np.maximum(lengths, 1)[:, None], 0) / self.temperature)

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, its probability, and whether the prediction is sure enough to be accepted."""
        if not self.languages:
            return [NO_LANGUAGE] * len(texts), [0.0] * len(texts), [False] * len(texts)
        p = self.scores(texts)
        best = p.argmax(axis=1)
        some = [has_letter(t) for t in texts]
        score = [float(p[i, b]) if s else 0.0 for i, (b, s) in enumerate(zip(best, some))]
        return ([self.languages[b] if s else NO_LANGUAGE for b, s in zip(best, some)], score,
                [s and x >= self.least for s, x in zip(some, score)])


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return bool(ASCII_LETTER.search(text) or ANY_LETTER.search(text.decode(errors="ignore")))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct buckets and their shares of the average."""
    for batch, texts in text_slices(batches):
        grams, starts, lengths = byte_grams([t.translate(LETTERS) if t else t for t in texts], BITS)
        rows = []
        for lang, start, n in zip(batch.column("lang").to_pylist(), starts, lengths):
            if n:
                buckets, counts = np.unique(grams[start:start + n], return_counts=True)
                rows.append({"lang": lang, "buckets": buckets.astype("<u2").tobytes(),
                             "shares": (counts / n).astype("<f4").tobytes()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("lang", pa.string()), ("buckets", pa.binary()), ("shares", pa.binary())]))


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str], seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax on (language, buckets, shares); every fifth example calibrates."""
    rng = np.random.default_rng(seed)
    held, learned = examples[::5], [e for i, e in enumerate(examples) if i % 5] or examples
    embeddings = rng.normal(0, 1 / SIZE, size=(1 << BITS, SIZE)).astype(np.float32)
    weights = np.zeros((SIZE, len(languages)), dtype=np.float32)
    steps = EPOCHS * len(learned)
    for step, i in enumerate(i for _ in range(EPOCHS) for i in rng.permutation(len(learned))):
        lang, buckets, shares = learned[i]
        rate = np.float32(RATE * (1 - step / steps))
        average = shares @ embeddings[buckets]
        error = softmax(average @ weights)
        error[lang] -= 1
        back = weights @ error
        weights -= rate * np.outer(average, error)
        embeddings[buckets] -= rate * np.float32(len(buckets) ** 0.5) * np.outer(shares, back)
    model = LanguageModel(languages, np.ascontiguousarray(embeddings.T), weights)
    if len(languages) < SIZE:  # fewer sums to take when the product is made beforehand
        model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), np.eye(len(languages), dtype=np.float32))
    raw = np.array([s @ model.embeddings[:, b].T @ model.weights for _, b, s in held])
    truth = np.array([lang for lang, _, _ in held])
    losses = {t: -np.log(softmax(raw / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 30)}
    model.temperature = min(losses, key=losses.get)
    p = softmax(raw / model.temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    # Sure enough is what all but a few right predictions reach, and never more than an even chance.
    model.least = min(0.5, float(np.quantile(right, 0.002))) if len(right) else 0.0
    return model


def learn_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` texts of each language of ``labelled`` (``doc_id, text, lang``).

    All languages are learned; if there are many, from fewer texts each.  Texts
    are chosen by a hash of their id, so the same rows give the same model.  Rows
    without text or language are left out.  A model learned from no rows tells no
    languages apart: all texts get ``und``.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel([], np.empty((0, 1 << BITS)), np.empty((0, 0)))
    wanted = max(LEAST_EXAMPLES, min(per_language, EXAMPLES // len(counts)))
    shares = labelled.sparkSession.createDataFrame([(r["lang"], wanted / r["count"]) for r in counts], "lang string, share double")
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    languages = sorted(r["lang"] for r in counts)
    rows = sorted(tuple(r) for r in chosen.mapInArrow(_examples, EXAMPLE).collect())
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    place = {lang: i for i, lang in enumerate(languages)}
    return train([(place[r[0]], np.frombuffer(r[1], "<u2"), np.frombuffer(r[2], "<f4")) for r in rows], languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_sure`` to ``docs``.

    Whole texts are scored.  A text that is null or has no letter gets ``und``,
    score 0 and is not sure.  ``docs`` keeps its rows and columns (earlier
    columns of these names are replaced).
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score", "lang_sure")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            columns = [pa.array(c, type=t) for c, t in zip(shared.value.predict(texts), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             names=[*batch.schema.names, "lang_pred", "lang_score", "lang_sure"])

    return docs.mapInArrow(predict, schema_with(docs, "lang_pred string, lang_score double, lang_sure boolean"))
