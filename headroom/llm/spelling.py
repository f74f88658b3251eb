"""Group spelling variants of words over a whole corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Then their letters, taken as a set of (letter, how-manieth) without
regard to order, differ in at most two elements.  PartEnum finds such sets by
exact matches: the possible elements are dealt to six parts; two differences touch
at most two parts, so both sets agree on some four.  Each set gets a signature for
every choice of four parts, equal signatures are joined, and the words behind
them are compared letter by letter.  Words made of the same letters share one set.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.texts import pieces
from headroom.session import ship_package, written

LETTERS = "a-zA-ZÀ-ÿ"
PARTS = 6
FLUSH = 200_000  # distinct words that a task counts before it hands them on


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: runs of letters in all texts, A-Z made small, with at least so many letters and occurrences."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for piece in pieces((text.as_py() or b"").lower().decode("utf-8", "replace"), LETTERS):
                    counts.update(run.findall(piece))
                if len(counts) > FLUSH:
                    yield _counts(counts)
                    counts.clear()
        yield _counts(counts)

    ship_package(docs.sparkSession)
    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _counts(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), type=pa.string()), pa.array(counts.values(), type=pa.int64())],
                                      names=["word", "n"])


@lru_cache(maxsize=1 << 16)
def _element(letter: str, nth: int) -> tuple[int, int]:
    """The part of an element of a letter set, and its hash."""
    name = f"{letter}{nth}".encode()
    return zlib.crc32(name) % PARTS, zlib.crc32(name, 1) << 32 | zlib.crc32(name, 2)


def signatures(letters: str) -> list[int]:
    """A hash of the set's elements for every choice of all but two parts; sets with at most two differences share one."""
    parts = [0] * PARTS
    for letter, n in Counter(letters).items():
        for nth in range(n):
            part, value = _element(letter, nth)
            parts[part] += value * (value | 1)
    total = sum(parts)
    mixed = ((total - parts[i] - parts[j]) * PARTS ** 2 + i * PARTS + j for i, j in combinations(range(PARTS), 2))
    return [(m * 0x9E3779B97F4A7C15 >> 7) % (1 << 63) for m in mixed]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words`` (``word, n``) that one edit turns into each other."""
    ship_package(words.sparkSession)
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    words = written(words.select("word", "n", letters.alias("letters")), "words")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column(0).to_pylist()
            found = [signatures(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for f in found for x in f], type=pa.int64()), pa.array([s for s, f in zip(sets, found) for _ in f], type=pa.string())],
                names=["signature", "letters"])

    signed = written(words.select("letters").distinct().mapInArrow(sign, "signature long, letters string"), "signatures")
    # Sets differ in one letter at either side at most, so their sorted letters are at most two edits apart.
    alike = signed.join(signed.withColumnRenamed("letters", "others"), "signature").where(
        (F.col("letters") != F.col("others")) & (F.abs(F.length("letters") - F.length("others")) <= 1)
        & (F.levenshtein("letters", "others", 2) >= 1)).select("letters", "others").distinct()
    others = words.select(F.col("letters").alias("others"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return words.join(alike, "letters").join(others, "others").where(F.levenshtein("word", "near", 1) == 1).select(
        "word", "near", "near_n")


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for all distinct ``words`` (``word, n``).

    ``form`` is the most frequent near word (of equally frequent ones the first in
    code-point order) if it is at least ``ratio`` (over 1) times as frequent as
    the word, else null.  ``root`` follows the forms to the last, or is the word.
    """
    words = written(words.select("word", "n"), "counted-words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form_n = -F.col("best.col1")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("n"))).alias("to"))
    found = written(found, "forms")
    # Frequencies grow along the forms, so there are no circles; each round doubles the steps taken.
    roots = found.where("to is not null").select("word", F.col("to.form").alias("root"))
    while True:
        roots = written(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", F.col("to.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("to.n").alias("form_n"))
