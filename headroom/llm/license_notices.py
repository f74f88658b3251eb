"""Find short licence notices in documents, exactly or with a few typing errors.

A notice with at most k errors leaves at least one of k + 1 pieces untouched.
So each notice is cut into k + 1 seeds, plain substring search finds the seeds,
and only there a fuzzy regular expression with bounded errors verifies the
notice and counts its edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from headroom.llm.texts import FOLD_WORDS, schema_with, text_slices
from headroom.session import ship_package


@dataclass(frozen=True)
class Notice:
    """Words of a notice, its licence label, and words that must stand unchanged in a fuzzy match."""

    label: str
    phrase: str
    exact: tuple[str, ...]

    @property
    def errors(self) -> int:
        return len(self.phrase) // 10


NOTICES = (
    Notice("mit", "under the mit license", ("mit",)),
    Notice("apache-2", "apache license version 2", ("2",)),
    Notice("cc-by-nc", "cc by nc", ("cc", "by", "nc")),
    Notice("gpl", "gnu general public license", ("gnu",)),
    Notice("mpl-2", "mozilla public license version 2", ("mozilla", "2")),
    Notice("bsd", "redistribution and use in source and binary forms", ("source", "binary")),
)

MATCH = "struct<label:string,first_word:long,edits:int,similarity:double,text:string>"


class NoticeSearch:
    """Seeds and fuzzy patterns of the notices, built once per task."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.seeds = []
        for n in notices:
            phrase, k = n.phrase.encode(), n.errors
            cuts = [round(i * len(phrase) / (k + 1)) for i in range(k + 2)]
            fuzzy = regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(phrase, literal_spaces=True), k))
            self.seeds += [(phrase[a:b], a, n, phrase, fuzzy) for a, b in zip(cuts, cuts[1:])]

    def find(self, spaced: bytes) -> list[dict]:
        """Matches in a text whose words are separated by single spaces, with one at either end."""
        found = {}
        for seed, offset, notice, phrase, fuzzy in self.seeds:
            at = spaced.find(seed)
            while at >= 0:
                start = at - offset
                if start > 0 and spaced[start - 1:start + len(phrase) + 1] == b" " + phrase + b" ":
                    found[notice.label, start] = (start + len(phrase), 0, notice)
                elif notice.errors:
                    k = notice.errors
                    m = fuzzy.search(spaced, max(0, start - k - 1), start + len(phrase) + k + 1)
                    if m and {w.encode() for w in notice.exact} <= set(m[0].split()):
                        found.setdefault((notice.label, m.start()), (m.end(), sum(m.fuzzy_counts), notice))
                at = spaced.find(seed, at + 1)
        out, last = [], {}
        # Where fuzzy matches of one notice overlap, the one with the fewest edits stays; exact ones always do.
        for (label, start), (end, edits, notice) in sorted(found.items(), key=lambda x: (x[1][1], x[0][1])):
            taken = last.setdefault(label, [])
            if edits and any(start < e and s < end for s, e in taken):
                continue
            taken.append((start, end))
            out.append({"label": label, "first_word": spaced.count(b" ", 0, start) - 1, "edits": edits,
                        "similarity": 1 - edits / len(notice.phrase), "text": spaced[start:end].decode(errors="replace")})
        return sorted(out, key=lambda m: (m["first_word"], m["label"]))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices`` (label, first word, edits, similarity and matched text) to ``docs``.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased;
    what separates them doesn't matter.  ``docs`` keeps its rows and columns
    (earlier columns of these names are replaced); null and empty texts have no
    words and an empty list.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "notices")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = NoticeSearch(notices)
        found_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("edits", pa.int32()),
                                         ("similarity", pa.float64()), ("text", pa.string())]))
        for batch, texts in text_slices(batches):
            counts, found = [], []
            for text in texts:
                words = text.translate(FOLD_WORDS).split() if text else []
                counts.append(len(words))
                found.append(searcher.find(b" " + b" ".join(words) + b" "))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, type=pa.int64()), pa.array(found, type=found_type)],
                names=[*batch.schema.names, "n_words", "notices"])

    return docs.mapInArrow(search, schema_with(docs, f"n_words long, notices array<{MATCH}>"))

