"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  All but the last return documents in their own
columns; the last gives each document's place in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.llm import decontamination, disclosure, language_id, ngram_join, packing
from headroom.llm.jobs import default_vocabulary
from headroom.session import written
from headroom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, no letters, or too unsure."""
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    return found.where("lang_sure").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 %."""
    return ngram_join.one_of_each_group(docs, width=5, percent=80)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, in the texts."""
    return disclosure.without_disclosures(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data redaction", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
