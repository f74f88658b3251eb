"""Corpus queries: each reads its tables from ``{root}/{name}.parquet`` and returns the operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm import (chat_snapshots, decontamination, disclosure, language_id, license_notices, ngram_join,
                          packing, quality_votes, repeated_text, sharding, top_products)
from headroom.sources.tables import read_table

BASE_NOTICES = ("mit", "apache-2", "cc-by-nc")


def _fold(n: int) -> Column:
    """Which of ``n`` parts of the documents a row belongs to, by its id."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % n


def _digest(values: Column) -> Column:
    return F.sha2(F.encode(F.array_join(values, ","), "UTF-8"), 256)


def chat_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every longest logged conversation, formatted for chat training."""
    return chat_snapshots.render_conversations(read_table(spark, root, "conversations"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: places of the exact base notices, and the labels of all notices."""
    found = license_notices.find_notices(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("notices", lambda n: (n["edits"] == 0) & n["label"].isin(*BASE_NOTICES))
    firsts = F.transform("base", lambda n: n["first_word"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"), labels("base").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["similarity"])), F.lit(0.0)).alias("score"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data and of the terms that reveal it, for every document."""
    found = disclosure.find_disclosures(read_table(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in disclosure.KINDS])
    written_out = lambda spans: F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"]))
    base = F.filter("spans", lambda s: s["rank"] < len(disclosure.FORMS))
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size("spans") - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(disclosure.FORMS)]
    return found.select("doc_id", *counts, _digest(written_out(base)).alias("base_sha256"),
                        F.array_join(written_out("spans"), ",").alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document whose four-word shingles agree with others' to 85 %."""
    return ngram_join.near_duplicate_groups(read_table(spark, root, "documents")).drop("text_hash")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality_votes.score_quality(docs, quality_votes.learn_quality(docs, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere too."""
    found = repeated_text.without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return top_products.top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    model = language_id.learn_languages(docs.where(_fold(3) != 1))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_sure").alias("sure"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"), _digest(F.col("item_ids")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024."""
    return packing.pack_documents(read_table(spark, root, "documents"), default_vocabulary())


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("copies"))
    return sharding.shard_rows(docs, "size", "copies", shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
