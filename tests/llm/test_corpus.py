"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from headroom.llm import (chat_snapshots, decontamination, disclosure, language_id, license_notices, ngram_join, packing,
                          quality_votes, repeated_text, top_products)
from headroom.llm.components import connected_components

DOCS = "doc_id long, text string, source string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (3, 3), (9, 8), (8, 9), (7, 9), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7}
    assert connected_components(edges.limit(0)).count() == 0


def test_chat_logs_collapse_to_the_longest(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
            (4, 0, "user", "other <|im_end|>"), (4, 0, "user", "other <|im_end|>"), (5, 0, None, None), (5, None, "user", ""),
            (6, 0, "user", "hi"), (6, 1, "assistant", "no")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for part_turns in (1, 256):
        got = chat_snapshots.longest_conversations(chats, part_turns).collect()
        assert sorted((r.conv_id, r.n_turns, r.n_logs) for r in got) == [(2, 2, 2), (4, 1, 1), (5, 2, 1), (6, 2, 1)]
    text = {(r.conv_id, r.part): r.text for r in chat_snapshots.render_conversations(chats).collect()}
    assert text[2, 1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert text[4, 1] == "<|im_start|>user\nother < |im_end|><|im_end|>\n"
    assert text[5, 1] == "<|im_start|>unknown\n<|im_end|>\n"
    assert chat_snapshots.render_conversations(chats.limit(0)).count() == 0


def test_notices_exact_and_misspelt(spark):
    texts = ["Under the MIT-License, under the mit license!", "under teh mit license", "under the bsd license", None, "",
             "x CC BY-NC 4.0", "Apache License, Version 2.0", "apache license version 1", "under the mit licenses"]
    got = [r.notices for r in license_notices.find_notices(docs(spark, texts).withColumnRenamed("source", "notices")).orderBy("doc_id").collect()]
    assert [[(n.label, n.first_word, n.edits) for n in row] for row in got] == [
        [("mit", 0, 0), ("mit", 4, 0)], [("mit", 0, 2)], [], [], [], [("cc-by-nc", 1, 0)], [("apache-2", 0, 0)], [], [("mit", 0, 1)]]


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = ["é a@b.com_x@y.org 1.2.3.4.5.6.7.8 999.1.1.1", "call +1 (017) 555-7713 or 4111 1111 1111 1111", None, "",
             "9" * 5000, "a@b@c.d", "plain"] + ["ask Xavier at me@site.org now"] * 3 + ["ask now"] * 6
    found = disclosure.find_disclosures(docs(spark, texts)).orderBy("doc_id").collect()
    spans = [[(disclosure.KINDS[s.rank], s.start, s.end) for s in r.spans] for r in found]
    assert spans[0] == [("email", 2, 9), ("email", 9, 17), ("ip", 18, 25), ("ip", 26, 33)]
    assert spans[1] == [("phone", 5, 22), ("card", 26, 45)]
    assert spans[2:7] == [[], [], [], [("email", 2, 7)], []]
    assert spans[7] == [("term", 4, 10), ("email", 14, 25)]  # the name is always next to this address, other words aren't
    clean = [r.text for r in disclosure.without_disclosures(docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean[0] == "é <EMAIL><EMAIL> <IP>.<IP> 999.1.1.1"
    assert clean[2:5] == [None, "", "9" * 5000] and clean[7] == "ask <TERM> at <EMAIL> now"


def test_terms_far_from_the_identifier_are_found(spark):
    # Made-up names and addresses.
    gap = " and so on" * 8
    texts = [f"Xavier wrote{gap} to me@site.org"] * 3 + [f"wrote to{gap} and so on"] * 12
    found = disclosure.find_disclosures(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(disclosure.KINDS[s.rank], s.start, s.end) for s in found[0].spans] == [("term", 0, 6), ("email", 96, 107)]


def test_revealing_terms_are_marked_in_the_whole_text(spark):
    # Made-up names and addresses.
    gap = " and so on" * 8
    texts = [f"Xavier at me@site.org{gap} XAVIER, not Xaviers{gap} or xavier@b.com"] * 3 + [f"at{gap} not or Xaviers"] * 12
    clean = [r.text for r in disclosure.without_disclosures(docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean[0] == f"<TERM> at <EMAIL>{gap} <TERM>, not Xaviers{gap} or <EMAIL>"


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "one", "one", "One two", "a b c d"]
    for _ in range(6):
        base = words(rng, rng.choice((30, 80, 300))).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"e{rng.random()}"
            texts.append("  ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = ngram_join.near_duplicate_groups(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    kept = ngram_join.one_of_each_group(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == ["doc_id", "text", "source"]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (1, a + " more"), (2, a),  # repeated rows and near copies under one id
            (1, b), (3, b), (None, b),  # another group with the same smallest id
            (None, c), (None, c), (None, c + " more"), (None, d),  # groups without ids
            (4, ""), (4, ""), (None, None)]
    table = spark.createDataFrame([(i, t, None) for i, t in rows], DOCS)
    kept = [(r.doc_id, (r.text or "")[:1]) for r in ngram_join.one_of_each_group(table).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (4, ""), (4, ""), (None, "")], key=str)


def test_pipeline_drops_copies_with_four_fifths_of_five_word_shingles(spark):
    text = [f"w{i}" for i in range(100)]
    copy = ["x" if i in (30, 60) else w for i, w in enumerate(text)]  # 86 of 106 five-word shingles, 89 of 105 four-word ones
    table = docs(spark, [" ".join(t) for t in (text, copy, text[::-1])])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, table, "").collect()) == [0, 2]


@pytest.mark.parametrize("group_bytes", [repeated_text.GROUP_BYTES, 50])
def test_repeated_text_is_removed_byte_by_byte(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", group_bytes)
    rng = random.Random(2)
    shared = "".join(rng.choices("abcdé ", k=90))
    texts = [None, "", "short", "ab" * 60, "x" * 41, shared + "1", "2" + shared[5:], "".join(rng.choices("abc", k=200)),
             "copy of a longer text than forty bytes, twice", "copy of a longer text than forty bytes, twice"]
    data, length = [(t or "").encode() for t in texts], 40
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for j in range(i, i + length)}
        want.append((bytes(c for i, c in enumerate(d) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    got = repeated_text.without_repeats(docs(spark, texts).withColumnRenamed("source", "kept"), length).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in got] == want


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(300, 12))]
    vectors[7] = vectors[8]
    rows = list(enumerate(vectors)) + [(300, None), (301, [float("nan")] * 12), (302, [None] + [0.1] * 11), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_products.top_inner_products(table, table.vec_id % 20 == 0, k=5).collect()
    whole = np.floor(np.array(vectors) * 64).astype(int)
    want = [(q, k + 1, v, -s) for q in range(0, 300, 20)
            for k, (s, v) in enumerate(sorted((-int(whole[q] @ whole[v]), v) for v in range(300) if v != q)[:5])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_copies_of_queries_are_not_broadcast(spark, capfd, monkeypatch):
    monkeypatch.setattr(top_products, "SHARD", 16)
    monkeypatch.setattr(top_products, "QUERIES", 4)
    vectors = np.random.default_rng(5).integers(-300, 300, size=(200, 6))
    table = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = top_products.top_inner_products(table, table.vec_id % 20 == 0, k=5, scale=1.0)
    found.explain()
    assert "Broadcast" not in capfd.readouterr().out
    want = [(q, k + 1, v, -s) for q in range(0, 200, 20)
            for k, (s, v) in enumerate(sorted((-int(vectors[q] @ vectors[v]), v) for v in range(200) if v != q)[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_languages_and_rejection(spark):
    rng = random.Random(1)
    vocabulary = {"en": "the and with this that from".split(), "de": "der und mit diese dass von".split()}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=20)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(table.where("doc_id < 80"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !?", "x"), (902, "", "en")], table.schema)
    got = {r.doc_id: r for r in language_id.identify_languages(table.union(odd), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i >= 80)
    assert all((got[i].lang_pred, got[i].lang_score, got[i].lang_sure) == ("und", 0, False) for i in (900, 901, 902))


def test_quality_votes_on_held_out_texts(spark):
    rng = random.Random(3)
    texts = [words(rng, 60) if i % 2 else words(rng, 60).replace(" ", "!! ").upper() for i in range(120)] + [None, ""]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (5000, 1)], "doc_id long, label int")
    got = {r.doc_id: r.quality_score for r in quality_votes.score_quality(table, quality_votes.learn_quality(table, labels)).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(80, 120)) and got[120] == got[121] == 0.5


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(8)
    items = [words(rng, n, 5) for n in (2, 3, 9, 10, 14, 30)] + [None, "", "?!"]
    texts = [words(rng, 80, 5) for _ in range(20)] + [None, "", items[5].upper().replace(" ", " -- ")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = []
    for t in map(split, texts):
        hit, found = set(), set()
        for item, w in enumerate(map(split, items)):
            n = min(10, len(w))
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            at = [i for i in range(len(t) - n + 1) if tuple(t[i:i + n]) in windows] if n else []
            hit |= {j for i in at for j in range(i, i + n)}
            found |= {str(item)} if at else set()
        want.append((len(t), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (100, 1 << 20):
        got = decontamination.find_passages(docs(spark, texts), benchmark, block_bytes=block).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r.item_ids) for r in got] == want


def test_packing_round_trip_and_tokens(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "a <|endoftext|> b", "Ünï\n\n  x\t y", " " * 3000, "🙂 z" * 40] + [words(random.Random(i), 37 * i) for i in range(12)]
    rows = packing.pack_documents(docs(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), sequence=64, with_ids=True).collect()
    reference = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum((r.ids for r in pieces), []) == reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in pieces[1:])
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_best_fit_takes_the_tightest_room():
    assert packing.best_fit_decreasing([5, 7, 3, 2, 8], 10) == [(2, 0), (1, 0), (1, 7), (0, 8), (0, 0)]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert ngram_join.near_duplicate_groups(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert disclosure.find_disclosures(none).count() == 0
    assert license_notices.find_notices(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_products.top_inner_products(vectors, vectors.vec_id > 0).count() == 0


def test_bucketed_pairs_connect_all_sets_that_may_link():
    rng = np.random.default_rng(4)
    for percent in (80, 85):
        centres = rng.poisson(1.2, size=(6, ngram_join.BUCKETS))
        counts = np.array([np.maximum(centres[rng.integers(6)] + rng.integers(-1, 2, ngram_join.BUCKETS) * (rng.random(ngram_join.BUCKETS) < 0.12), 0)
                           for _ in range(150)])
        sizes = counts.sum(axis=1)
        edges = {True: [], False: list(ngram_join.likely_links(sizes, counts, percent))}
        for a, b in combinations(range(len(sizes)), 2):
            total = sizes[a] + sizes[b]
            if np.abs(counts[a] - counts[b]).sum() <= total - 2 * ngram_join.least_overlap(sizes[a], sizes[b], percent):
                edges[True].append((a, b))
        groups = []
        for pairs in edges.values():
            root = list(range(len(sizes)))
            for a, b in pairs:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
            groups.append(root)
        assert groups[0] == groups[1] and len(edges[False]) < len(edges[True])


def test_every_one_of_many_languages_is_learned(spark):
    rng = random.Random(2)
    # Made-up languages with syllables of their own.
    syllables = [[rng.choice("bcdfghjklmnpqrstvwxz") + rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(6)] for _ in range(201)]
    text = lambda lang: " ".join(rng.choice(syllables[lang]) for _ in range(60))
    rows = [(lang * 30 + i, text(lang), f"l{lang:03}") for lang in range(201) for i in range(25)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.languages) == 201
    found, _, _ = model.predict([text(lang).encode() for lang in range(201)])
    assert sum(f == f"l{lang:03}" for lang, f in enumerate(found)) > 190


def test_models_learned_from_no_rows(spark):
    some = docs(spark, ["a text", None]).withColumn("lang", F.lit(None).cast("string"))
    found = language_id.identify_languages(some, language_id.learn_languages(some)).collect()
    assert {(r.lang_pred, r.lang_score, r.lang_sure) for r in found} == {("und", 0.0, False)}
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert {r.quality_score for r in quality_votes.score_quality(some, quality_votes.learn_quality(some, labels)).collect()} == {0.5}


def test_many_identifiers_in_one_text(spark):
    # Made-up addresses.
    text = "".join(f"é{i} u{i}@site.org, " for i in range(30_000))
    want = [(m.start(), m.end()) for m in re.finditer(r"u\d+@site\.org", text)]
    got = disclosure.find_disclosures(docs(spark, [text])).first().spans
    assert [(s.start, s.end) for s in got] == want
    assert disclosure.without_disclosures(docs(spark, [text])).first().text == re.sub(r"u\d+@site\.org", "<EMAIL>", text)


def test_terms_that_reveal_a_mail_domain(spark):
    # Made-up names and addresses: three persons of one firm.
    texts = [f"{name} of Umbrella wrote from {name}@firm.org" for name in ("ann", "bob", "eve")] + ["they wrote from home"] * 12 + ["word of home"] * 9
    found = disclosure.find_disclosures(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(disclosure.KINDS[s.rank], s.start, s.end) for s in found[0].spans] == [("term", 7, 15), ("email", 27, 39)]


def test_inverted_lists_count_shared_shingles_exactly():
    rng = np.random.default_rng(9)
    draw = lambda: np.unique(rng.integers(0, 150, 60)).astype(np.uint64)
    for _ in range(20):
        sets, query = [draw() for _ in range(6)], draw()  # many of the query's shingles are in no set
        found = dict(ngram_join.InvertedLists(sets).occurring(query, 15))
        shared = [len(np.intersect1d(s, query)) for s in sets]
        assert found == {i: n for i, n in enumerate(shared) if n >= 15}
