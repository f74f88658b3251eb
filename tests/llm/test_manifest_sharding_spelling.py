"""Manifest, sharding and spelling variants against brute-force versions, on small rows made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headroom.llm import manifest, sharding, spelling


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def merkle(nodes):
    """The last node, and each leaf's siblings, by walking up the tree level by level."""
    proofs, owner = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 16):
            for i in range(start, min(start + 16, len(nodes))):
                for leaf in owner[i]:
                    proofs[leaf] += nodes[start:i] + nodes[i + 1:start + 16]
        owner = [sum(owner[s:s + 16], []) for s in range(0, len(nodes), 16)]
        nodes = [sha(*nodes[s:s + 16]) for s in range(0, len(nodes), 16)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 300, "b": 1, "É": 16, "c": 33}, {f"s{i:02}": 1 + i % 3 for i in range(40)}])
def test_manifest_matches_a_walk_up_the_tree(spark, sizes):
    rows = [(g, i, f"{g} {i}" if i % 7 else None) for g, n in sizes.items() for i in range(n)]
    rows.append(rows[0])  # a repeated row is a leaf of its own
    data = spark.createDataFrame(rows, "place string, idx long, text string").withColumn("leaf", manifest.row_digest("place", "idx", "text"))
    # The input's own columns have names that the operator uses inside.
    proved = manifest.prove_rows(data.withColumnRenamed("place", "tree"), "tree", "idx").withColumn("folded", manifest.folded("leaf"))
    got = proved.select("tree", "idx", "leaf", "subroot", "root", "folded", manifest.siblings().alias("siblings")).collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for g, i, t in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(g, []).append((i, sha(part(g), part(i), part(t))))
    trees = [merkle([d for _, d in leaves]) for leaves in groups.values()]
    root, tops = merkle([t for t, _ in trees])
    want = [(g, i, d, top, root, root, "".join(below + above)) for (g, leaves), (top, proofs), above in zip(groups.items(), trees, tops)
            for (i, d), below in zip(leaves, proofs)]
    assert Counter(map(tuple, got)) == Counter(want)
    false = proved.withColumn("claimed", F.when(F.col("idx") == 0, manifest.digest(F.lit("x"))).otherwise(F.col("leaf")))
    assert false.where((manifest.folded("claimed") == F.col("root")) != (F.col("idx") > 0)).count() == 0


def test_manifest_of_no_rows(spark):
    assert manifest.prove_rows(spark.createDataFrame([], "g string, i long, leaf string"), "g", "i").count() == 0


def test_shards_have_equal_bytes_and_keep_copies_together(spark):
    rng = random.Random(3)
    # A third of all rows are copies of one text; others have a few copies.
    texts = ["hot"] * 3000 + [f"t{rng.randrange(2500)}" for _ in range(6000)] + [None]
    sized = [(t, 50 if t == "hot" else len(t) * 10 + int(t[1:]) % 90 if t else None) for t in texts]
    rows = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate(sized)], "row long, text string, _size long")
    got = sharding.shard_rows(rows, "_size", "text", 8).collect()
    assert sorted(r.row for r in got) == list(range(len(texts)))
    sizes, shards = Counter(), {}
    for r in got:
        sizes[r.shard] += r._size or 0
        shards.setdefault(r.text, set()).add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 0.02 * max(sizes.values())
    assert sum(len(s) > 1 for s in shards.values()) <= 7
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_shards_of_few_rows(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (None, None)], "a long, shard long").select("a", F.col("shard").alias("n"))
    assert sharding.shard_rows(rows.limit(0), "n", "a", 8).count() == 0
    assert sorted(r.slot for r in sharding.shard_rows(rows, "n", "a", 1).collect()) == [0, 1, 2]
    assert sharding.shard_rows(rows, "n", "a", 8).count() == 3


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_brute_force(spark):
    rng = random.Random(8)
    words = {}
    while len(words) < 700:
        base = "".join(rng.choice("abcé") for _ in range(rng.randrange(5, 9)))
        words[base] = rng.choice((3, 4, 6, 9, 20, 45, 100))
    got = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    forms, want = {}, {}
    for w, n in words.items():
        close = [v for v in words if near(w, v)]
        best = min(close, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        want[w] = len(close)
    for r in got:
        root = r.word
        while forms[root]:
            root = forms[root]
        form = forms[r.word]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form, root, words[r.word], want[r.word], words[form] if form else None)
    assert len(got) == len(words) and len({r.root for r in got}) < len(words)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Thing thing, THING!", None, "", "1", "straße straße straße", "x" * 3_000_000 + " thing", "ÉCOLE École École"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {"thing": 4, "straße": 3, "École": 3}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
