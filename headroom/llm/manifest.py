"""Merkle manifest of a dataset: one digest of all rows, and a proof for each row that it is covered.

Each group of rows, such as a source, has a tree: its rows' digests in order, cut
into runs of 16; a run's digest is a node of the next level, and so on until one
node remains.  The groups' last nodes are the leaves of a tree over all groups,
whose last node is the root.  A row's proof is what its digest must be hashed
with on the way to the root.

Proofs are made by pointer jumping.  Every run holds a segment, the digests met
between its members and some ancestor.  Joining the runs with their ancestors
doubles the distance and appends the ancestor's segment, so after a few rounds
all segments reach the root.  Only runs take part; the rows in them get their
proofs at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.operators.numbering import numbered
from headroom.session import written

RUN = 16
HEX = 64  # characters of a digest
ALL_GROUPS = -1  # the tree over all groups; other trees have numbers from 0


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values: each ``-`` if null, else its length in bytes, a colon and the value as text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def levels_of(nodes: DataFrame) -> list[DataFrame]:
    """All levels of runs above ``nodes`` (``tree, idx, digest, n``), in the same columns and ``level, members``.

    ``members`` joins the digests of a run, ``n`` is the number of nodes beside and including this one.
    """
    levels = []
    nodes = nodes.where("n > 1")
    while not nodes.isEmpty():
        ordered = F.array_sort(F.collect_list(F.struct("idx", "digest")))
        runs = nodes.groupBy("tree", F.floor(F.col("idx") / RUN).alias("run")).agg(
            F.array_join(F.transform(ordered, lambda m: m["digest"]), "").alias("members"), F.first("n").alias("n"))
        level = written(runs.select("tree", F.col("run").alias("idx"), digest(F.col("members")).alias("digest"),
                                    F.ceil(F.col("n") / RUN).alias("n"), F.lit(len(levels) + 1).alias("level"), "members"), "runs")
        levels.append(level)
        nodes = level.where("n > 1")
    return levels


def paths_to_root(runs: DataFrame) -> DataFrame:
    """``id, path`` of all runs: the runs from each up to the root, by pointer jumping.

    ``runs`` has ``id``, the parent's id ``up`` (null at the root), ``level`` and a
    ``path`` with the run itself.  Runs of the first level are nobody's parent and
    never on the ancestors' side of the join.
    """
    while not runs.where("up is not null").isEmpty():
        above = runs.where("level > 1").select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        longer = runs.join(above, "up").select("id", F.col("next").alias("up"), "level", F.concat("path", "more").alias("path"))
        runs = written(runs.where("up is null").unionByName(longer), "paths")
    return runs.select("id", "path")


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root``, ``place`` and ``path``, which ``folded`` and ``siblings`` take.

    ``rows`` have a digest ``leaf`` each; its group's leaves ascend by ``order``,
    equal ones by digest, nulls first.  A null group is a group too.  An empty
    table has an empty result.  Pass narrow rows, without texts.
    """
    placed = numbered(rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("g"), F.col(order).alias("o"),
                                  F.col(leaf).alias("digest")), ["g"], ["o", "digest"])
    leaves = placed.select("row", "digest", F.col("place.start").alias("tree"), F.col("place.idx").alias("idx"), F.col("place.n").alias("n"))
    leaves = written(leaves, "leaves")
    levels = levels_of(leaves.select("tree", "idx", "digest", "n"))
    tops = leaves.where("n = 1").select("tree", "digest", F.lit(0).alias("level"))
    for level in levels:
        tops = tops.union(level.where("n = 1").select("tree", "digest", "level"))
    ranked = numbered(tops.withColumn("all", F.lit(ALL_GROUPS).cast("long")), ["all"], ["tree"])
    tops = written(ranked.select("tree", F.col("digest").alias("subroot"), "level", F.col("place.idx").alias("top"), F.col("place.n").alias("groups")), "subroots")
    upper = levels_of(tops.select(F.lit(ALL_GROUPS).cast("long").alias("tree"), F.col("top").alias("idx"), F.col("subroot").alias("digest"), F.col("groups").alias("n")))
    root = (upper[-1].select("digest") if upper else tops.select("subroot")).first()

    name = lambda tree, level, idx: F.struct(tree.alias("tree"), level.cast("int").alias("level"), idx.cast("long").alias("idx"))
    every = F.lit(ALL_GROUPS).cast("long")
    own = lambda: name(F.col("tree"), F.col("level"), F.col("idx"))
    parent = lambda: name(F.col("tree"), F.col("level") + 1, F.floor(F.col("idx") / RUN))
    first_upper = lambda: F.when(F.col("groups") > 1, name(every, F.lit(1), F.floor(F.col("top") / RUN)))
    step = lambda place: F.array(F.struct("members", (place % RUN).cast("int").alias("next_place")))
    # A group of one row has no runs; a run without members stands for it and leaves digests as they are.
    single = leaves.where("n = 1").select("tree", F.lit(0).cast("long").alias("idx"), "n", F.lit(1).alias("level"), F.lit(None).cast("string").alias("members"))
    runs = single
    for level in levels:
        runs = runs.unionByName(level.select("tree", "idx", "n", "level", "members"))
    inner = runs.where("n > 1").select(own().alias("id"), parent().alias("up"), "level", step(F.col("idx")).alias("path"))
    last = runs.where("n = 1").join(tops.drop("level"), "tree").select(own().alias("id"), first_upper().alias("up"), "level", step(F.col("top")).alias("path"))
    nodes = inner.union(last)
    for level in upper:
        up = F.when(F.col("n") > 1, parent())
        # Runs over groups are parents at every level, so their level counts from 2 here.
        nodes = nodes.union(level.select(own().alias("id"), up.alias("up"), F.col("level") + 1, step(F.col("idx")).alias("path")))
    paths = paths_to_root(written(nodes, "paths"))

    members = leaves.groupBy("tree", F.floor(F.col("idx") / RUN).alias("run")).agg(F.collect_list(F.struct("row", "idx")).alias("rows"))
    proved = members.withColumn("id", name(F.col("tree"), F.lit(1), F.col("run"))).join(paths, "id").join(tops.select("tree", "subroot"), "tree")
    return proved.select(F.explode("rows").alias("m"), "subroot", "path").select(
        "m.row.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), (F.col("m.idx") % RUN).cast("int").alias("place"), "path")


def folded(leaf: Column | str, place: Column | str = "place", path: Column | str = "path") -> Column:
    """The root that follows from a leaf's digest and its proof; it is the true one only if the leaf is."""
    leaf, place, path = (F.col(c) if isinstance(c, str) else c for c in (leaf, place, path))
    start = F.struct(leaf.alias("digest"), place.alias("place"))
    hashed = lambda at, run: digest(F.overlay(run["members"], at["digest"], at["place"] * HEX + 1))
    return F.aggregate(path, start, lambda at, run: F.struct(
        F.when(run["members"].isNull(), at["digest"]).otherwise(hashed(at, run)).alias("digest"), run["next_place"].alias("place")),
        lambda at: at["digest"])


def siblings(place: Column | str = "place", path: Column | str = "path") -> Column:
    """All digests of a proof, joined from the leaf's run up to the root and from left to right."""
    place, path = (F.col(c) if isinstance(c, str) else c for c in (place, path))
    start = F.struct(F.lit("").alias("found"), place.alias("place"))
    others = lambda at, run: F.overlay(run["members"], F.lit(""), at["place"] * HEX + 1, F.lit(HEX))
    return F.aggregate(path, start, lambda at, run: F.struct(
        F.concat(at["found"], F.coalesce(others(at, run), F.lit(""))).alias("found"), run["next_place"].alias("place")),
        lambda at: at["found"])
