"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are the leaves. Within a group (a source, say) they stand in the order of a
column; every run of ``FAN`` nodes becomes one node of the level above until
one is left, the group's subroot. The subroots form a tree of their own in the
same way, whose top is the root.

Proofs are made by pointer jumping. At first every node knows its parent and the
digests beside it. Joining that table to itself replaces the ancestor of a node
by the ancestor's ancestor and appends the digests found there, so after k joins
a node knows its 2^k nearest levels, and a tree over 10^12 rows takes five joins.
Digests are kept as 32 bytes and hashed as hex text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

FAN = 3
# The tree over the subroots; trees of groups have numbers from 0.
TOP_TREE = -1


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(*values: Column) -> Column:
    """SHA-256 (32 bytes) of the values in order: ``-`` for null, else byte length, ``:`` and the value as text."""
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                                     for text in (v.cast("string") for v in values)]), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(bytearray()), lambda all_, one: F.concat(all_, one))


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds tree (a number for the group), at (place in it, from 0) and size (of the group).

    Groups are numbered in their order, null first. The rows are sorted once
    over all tasks, so a group with most of the rows is spread like any other;
    only counts per group and task are summed up along the order.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = stored(ordered.withColumn("row_number", F.monotonically_increasing_id()), "manifest-order")
    ordered = ordered.withColumn("task", F.shiftright("row_number", 33))
    by_task = Window.partitionBy("of").orderBy("part")
    all_tasks = Window.partitionBy("of")
    counts = ordered.groupBy(F.col(group).alias("of"), F.col("task").alias("part")).agg(
        F.min("row_number").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = stored(counts.select(
        "of", "part", (F.sum("n").over(by_task) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(all_tasks).alias("size"), F.min("first").over(all_tasks).alias("tree")), "manifest-starts")
    return (ordered.join(starts, (F.col("task") == F.col("part")) & F.col(group).eqNullSafe(F.col("of")))
            .withColumn("at", F.col("row_number") + F.col("shift")).drop("row_number", "task", "of", "part", "shift"))


def _node(tree: Column | str, level: int | Column, at: Column | str) -> Column:
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct(F.col(tree).alias("tree") if isinstance(tree, str) else tree.alias("tree"),
                    level.cast("int").alias("level"), F.col(at).alias("at") if isinstance(at, str) else at.alias("at"))


def _grown(nodes: DataFrame) -> tuple[DataFrame | None, DataFrame, int]:
    """All trees over the leaves ``nodes`` (tree, at, size, digest, row), level by level.

    Returns the links from nodes to their parents (node, up, path, row), the
    tops of the trees (tree, level, digest, row) and the number of levels
    above the leaves. A task holds ``FAN`` digests of a run at a time.
    """
    links, tops, level = [], [], 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest", "row"))
        runs = (nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / FAN).alias("at"))
                .agg(F.max("size").alias("size"),
                     F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("kids")))
        text = F.array_join(F.transform("kids", lambda kid: hex_text(kid["digest"])), "")
        runs = stored(runs.withColumn("digest", F.unhex(F.sha2(text, 256))), "manifest-level")
        if runs.isEmpty():
            return (reduce(DataFrame.unionByName, links) if links else None), reduce(DataFrame.unionByName, tops), level
        beside = F.transform("kids", lambda kid, i: F.struct(
            kid["at"].alias("at"), kid["row"].alias("row"),
            _joined(F.slice(F.col("kids.digest"), F.lit(1), i)).alias("left"),
            _joined(F.slice(F.col("kids.digest"), i + 2, F.lit(FAN))).alias("right")))
        links.append(runs.select("tree", "at", F.explode(beside).alias("kid")).select(
            _node("tree", level, "kid.at").alias("node"), _node("tree", level + 1, "at").alias("up"),
            F.array(F.struct("kid.left", "kid.right")).alias("path"), "kid.row"))
        nodes = runs.select("tree", "at", F.ceil(F.col("size") / FAN).alias("size"), "digest",
                            F.lit(None).cast(nodes.schema["row"].dataType).alias("row"))
        level += 1


def _jump(links: DataFrame, root: Column, levels: int) -> DataFrame:
    """Links that all end at the root: each round doubles the levels a path covers."""
    reach = 1
    while reach < levels:
        arrived = links["up"] == root
        upper = links.where("row IS NULL").select(F.col("node").alias("via"), F.col("up").alias("next"),
                                                  F.col("path").alias("more"))
        onward = links.where(~arrived).join(upper, F.col("up") == F.col("via")).select(
            "node", F.col("next").alias("up"), F.concat("path", "more").alias("path"), "row")
        reach *= 2
        # Later rounds start from leaves, so they meet only every reach-th level of a group's tree.
        met = (F.col("node.tree") == TOP_TREE) | (F.col("node.level") % reach == 0) | F.col("row").isNotNull()
        links = stored(links.where(arrived).unionByName(onward).where(met), "manifest-paths")
    return links


def fold_proof(digest: Column, path: Column) -> Column:
    """The root (hex text) that ``digest`` leads to with the digests of ``path`` beside it."""
    return F.aggregate(path, hex_text(digest), lambda below, level: F.sha2(
        F.concat(hex_text(level["left"]), below, hex_text(level["right"])), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 (hex text) of all digests of a proof, from the leaf's level to the root's, left to right."""
    return F.sha2(hex_text(_joined(F.transform(path, lambda level: F.concat(level["left"], level["right"])))), 256)


def build_manifest(rows: DataFrame, columns: Sequence[str], group: str = "source", order: str = "doc_id",
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``rows``: ``order``, leaf, subroot and root (hex text), path, and the columns of ``keep``.

    A leaf is the :func:`row_digest` of ``columns``. ``path`` has per level the
    digests left and right of the row's branch; :func:`fold_proof` leads from a
    leaf to the root with it. Null groups form one group, before all others. Null
    order values come first, and rows that share one stand in the order of their
    leaves, so the root depends on the rows alone. An empty table has no rows
    and no root.
    """
    leaves = stored(rows.select(
        F.col(group).alias("group"), F.col(order).alias("order"), row_digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(F.lit(True).alias("leaf"), *keep).alias("kept")), "manifest-leaves")
    links, subroots, levels = _grown(_numbered(leaves, "group", ["order", "digest"]).select(
        "tree", "at", "size", "digest", F.struct("order", "digest", "kept").alias("row")))
    subroots = stored(subroots, "manifest-subroots")
    tops = _numbered(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("subtree"), "level", "digest", "row"),
                     "all", ["subtree"])
    above, root, more = _grown(tops.select(F.lit(TOP_TREE).cast("long").alias("tree"), "at", "size", "digest",
                                           F.struct("subtree", "level", "row").alias("row")))
    # A subroot is one node under two names: the top of its group's tree and a leaf of the tree above.
    subroot = F.when(F.col("row").isNotNull(), _node("row.subtree", F.col("row.level"), F.lit(0).cast("long")))
    root = root.select(F.coalesce(subroot, _node("tree", F.col("level"), F.lit(0).cast("long"))).alias("node"),
                       hex_text(F.col("digest")).alias("digest"), F.col("row.row"))
    top = root.first()
    nothing = F.array().cast("array<struct<left:binary,right:binary>>")
    found = root.select("node", F.col("node").alias("up"), nothing.alias("path"), "row")
    if above is not None:
        found = found.unionByName(above.select(F.coalesce(subroot, F.col("node")).alias("node"), "up", "path", "row.row"))
    if links is not None:
        found = found.unionByName(links)
    if top is not None:
        name = F.struct(*[F.lit(top.node[f.name]).cast(f.dataType).alias(f.name) for f in root.schema["node"].dataType])
        found = _jump(stored(found, "manifest-paths"), name, levels + more)
    names = subroots.select(F.col("tree").alias("of"), hex_text(F.col("digest")).alias("subroot"))
    return (found.where("row IS NOT NULL").join(names, F.col("node.tree") == F.col("of")).select(
        F.col("row.order").alias(order), hex_text(F.col("row.digest")).alias("leaf"), "subroot",
        F.lit(top and top.digest).cast("string").alias("root"), "path", *[F.col(f"row.kept.{c}") for c in keep]))
