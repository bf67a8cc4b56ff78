"""Merkle manifests against a tree built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm.manifest import build_manifest, fold_proof, proof_digest, row_digest

SCHEMA = "doc_id long, source string, text string, level string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def proofs(leaves):
    """The top of the tree over ``leaves`` and each leaf's siblings."""
    nodes, beside = [(x, [k]) for k, x in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, under) in enumerate(run):
                for leaf in under:
                    beside[leaf] += [x for j, (x, _) in enumerate(run) if j != k]
        nodes = [(sha(*[x for x, _ in run]), sum((under for _, under in run), [])) for run in runs]
    return nodes[0][0], beside


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:3]))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [proofs([leaf_of(*r[:3]) for r in groups[s]]) for s in order]
    root, above = proofs([top for top, _ in trees])
    return sorted((str(row[0]), leaf_of(*row[:3]), top, root, sha(*beside, *more))
                  for s, (top, inner), more in zip(order, trees, above, strict=True)
                  for row, beside in zip(groups[s], inner, strict=True))


# Rows of one group, of many, without group or id, with the same id and repeated as a whole.
@pytest.mark.parametrize("rows", [
    [(7, "a", "x", "l")],
    [(7, "a", "x", "l"), (3, "b", None, "l")],
    [(k, "a", "é" * k, "l") for k in range(10)],
    [(k * 5 % 61, [None, "a", "B", "é", ""][min(k % 9, 4)], None if k == 3 else "t" * k, None) for k in range(61)]
    + [(None, "a", "x", None), (5, "a", "y", None), (5, "a", "y", None), (100, "single", "z" * 100_000, None)],
])
def test_trees_and_proofs(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = build_manifest(documents, ["doc_id", "source", "text"], keep=["level"])
    found = got.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof"),
                       fold_proof(F.unhex("leaf"), F.col("path")).alias("folded"), "level").collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_no_rows_have_no_root(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA), ["text"]).collect() == []


def test_a_changed_row_is_noticed(spark):
    documents = spark.createDataFrame([(k, "a", f"line {k}\n", None) for k in range(5)], SCHEMA)
    seen = row_digest(F.when(F.col("doc_id") == 2, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    rows = build_manifest(documents.withColumn("seen", seen), ["text"], keep=["seen"]).select(
        "doc_id", (fold_proof(F.col("seen"), F.col("path")) == F.col("root")).alias("ok"))
    assert {r.doc_id: r.ok for r in rows.collect()} == {0: True, 1: True, 2: False, 3: True, 4: True}
