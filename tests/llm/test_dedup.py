"""Exact and near deduplication against brute force."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from tidemark.llm.exact_dedup import ExactDedup, drop_copies
from tidemark.llm.simhash import bucket_keys, drop_near_duplicates, fingerprint, near_duplicates, near_links

# Invented texts: equal but for A-Z, accents that must not fold, blank, null and repeated rows.
ROWS = [(1, "One two THREE"), (2, "one two three"), (3, "É"), (4, "é"), (5, None), (6, ""), (6, ""), (None, "one TWO three"),
        (7, "word " * 5000)]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.mark.parametrize("digest_length", [64, 1, 0])
def test_exact_classes_hold_for_any_digest(spark, docs, tmp_path, digest_length):
    path = str(tmp_path / "docs")
    docs.write.parquet(path)
    job = ExactDedup(spark, path, str(tmp_path / "work"), digest_length)
    job.update()
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in job.result().collect())
    assert got == [(0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 4, 1, True),
                   (5, 6, 3, False), (6, 6, 3, False), (6, 6, 3, True), (7, 7, 1, True)]


def test_state_goes_on_with_later_files(spark, tmp_path):
    path = str(tmp_path / "docs")
    for rows in ([(1, "a"), (2, "b")], [(3, "A"), (4, "c")]):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(path)
        job = ExactDedup(spark, path, str(tmp_path / "work"))
        job.update()
    assert sorted((r.doc_id, r.keep_id) for r in job.result().collect()) == [(1, 3), (2, 2), (3, 3), (4, 4)]


def test_drop_copies_keeps_columns_and_empty_tables(spark, docs):
    named = docs.selectExpr("*", "doc_id AS digest", "'x' AS place")
    kept = drop_copies(named)
    assert kept.columns == named.columns and kept.count() == 5
    assert drop_copies(named.where("false")).count() == 0


def _fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, " \n", "One", "one TWO", "a b c", "a b c d a b c É", "w " * 3000])
def test_fingerprint(text):
    assert fingerprint(text) == _fingerprint(text)


def test_keys_meet_within_two_bits():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 63, 40)
    for bits in [(), (5,), *[tuple(rng.choice(64, 2, replace=False)) for _ in range(40)]]:
        other = prints.view(np.uint64).copy()
        for b in bits:
            other ^= np.uint64(1 << int(b))
        (ra, ka), (rb, kb) = bucket_keys(prints), bucket_keys(other.view(np.int64))
        for row in range(len(prints)):
            assert set(ka[ra == row]) & set(kb[rb == row])


def test_links_connect_like_all_pairs(spark):
    """A crowd within a few bits of each other fills large buckets, the rest small ones."""
    rng = np.random.default_rng(1)
    crowd = [sum(1 << int(b) for b in rng.choice(12, k, replace=False)) for k in range(1, 8) for _ in range(60)]
    values = sorted({*crowd, *(int(v) for v in rng.integers(0, 1 << 62, 50)), (1 << 62) + 1, (1 << 62) + 8})
    links = {(r.a, r.b) for r in near_links(spark.createDataFrame([(v,) for v in values], "print long")).collect()}

    def classes(pairs):
        root = {v: v for v in values}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return [find(v) for v in values]

    near = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    assert classes(links) == classes(near)


def test_components_of_documents(spark, docs):
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(None, 1), (1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)}
    kept = drop_near_duplicates(docs.selectExpr("*", "1 AS component_id"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 7]
    assert near_duplicates(docs.where("false")).count() == 0
