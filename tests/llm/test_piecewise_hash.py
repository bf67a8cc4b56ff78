"""Piecewise hashes against a version that works byte by byte, and what edits do to them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import piecewise_hash
from tidemark.llm.piecewise_hash import add_fingerprints, cut_sizes, fingerprint, likeness

RNG = np.random.default_rng(0)


def prose(n):
    return " ".join("".join(RNG.choice(list("etaoinshré"), RNG.integers(1, 9))) for _ in range(n))


def test_cuts_depend_on_seven_bytes_alone(monkeypatch):
    def one(window):
        h = sum(b * pow(0x01000193, len(window) - 1 - k, 1 << 32) for k, b in enumerate(window)) & 0xFFFFFFFF
        h = (h ^ h >> 15) * 0x9E3779B1 & 0xFFFFFFFF
        h ^= h >> 16
        return (h & -h).bit_length() - 1 if h else 32

    data = prose(50).encode()
    want = [one(data[max(0, k - 6):k + 1]) for k in range(len(data))]
    assert cut_sizes(data).tolist() == want
    monkeypatch.setattr(piecewise_hash, "_SLICE", 16)
    assert cut_sizes(data).tolist() == want


@pytest.mark.parametrize("text", ["a", "é" * 20, "ab " * 3000, "x" * 100_000, prose(40), prose(2000)])
def test_fingerprints_are_short_and_cover_the_text(text):
    block, fine, coarse = fingerprint(text).split(":")
    assert len(text.encode()) / (2 << int(block)) <= len(fine) <= 4 * 64 and len(coarse) <= len(fine)
    assert fingerprint(text) == fingerprint(text) != fingerprint(text + "!")


def test_likeness_of_edits(spark):
    base = [prose(n) for n in (8, 60, 400, 3000)] + ["To be " * 300]
    rows = []
    for text in base:
        n = len(text)
        rows += [(text, text, 1.0, 1.0), (text, text[:n // 2] + "new words" + text[n // 2:], 0.6, 1.0),
                 (text, text[: n - n // 3] + prose(n)[:n // 3], 0.4, 0.9), (text, prose(n)[:n], 0.0, 0.3)]
    rows += [(None, "", 1.0, 1.0), ("", "text", 0.0, 0.0), ("a", "a" * 100_000, 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "a string, b string, low double, high double")
    prints = add_fingerprints(frame, {"a": "x", "b": "y"})
    assert prints.columns == ["low", "high", "x", "y"]
    for r in prints.select("low", "high", "x", "y", likeness(F.col("x"), F.col("y")).alias("near"),
                           likeness(F.col("y"), F.col("x")).alias("back")).collect():
        assert r.low <= r.near <= r.high and r.near == r.back, r


def test_odd_tables(spark):
    frame = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id long, text string")
    found = [tuple(r) for r in add_fingerprints(frame, {"text": "print"}).collect()]
    assert found == [(None, "0::"), (1, fingerprint("a")), (1, fingerprint("a"))]
    assert add_fingerprints(frame.where("false"), {"text": "print"}).count() == 0
    with pytest.raises(ValueError, match="doc_id"):
        add_fingerprints(frame, {"text": "doc_id"})
