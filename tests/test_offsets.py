"""Repeated deliveries on streams: seen offsets are kept as ranges."""

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.streaming.offsets import add_offsets, one_per_offset
from tidemark.streaming.replay import replay_in_parts
from tidemark.streaming.sinks import AppendLog


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(-5, 30), max_size=12), max_size=8))
def test_ranges_hold_what_a_set_holds(batches):
    seen, edges = set(), np.array([], np.int64)
    for batch in batches:
        offsets = np.unique(np.array(batch, np.int64))
        fresh, edges = add_offsets(edges, offsets)
        assert offsets[fresh].tolist() == sorted(set(batch) - seen)
        seen |= set(batch)
        starts = [n for n in seen if n - 1 not in seen]
        assert edges.tolist() == sorted(starts + [n + 1 for n in seen if n + 1 not in seen])


def test_dense_offsets_in_any_order_leave_one_range():
    edges = np.array([], np.int64)
    order = np.random.default_rng(0).permutation(10_000)
    for part in np.split(order, 20):
        edges = add_offsets(edges, np.sort(part))[1]
    assert edges.tolist() == [0, 10_000]


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_any_number_of_batches_gives_the_same_rows(spark, scratch, parts):
    day = dt.datetime(2026, 3, 2, 0, 0, 0, 123456)
    # Made-up values that a conversion could round or take for null.
    rows = [(k, k % 3, None if k % 5 == 0 else 2**62 + k, float("nan") if k % 4 == 0 else None if k % 4 == 1 else 0.1 * k,
             day + dt.timedelta(microseconds=k) if k % 2 else None, "é" * (k % 3), k % 2 == 0 or None) for k in range(300)]
    # Copies come at any later time, late offsets after younger ones.
    delivered = rows + random.Random(1).sample(rows, 150)
    schema = "offset long, shard int, big long, x double, at timestamp, s string, b boolean, arrived long"
    table = spark.createDataFrame([(*row, (k * 7919) % 450) for k, row in enumerate(delivered)], schema)
    out = AppendLog(f"{scratch}/out")

    def job(stream):
        once = one_per_offset(stream.drop("arrived"), "offset", ["shard"], block=64)
        return once.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").foreachBatch(out.write_batch)

    replay_in_parts(table, "arrived", f"{scratch}/landing", job, parts)
    got = out.rows(spark)
    assert got.dtypes == table.drop("arrived").dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, spark.createDataFrame(rows, got.schema).collect()))
