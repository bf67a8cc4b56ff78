"""Blockwise operators against short sequential models, on generated inputs."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import lateness, ordered, sequences, timers

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "c", None])
small_times = st.one_of(st.none(), st.integers(-50, 50))


@SETTINGS
@given(st.lists(st.tuples(keys, small_times, st.integers(-3, 9)), min_size=1, max_size=40))
def test_running_sum_and_previous_value(spark, items):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(items)]
    df = spark.createDataFrame(data, "seq long, k string, t long, v long")
    got = {r.seq: r.s for r in ordered.running_sum(df, "k", "seq", "v", "s", block_rows=3).collect()}
    prev = {r.seq: r.p for r in ordered.previous_value(df, "k", "seq", "t", "p", block_rows=3).collect()}
    pmax = {r.seq: r.m for r in ordered.prefix_max_before(df, "seq", "t", "m", block_rows=3).collect()}
    totals, last, best = {}, {}, None
    for seq, k, t, v in data:
        totals[k] = totals.get(k, 0) + v
        assert got[seq] == totals[k]
        assert prev[seq] == last.get(k)
        last[k] = t
        assert pmax[seq] == best
        if t is not None:
            best = t if best is None else max(best, t)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 40), st.sampled_from(["fail", "busy", "success", None])),
                min_size=1, max_size=40))
def test_timer_alerts_match_sequential_model(spark, items):
    # One more key never gets through, so its run spans every block.
    data = [(i, k, t * 1000, typ) for i, (k, t, typ) in enumerate(items + [("only fails", t, "fail") for _, t, _ in items])]
    df = spark.createDataFrame(data, "seq long, k string, t long, typ string")
    got = sorted((r.k, r.alert_time) for r in timers.timer_alerts(
        df, "k", "seq", "t", F.col("typ") == "fail", 5_000, block_rows=4).collect())
    state, want = {}, []
    for _, k, t, typ in data:
        if k is None:
            continue
        d = state.get(k)
        if d is not None and d <= t:
            want.append((k, d))
            d = None
        if typ == "fail":
            d = t + 5000 if d is None else d
        else:
            d = None
        state[k] = d
    want += [(k, d) for k, d in state.items() if d is not None]
    assert got == sorted(want)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 60), min_size=1, max_size=12), min_size=1, max_size=6), st.integers(1, 12))
def test_deadlines_handed_on_between_pieces(pieces, timeout):
    """Arming events only: each piece fires, and leaves open, what one pass over all events does."""
    deadline, given = None, None
    for times in pieces:
        want = []
        for t in times:
            if deadline is not None and deadline <= t:
                want.append(deadline)
                deadline = None
            deadline = t + timeout if deadline is None else deadline
        assert timers.fired_deadlines(np.array(times), given, timeout) == want
        upto, left = timers.open_deadlines(np.array(times), timeout)
        at = 0 if given is None else int(np.searchsorted(upto, given))
        given = int(left[at]) if at < len(left) else given
        assert given == deadline


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 60), st.sampled_from(["type_1", "type_0", None])),
                min_size=1, max_size=40))
def test_adjacent_triples_match_sequential_model(spark, items):
    data = [(k, i, t * 1000, typ) for i, (k, t, typ) in enumerate(items)]
    df = spark.createDataFrame(data, "u string, seq long, t long, typ string")
    got = sorted(((r.u, r.first_seq, r.second_seq, r.third_seq) for r in sequences.adjacent_triples(
        df, "u", "t", "seq", F.col("typ") == "type_1", 20_000, block_ms=25_000).collect()), key=str)
    want = []
    # A null user is one group, as a SQL partition would treat it.
    for u in {d[0] for d in data}:
        ev = sorted([d for d in data if d[0] == u], key=lambda d: (d[2], d[1]))
        for a, b, c in zip(ev, ev[1:], ev[2:]):
            if all(x[3] == "type_1" for x in (a, b, c)) and c[2] - a[2] < 20_000:
                want.append((u, a[1], b[1], c[1]))
    assert got == sorted(want, key=str)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 60), st.sampled_from(["type_1", "type_0", None])),
                min_size=1, max_size=40), st.lists(st.sampled_from(["type_1", "type_0"]), min_size=1, max_size=4))
def test_patterns_with_a_condition_per_step_match_sequential_model(spark, items, steps):
    data = [(k, i, t * 1000, typ) for i, (k, t, typ) in enumerate(items)]
    df = spark.createDataFrame(data, "u string, seq long, t long, typ string")
    found = sequences.adjacent_pattern(df, "u", "t", "seq", [F.col("typ") == s for s in steps], 20_000, block_ms=25_000)
    want = []
    for u in {d[0] for d in data}:
        ev = sorted([d for d in data if d[0] == u], key=lambda d: (d[2], d[1]))
        for k in range(len(ev) - len(steps) + 1):
            run = ev[k:k + len(steps)]
            if [e[3] for e in run] == steps and run[-1][2] - run[0][2] < 20_000:
                want.append((u, [(e[1], e[2]) for e in run]))
    assert sorted(((r.u, [tuple(e) for e in r.events]) for r in found.collect()), key=str) == sorted(want, key=str)


@SETTINGS
@given(st.lists(st.integers(0, 40), min_size=1, max_size=30))
def test_lateness_classes_match_sequential_model(spark, times):
    data = [(i, "s", t * 1000) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, "seq long, sid string, t long")
    got = sorted((r.seq, r.window_start, r.pair_class) for r in lateness.classified_pairs(
        df, "seq", "t", 2_000, 10_000, 5_000, 5_000, block_rows=4).collect())
    want, top = [], None
    for seq, _, t in data:
        wm = None if top is None else top - 2000
        start = t - t % 5000
        for s in (start - 5000, start):
            end = s + 10_000
            if wm is None or end - 1 > wm:
                cls = "on_time"
            elif end - 1 + 5000 <= wm:
                cls = "expired"
            else:
                cls = "refire"
            want.append((seq, s, cls))
        top = t if top is None else max(top, t)
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "h"]), min_size=1, max_size=120))
def test_heavy_hitters_stay_within_the_summary_bound(spark, words):
    from collections import Counter

    from tidemark.operators.sketches import heavy_hitters
    capacity = 3
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    got = {r.word: r.cnt for r in heavy_hitters(df, "word", 5, capacity, "cnt").collect()}
    exact = Counter(words)
    bound = len(words) / (capacity + 1)
    for w, c in got.items():
        assert c <= exact[w]
        assert exact[w] - c <= bound
    # A word more frequent than the bound always keeps a counter.
    top = sorted(exact.values(), reverse=True)
    for w, c in exact.items():
        if c > bound and c > (top[4] if len(top) > 4 else 0) + bound:
            assert w in got
