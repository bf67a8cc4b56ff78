"""Weights in the call network equal the solution of their equations."""

import numpy as np
import pytest

from tidemark.operators.influence import influence
from tidemark.plans import fraud
from tidemark.sources.tables import read_table


def solved(links: dict) -> dict:
    """Node to score, from a linear solver."""
    nodes = sorted({x for pair in links for x in pair})
    place = {x: k for k, x in enumerate(nodes)}
    handed = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in links.items():
        handed[place[b], place[a]] = n
    handed /= np.maximum(handed.sum(axis=0), 1)
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * handed, np.full(len(nodes), 0.15)), strict=True))


def test_scores_of_a_hub_a_ring_and_a_dead_end(spark):
    links = {(f"n{k:02}", "hub"): 1 for k in range(60)} | {("hub", "r0"): 3, ("hub", "end"): 1}
    links |= {("r0", "r1"): 1, ("r1", "r2"): 2, ("r2", "r0"): 1}
    got = influence(spark.createDataFrame([(*p, n) for p, n in links.items()], "a string, b string, n long")).collect()
    want = solved(links)
    assert {r.node for r in got} == set(want)
    for r in got:
        assert r.score == pytest.approx(want[r.node], rel=0.005)
        assert r.links_in == sum(n for (_, b), n in links.items() if b == r.node)
    assert influence(spark.createDataFrame([], "a string, b string, n long")).count() == 0


def test_rounds_hand_on_one_number_per_link(spark, monkeypatch):
    # A ring of hubs that all others call: adding up plainly what is handed on takes some eighty rounds.
    links = {(f"n{k:03}", f"h{k % 5}"): 1 for k in range(300)} | {(f"h{k}", f"h{(k + 1) % 5}"): 2 for k in range(5)}
    rounds = []
    frame = type(rows := spark.createDataFrame([(*p, n) for p, n in links.items()], "a string, b string, n long"))
    plain = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: rounds.append(1) or plain(df, *args))
    got, want = {r.node: r.score for r in influence(rows).collect()}, solved(links)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=0.005) for k in want)
    assert 0 < len(rounds) < 40


def test_subscriber_influence_of_stored_calls(spark, odd_dir):
    rows = {r.seq: r for r in read_table(spark, odd_dir, "station_log").collect()}
    links: dict = {}
    for r in rows.values():
        if r.call_type == "success" and r.call_in is not None and r.call_in != r.call_out:
            links[r.call_out, r.call_in] = links.get((r.call_out, r.call_in), 0) + 1
    want = solved(links)
    got = {r.number: r.score for r in fraud.subscriber_influence(spark, odd_dir).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=0.005) for k in want)
