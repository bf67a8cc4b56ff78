"""Per-key one-shot timers armed by one kind of event and cancelled by any other.

Semantics, per key in ingest order with event time ``t``:

1. an armed timer whose deadline is at or before ``t`` fires (emits the key and
   the deadline) and disarms;
2. if the event is an arming event and no timer is armed, a timer is armed at
   ``t + timeout``; further arming events do not extend it;
3. any other event cancels an armed timer.

After the last event, armed timers fire.

Batch plan. A non-arming event always leaves the key disarmed, so each key's
events split into independent *runs*: the arming events after one non-arming
event, ended by the next non-arming event (or the end of input). The run
number of an event is the count of non-arming events before it, a running sum
computed blockwise so hot keys stay parallel. The same blocks cut a run into
*pieces* (:func:`arming_pieces`). A run of one piece, nearly every one, is folded
by a built-in ``aggregate``.

A key that only ever fails has one run with all its events. All that a piece of
it needs from the earlier ones is the deadline that is open when it starts. So each
piece is first reduced to the deadline it would leave open for every one it could
be given, the deadlines are then handed on from piece to piece through
these short tables, and last each piece fires its timers. No array holds more than
one block of one key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_BLOCK_ROWS, running_sum
from tidemark.sources.tables import stored


def timer_alerts(df: DataFrame, key: str, order_cols: Sequence[str] | str, time_col: str, arms: Column, timeout_ms: int,
                 out_col: str = "alert_time", block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False) -> DataFrame:
    """One row per fired timer: ``key`` and ``out_col`` (the deadline).

    Events are ordered by ``order_cols`` (unique within a key); rows without a
    key are ignored. With ``dedup=True`` identical copies of input rows are
    dropped first. The pieces are written to the shared work folder, since runs
    of several pieces read them more than once.
    """
    pieces = stored(arming_pieces(df, key, order_cols, time_col, arms, block_rows, dedup), "timer-pieces")
    return piece_alerts(pieces, key, timeout_ms, out_col)


def arming_pieces(df: DataFrame, key: str, order_cols: Sequence[str] | str, time_col: str, arms: Column,
                  block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False) -> DataFrame:
    """Runs of arming events cut at blocks: key, run, piece, times (of its arming events, in order) and end_t.

    ``end_t`` is the time of the event that ends the run, if it lies in this
    piece. Pieces that neither arm a timer nor can end an earlier piece's are left out.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    # A key that cannot be null lets the grouping reuse the partitioning of the running sum.
    named = F.coalesce(F.col(key), F.lit("" if df.schema[key].dataType.typeName() == "string" else 0)
                       .cast(df.schema[key].dataType)).alias(key)
    events = (df.where(F.col(key).isNotNull())
              .select(named, *dict.fromkeys([*order_cols, time_col]), F.coalesce(arms, F.lit(False)).alias("__arms")))
    other = F.when(F.col("__arms"), F.lit(0)).otherwise(F.lit(1))
    # Non-arming events up to and including this one; minus its own gives "before".
    numbered = running_sum(events, key, order_cols, other, "__upto", block_rows=block_rows, dedup=dedup,
                           keep=("piece", "earlier"))
    arming = F.when(F.col("__arms") & F.col(time_col).isNotNull(),
                    F.struct(F.struct(*order_cols).alias("o"), F.col(time_col).cast("long").alias("t")))
    pieces = numbered.groupBy(key, "piece", (F.col("__upto") - other).alias("run"), "earlier").agg(
        F.array_sort(F.collect_list(arming)).alias("__armed"),
        F.max(F.when(~F.col("__arms"), F.col(time_col))).cast("long").alias("end_t"))
    ends_earlier = (F.col("run") == F.col("earlier")) & F.col("end_t").isNotNull()
    return (pieces.where((F.size("__armed") > 0) | ends_earlier)
            .select(key, "run", "piece", F.col("__armed.t").alias("times"), "end_t"))


def piece_alerts(pieces: DataFrame, key: str, timeout_ms: int, out_col: str = "alert_time") -> DataFrame:
    """The alerts of the runs that :func:`arming_pieces` describes.

    ``pieces`` is read several times, so store or cache it.
    """
    armed = F.size("times") > 0
    runs = pieces.groupBy(key, "run").agg(
        F.count_if(armed).alias("pieces"), F.first(F.when(armed, F.col("times")), ignorenulls=True).alias("times"),
        F.max("end_t").alias("end_t"))
    alerts = _short_runs(runs.where("pieces = 1"), key, timeout_ms, out_col)
    cut = runs.where("pieces > 1").select(key, "run", "end_t")
    if cut.isEmpty():
        return alerts
    return alerts.unionByName(_long_runs(pieces.where(armed), cut, key, timeout_ms, out_col))


def _short_runs(runs: DataFrame, key: str, timeout_ms: int, out_col: str) -> DataFrame:
    timeout = F.lit(timeout_ms).cast("long")
    init = F.struct(F.lit(None).cast("long").alias("d"), F.array().cast("array<long>").alias("fired"))

    def step(acc, t):
        d = acc["d"]
        fires = d.isNotNull() & (d <= t)
        return F.struct(
            F.when(d.isNull() | fires, t + timeout).otherwise(d).alias("d"),
            F.when(fires, F.concat(acc["fired"], F.array(d))).otherwise(acc["fired"]).alias("fired"),
        )

    folded = runs.select(key, "end_t", F.aggregate("times", init, step).alias("__acc"))
    last = F.col("__acc.d")
    # The run's last deadline fires unless the ending event comes before it.
    last_fires = F.col("end_t").isNull() | (last <= F.col("end_t"))
    alerts = F.when(last_fires, F.concat(F.col("__acc.fired"), F.array(last))).otherwise(F.col("__acc.fired"))
    return folded.select(key, F.explode(alerts).alias(out_col))


def highs(times: np.ndarray) -> np.ndarray:
    """The times later than all before them. No other event can find a timer expired that was still armed."""
    return np.unique(np.maximum.accumulate(times))


def open_deadlines(times: np.ndarray, timeout_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """What a piece leaves open, as steps: given a deadline up to ``upto[k]`` (and above the one before), ``left[k]``.

    A later deadline than all of ``upto`` stays open itself.
    """
    high = highs(times)
    at = np.searchsorted(high, high + timeout_ms)
    # From the event that arms a timer to the one that finds it expired, until none does.
    at = np.where(at < len(high), at, np.arange(len(high)))
    while (further := at[at]).tolist() != at.tolist():
        at = further
    left = high[at] + timeout_ms
    last = np.append(left[1:] != left[:-1], True)
    return high[last], left[last]


def fired_deadlines(times: np.ndarray, given: int | None, timeout_ms: int) -> list[int]:
    """The deadlines that expire within a piece that starts with the deadline ``given`` (None: no timer armed)."""
    high = highs(times)
    at = 0 if given is None else int(np.searchsorted(high, given))
    fired = [] if given is None or at == len(high) else [given]
    while at < len(high):
        deadline = int(high[at]) + timeout_ms
        at = int(np.searchsorted(high, deadline))
        if at < len(high):
            fired.append(deadline)
    return fired


def _long_runs(pieces: DataFrame, runs: DataFrame, key: str, timeout_ms: int, out_col: str) -> DataFrame:
    """Alerts of runs of several pieces; ``runs`` has their keys and end_t."""
    names = f"`{key}` {pieces.schema[key].dataType.simpleString()}, run long, piece long"
    parts = pieces.drop("end_t").join(runs, [key, "run"])

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps = [open_deadlines(t, timeout_ms) for t in batch["times"]]
            yield batch.drop(columns="times").assign(upto=[s[0] for s in steps], left=[s[1] for s in steps])

    def handed_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, deadline = None, None
        for batch in batches:
            given, left = [], []
            for name, number, upto, leaves in zip(batch[key], batch["run"], batch["upto"], batch["left"], strict=True):
                if run != (name, number):
                    run, deadline = (name, number), None
                given.append(deadline)
                at = 0 if deadline is None else int(np.searchsorted(upto, deadline))
                deadline = int(leaves[at]) if at < len(leaves) else deadline
                left.append(deadline)
            yield batch.drop(columns=["upto", "left"]).assign(
                given=pd.array(given, "Int64"), left=pd.array(left, "Int64"))

    def fired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alerts = [fired_deadlines(t, None if pd.isna(d) else int(d), timeout_ms)
                      for t, d in zip(batch["times"], batch["given"], strict=True)]
            yield pd.DataFrame({key: batch[key], out_col: alerts}).explode(out_col).dropna(subset=out_col)

    steps = parts.select(key, "run", "piece", "end_t", "times").mapInPandas(
        reduced, f"{names}, end_t long, upto array<long>, left array<long>")
    # One task reads the short tables of a run in order; it holds one of them at a time.
    deadlines = (steps.repartition(key, "run").sortWithinPartitions(key, "run", "piece")
                 .mapInPandas(handed_on, f"{names}, end_t long, given long, left long"))
    inside = parts.join(deadlines.select(key, "run", "piece", "given"), [key, "run", "piece"]).select(
        key, "times", "given").mapInPandas(fired, f"`{key}` {pieces.schema[key].dataType.simpleString()}, `{out_col}` long")
    last = deadlines.groupBy(key, "run").agg(F.max_by("left", "piece").alias(out_col), F.max("end_t").alias("end_t"))
    return inside.unionByName(last.where(F.col("end_t").isNull() | (F.col(out_col) <= F.col("end_t"))).select(key, out_col))
