"""Stateful streaming operators: late side outputs, live pattern detection and timers.

Each operator is a function from a streaming DataFrame to a streaming
DataFrame. Custom state uses ``applyInPandasWithState``: Spark shuffles the
rows by key, keeps each key's state in the checkpointed state store, and calls
the function once per key and micro-batch with that key's new rows. Where keys are
many and have few rows each, they are grouped by hash bucket instead.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.dedup import one_per_key


_BUCKETS = 1024


def _in_buckets(rows: DataFrame, key: str) -> GroupedData:
    """``rows`` by hash bucket of ``key``: one call of a Python function then serves many keys, far cheaper than a call each."""
    return rows.withColumn("bucket", F.pmod(F.hash(key), F.lit(_BUCKETS))).groupBy("bucket")


# --- allowed lateness ---------------------------------------------------------


def event_time(df: DataFrame, ms_col: str, delay_ms: int, out_col: str = "event_time") -> DataFrame:
    """Declare ``ms_col`` (epoch ms) as event time with a watermark ``delay_ms`` behind."""
    return (df.where(F.col(ms_col).isNotNull())
            .withColumn(out_col, F.timestamp_millis(ms_col))
            .withWatermark(out_col, f"{delay_ms} milliseconds"))


_LATE_KINDS = ("count", "late")
_ROWS_OUT = 10_000


def _summed_windows(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows in ``parts``, ascending, and the sum of their counts."""
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts, place = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)
    return starts, np.bincount(place, np.concatenate([n for _, n in parts]), len(starts)).astype(np.int64)


def late_windows_stream(calls: DataFrame, key: str, time_col: str, delay_ms: int, lateness_ms: int,
                        size_ms: int, slide_ms: int, record_cols: list[str], dedup_col: str | None = "seq") -> DataFrame:
    """Window counts with allowed lateness and the late side output, from one stateful pass.

    The watermark is the highest event time of earlier micro-batches minus
    ``delay_ms``. Each (row, window) pair of the batch is classified against it
    as in :mod:`tidemark.operators.lateness`: a pair whose window ended at
    least ``lateness_ms`` before the watermark is expired; every other pair
    adds one to its window, and the window's new count is emitted (a late
    refire when the window had already closed). A row whose windows have all
    expired goes to the side output. Rows come out tagged ``kind`` = ``count``
    (key, window_start, window_end, cnt) or ``late`` (``record_cols``).

    State per key holds the counts of its open windows; windows are dropped
    once expired, so an idle key keeps only its last open windows. A key's rows are
    taken piece by piece and its windows held as plain arrays, so memory follows the
    windows, a few bytes each, and not the rows. Copies of
    a row (same ``dedup_col``) count once, in whichever batches they come.
    """
    timed = event_time(one_per_key(calls, dedup_col, as_ranges=False) if dedup_col else calls, time_col, delay_ms)
    fields = {f.name: f.dataType.simpleString() for f in calls.schema.fields}
    rec = [c for c in record_cols if c not in (key, time_col)]
    out_schema = (f"kind string, {key} {fields[key]}, window_start bigint, window_end bigint, cnt bigint, "
                  f"{time_col} bigint, " + ", ".join(f"{c} {fields[c]}" for c in rec))
    columns = ["kind", key, "window_start", "window_end", "cnt", time_col, *rec]
    per_row = -(-size_ms // slide_ms)

    def step(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = tuple(np.array(v, np.int64) for v in (state.get if state.exists else ((), ())))
        raw_wm = state.getCurrentWatermarkMs()
        wm = raw_wm if raw_wm > 0 else None
        found = [_summed_windows([])]
        for rows in pdfs:
            t = rows[time_col].astype("int64").to_numpy()
            last = t - np.mod(t, slide_ms)
            for j in range(per_row):
                start = last - j * slide_ms
                inside = start + size_ms > t
                alive = inside if wm is None else inside & (start + size_ms - 1 + lateness_ms > wm)
                found.append(np.unique(start[alive], return_counts=True))
            if sum(len(starts) for starts, _ in found[1:]) > max(_ROWS_OUT, len(found[0][0])):
                found = [_summed_windows(found)]
            if wm is not None:
                late = rows[last + size_ms - 1 + lateness_ms <= wm]
                if len(late):
                    yield late[[key, time_col, *rec]].assign(kind="late").reindex(columns=columns)
        changed = _summed_windows(found)[0]
        starts, counts = _summed_windows([held, *found])
        for at in range(0, len(changed), _ROWS_OUT):
            some = changed[at:at + _ROWS_OUT]
            yield pd.DataFrame({"kind": "count", key: k[0], "window_start": some, "window_end": some + size_ms,
                                "cnt": counts[np.searchsorted(starts, some)]}).reindex(columns=columns)
        if wm is not None:
            still = starts + size_ms - 1 + lateness_ms > wm
            starts, counts = starts[still], counts[still]
        if len(starts):
            state.update((starts.tolist(), counts.tolist()))
        else:
            state.remove()

    return timed.select(key, time_col, *rec, "event_time").groupBy(key).applyInPandasWithState(
        step, out_schema, "starts array<bigint>, counts array<bigint>", "append", GroupStateTimeout.NoTimeout)


# --- adjacent failures ---------------------------------------------------------------

_TRIPLE_SCHEMA = ("user_name string, first_seq bigint, second_seq bigint, third_seq bigint, "
                  "first_time bigint, second_time bigint, third_time bigint")


def triple_failure_stream(logins: DataFrame, within_ms: int = 20_000, delay_ms: int = 3_000,
                          failure: str = "type_1") -> DataFrame:
    """Three adjacent failed logins of a user within ``within_ms``, detected live.

    Events are buffered until the watermark passes them, then released per user
    in (event time, seq) order; a user's last two released events are kept, so
    matches across micro-batches are found. Users share state in hash buckets. Events behind the watermark on
    arrival are dropped, as Spark drops late rows.
    """
    timed = event_time(logins.select("user_name", "seq", "event_time", "event_type"), "event_time", delay_ms, "__et")
    rows = timed.select("user_name", "seq", "__et", F.col("event_time").alias("t"),
                        F.coalesce(F.col("event_type") == F.lit(failure), F.lit(False)).alias("hit"))
    fields = {"user_name": "object", "t": "int64", "seq": "int64", "hit": "bool"}
    state_schema = "users array<string>, times array<bigint>, seqs array<bigint>, hits array<boolean>, last_wm bigint"

    def detect(_key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *kept, last_wm = state.get if state.exists else ([], [], [], [], -1)
        kept = pd.DataFrame({c: pd.Series(list(v), dtype=kind) for (c, kind), v in zip(fields.items(), kept, strict=True)})
        # Rows at or behind the watermark already released are too late to order.
        new = [p.loc[p["t"] > last_wm, list(fields)].astype(fields) for p in pdfs if len(p)]
        wm = max(state.getCurrentWatermarkMs(), last_wm)
        rows = pd.concat([kept, *new], ignore_index=True).sort_values(["user_name", "t", "seq"], kind="stable")
        released, pending = rows[rows["t"] < wm], rows[rows["t"] >= wm]
        users, times, hits = (released[c].to_numpy() for c in ("user_name", "t", "hit"))
        # At most two rows of a user come from earlier batches, so the third row of a match is always new.
        same = users[2:] == users[:-2]
        third = 2 + np.flatnonzero(same & hits[2:] & hits[1:-1] & hits[:-2] & (times[2:] - times[:-2] < within_ms))
        last_two = np.ones(len(released), bool)
        last_two[:-2] = ~same
        kept = pd.concat([released[last_two & (times + within_ms > wm)], pending], ignore_index=True)
        if len(kept):
            state.update((*[kept[c].tolist() for c in fields], int(wm)))
            wake = int(pending["t"].min()) if len(pending) else int(kept["t"].max()) + within_ms
            state.setTimeoutTimestamp(max(wake, wm + 1))
        elif state.exists:
            state.remove()
        if len(third):
            parts = {"first": released.iloc[third - 2], "second": released.iloc[third - 1], "third": released.iloc[third]}
            yield pd.DataFrame({"user_name": users[third],
                                **{f"{p}_seq": part["seq"].to_numpy() for p, part in parts.items()},
                                **{f"{p}_time": part["t"].to_numpy() for p, part in parts.items()}})

    return _in_buckets(rows, "user_name").applyInPandasWithState(
        detect, _TRIPLE_SCHEMA, state_schema, "append", GroupStateTimeout.EventTimeTimeout)


# --- wall-clock timers ---------------------------------------------------------------------


def live_failure_alerts(calls: DataFrame, timeout_ms: int = 5_000, fail: str = "fail") -> DataFrame:
    """Per callee, an alert ``timeout_ms`` of wall-clock time after a failure that nothing cancelled.

    A failure arms a processing-time timeout when none is armed; any other call
    type cancels it; the timeout fires even if the callee sees no further calls,
    as long as the query keeps triggering. Callees share state in hash buckets.
    """
    rows = calls.where(F.col("call_in").isNotNull()).select("call_in", "seq", "call_type")

    def track(_key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        callees, deadlines = state.get if state.exists else ([], [])
        armed = pd.Series(list(deadlines), index=pd.Index(list(callees), dtype="object"), dtype="int64")
        now = int(time.time() * 1000)
        # Timeouts that ran out before these calls take precedence over them. The engine's signal may come a moment early.
        due = armed <= (max(now, armed.min()) if state.hasTimedOut and len(armed) else now)
        if due.any():
            yield pd.DataFrame({"call_in": armed.index[due], "alert_time": armed[due].to_numpy()})
            armed = armed[~due]
        seen = []
        for pdf in pdfs:
            if len(pdf):
                pdf = pdf.assign(failed=(pdf["call_type"] == fail).astype(bool)).sort_values("seq")
                seen.append(pdf.groupby("call_in").agg(seq=("seq", "last"), last=("failed", "last"), all=("failed", "all")))
        if seen:
            calls = pd.concat(seen).sort_values("seq").groupby(level=0).agg({"last": "last", "all": "all"})
            armed = armed[~armed.index.isin(calls.index[~calls["all"]])]
            fresh = calls.index[calls["last"]].difference(armed.index)
            armed = pd.concat([armed, pd.Series(now + timeout_ms, index=fresh, dtype="int64")])
        if len(armed):
            state.update((armed.index.tolist(), armed.tolist()))
            state.setTimeoutDuration(max(1, int(armed.min()) - now))
        elif state.exists:
            state.remove()

    return _in_buckets(rows, "call_in").applyInPandasWithState(
        track, "call_in string, alert_time bigint", "callees array<string>, deadlines array<bigint>", "append",
        GroupStateTimeout.ProcessingTimeTimeout)
