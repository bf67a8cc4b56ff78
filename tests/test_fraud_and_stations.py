"""Circles, cloned numbers, restated reports and forecasts against SQL, brute force and a simpler forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import calls, fraud, logins, stations

from .duck import assert_same_rows, duck_rows

CASES = [
    (fraud.cloned_number_alerts, fraud.CLONED_NUMBER_ALERTS_SQL),
    (stations.station_daily_restatement, stations.STATION_DAILY_RESTATEMENT_SQL),
    (logins.guessed_password_alerts, logins.GUESSED_PASSWORD_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_cloned_numbers_with_small_blocks(spark, odd_dir):
    assert_same_rows(fraud.cloned_number_alerts(spark, odd_dir, block_ms=1_000), fraud.CLONED_NUMBER_ALERTS_SQL, odd_dir)


def circles(pairs):
    """Circles by repeated search, one number at a time."""
    made = {(a, b) for a, b in pairs if a != b}
    near = {}
    for a, b in made:
        if (b, a) in made:
            near.setdefault(a, set()).add(b)
    out, left = [], set(near)
    while left:
        found, ahead = set(), [next(iter(left))]
        while ahead:
            if (n := ahead.pop()) not in found:
                found.add(n)
                ahead += near[n]
        left -= found
        out += [(n, min(found), len(found), len(near[n])) for n in found]
    return sorted(out)


def test_circles_of_stored_calls(spark, sf_dir):
    _, rows = duck_rows("SELECT DISTINCT call_out, call_in FROM station_log WHERE call_type = 'success' AND call_in IS NOT NULL", sf_dir)
    want = circles([(r["call_out"], r["call_in"]) for r in rows])
    assert want and sorted(map(tuple, fraud.contact_circles(spark, sf_dir).collect())) == want


def test_circles_of_a_chain_and_a_hub(spark):
    # 1,000 numbers in an order unlike that of their digits, and one number in contact with 300.
    chain = [f"1{k * 7919 % 1000:010}" for k in range(1000)]
    both = list(zip(chain, chain[1:])) + [("2", f"2{k}") for k in range(300)]
    pairs = both + [(b, a) for a, b in both] + [("2", chain[5]), ("3", "3"), ("é", "z"), ("z", "é")]
    got = fraud.circles_of(spark.createDataFrame(pairs, "call_out string, call_in string"))
    assert sorted(map(tuple, got.collect())) == circles(pairs)
    assert fraud.circles_of(got.select(F.col("number").alias("call_out"), F.col("circle").alias("call_in")).where("false")).count() == 0


def test_repeated_load_changes_nothing_and_the_last_version_is_the_report(spark, sf_dir, scratch):
    report = stations.DailyStationReport(f"{scratch}/report")
    schema = "sid string, call_type string, call_time long, duration long"
    day = stations.MS_PER_DAY
    loads = [[("a", "success", 10, 5), ("a", "fail", 20, 1)], [("a", "success", 30, None), ("b", "success", day, 7)], [("a", "success", 5, 2)]]
    for number in (0, 1, 1, 2, 1):
        report.load(spark.createDataFrame(loads[number], schema), dt.date(1970, 1, 1 + number))
    got = sorted((r.sid, r.day.day, r.load_day.day, r.version, r.calls, r.talk_seconds) for r in report.history(spark).collect())
    assert got == [("a", 1, 1, 1, 2, 5), ("a", 1, 2, 2, 3, 5), ("a", 1, 3, 3, 4, 7), ("b", 2, 2, 1, 1, 7)]
    last = stations.station_daily_restatement(spark, sf_dir).groupBy("sid", "day").agg(
        F.max_by("calls", "version").alias("calls"), F.max_by("talk_seconds", "version").alias("talk"))
    _, summary = duck_rows(calls.STATION_DAILY_SUMMARY_SQL, sf_dir)
    talk = next(c for c in summary[0] if "talk" in c)
    assert {(r.sid, r.day): r.talk for r in last.collect()} == {(r["sid"], r["day"]): r[talk] for r in summary}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_day_before(spark, data_root, folder):
    rows = stations.station_load_forecast(spark, f"{data_root}/{folder}").collect()
    _, before = duck_rows("""
        SELECT sid, epoch_ms(date_trunc('hour', arrival_time)) + 86400000 AS h, count(DISTINCT seq) AS n
        FROM station_log GROUP BY 1, 2""", f"{data_root}/{folder}")
    repeated = {(r["sid"], r["h"]): r["n"] for r in before}
    assert len({(r.sid, r.hour_start) for r in rows}) == len(rows) == 24 * len({r.sid for r in rows})
    naive = sum((repeated.get((r.sid, r.hour_start), 0) - r.actual_calls) ** 2 for r in rows)
    assert min(r.forecast_calls for r in rows) >= 0
    assert sum((r.forecast_calls - r.actual_calls) ** 2 for r in rows) < 0.7 * naive


def test_forecast_does_not_see_the_target_day(spark):
    day = stations.MS_PER_DAY
    past = [("a", d * day + h * stations.HOUR_MS, 10 * (h == 9)) for d in range(5) for h in (9, 15)] + [("b", 4 * day, 1)]
    schema = "sid string, hour_start long, calls long"

    def forecast(target_calls):
        hours = spark.createDataFrame(past + target_calls, schema)
        return {(r.sid, r.hour_start): r.forecast_calls for r in stations.hourly_forecast(hours, 5 * day).collect()}

    assert forecast([]) == forecast([("a", 5 * day, 900), ("new", 5 * day, 5)])
    assert len(forecast([])) == 48 and forecast([])["a", 5 * day + 9 * stations.HOUR_MS] > 9
