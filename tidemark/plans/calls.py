"""Call-log jobs over the ``station_log`` table (one row per call, stored at least once).

Every job takes the session and the folder holding the tables and returns the
result DataFrame. Jobs that need one row per call first collapse repeated
deliveries by ``seq``; that shuffle is keyed by the ingest offset, so it is
even however skewed stations and numbers are, and it is followed by partial
aggregation before any shuffle on a business key.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.records import record_line, text_or_null
from tidemark.functions.timecols import epoch_ms, utc_day
from tidemark.operators import enrich, lateness, routing, sequences, sketches, timers, windows
from tidemark.operators.aggregates import count_accumulator, window_aggregate
from tidemark.operators.ordered import DEFAULT_BLOCK_ROWS, running_sum
from tidemark.sources.csv_table import register_view
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

CALL_COLUMNS = ["seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration"]
SUCCESS = "success"
FAIL = "fail"
BUSY = "busy"

# Labels of the call summary line: the number and the end-time parts.
SUMMARY_NUMBER_LABEL = "号码:"
SUMMARY_END_LABEL = "结束时间"


def station_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored call log, copies included."""
    return read_table(spark, data_dir, "station_log")


def calls(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per call: repeated deliveries (same ``seq``) collapsed.

    Copies of a call are identical, so the projection to ``columns`` (plus
    ``seq``) is de-duplicated as whole rows: a hash aggregate that combines
    copies on each task before one shuffle of just those columns.
    """
    log = station_log(spark, data_dir)
    if columns:
        log = log.select("seq", *[c for c in columns if c != "seq"])
    return log.distinct()


def _successes(df: DataFrame) -> DataFrame:
    return df.where(F.col("call_type") == F.lit(SUCCESS))


# --- building blocks -----------------------------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call, the fields a keyed job starts from: station and duration, and station with a constant 1."""
    return calls(spark, data_dir, ["sid", "duration"]).select("seq", "sid", "duration", F.lit(1).alias("one"))


PROJECT_COLUMNS_SQL = """
SELECT DISTINCT ON (seq) seq, sid, duration, 1 AS one FROM station_log
"""


def filter_call_type(spark: SparkSession, data_dir: str, call_type: str = SUCCESS) -> DataFrame:
    """Calls whose type is exactly ``call_type`` (case and spaces matter)."""
    return calls(spark, data_dir, CALL_COLUMNS).where(F.col("call_type") == F.lit(call_type))


FILTER_CALL_TYPE_SQL = """
SELECT DISTINCT ON (seq) seq, sid, call_out, call_in, call_type, call_time, duration FROM station_log
WHERE call_type = 'success'
"""


# --- daily reports -----------------------------------------------------------

def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day of event time: calls by outcome and successful talk time."""
    df = calls(spark, data_dir, ["sid", "call_type", "call_time", "duration"]) \
        .where(F.col("call_time").isNotNull())

    def typed(t):
        return F.count(F.when(F.col("call_type") == F.lit(t), F.lit(1)))

    return (df.withColumn("day", utc_day("call_time"))
            .groupBy("sid", "day")
            .agg(F.count(F.lit(1)).alias("calls"), typed(SUCCESS).alias("success"),
                 typed(FAIL).alias("fail"), typed(BUSY).alias("busy"),
                 F.coalesce(F.sum(F.when(F.col("call_type") == F.lit(SUCCESS), F.col("duration"))),
                            F.lit(0)).cast("long").alias("talk_seconds")))


STATION_DAILY_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log)
SELECT sid, DATE '1970-01-01' + CAST(floor(call_time / 86400000) AS INTEGER) AS day,
       count(*) AS calls,
       count(*) FILTER (WHERE call_type = 'success') AS success,
       count(*) FILTER (WHERE call_type = 'fail') AS fail,
       count(*) FILTER (WHERE call_type = 'busy') AS busy,
       CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT) AS talk_seconds
FROM c WHERE call_time IS NOT NULL GROUP BY 1, 2
"""


def top_stations_by_talk_time(spark: SparkSession, data_dir: str, top: int = 10, buckets: int = 64) -> DataFrame:
    """The ``top`` stations by successful talk time on each UTC day (ties by sid).

    Ranked in two steps so no task holds a whole day: the top rows within
    each hash bucket of stations, then the top of those per day. Every row of
    a day's top is in its bucket's top, so the result is exact.
    """
    daily = station_daily_summary(spark, data_dir).select("day", "sid", "talk_seconds")
    order = [F.col("talk_seconds").desc(), F.col("sid")]
    in_bucket = Window.partitionBy("day", "__b").orderBy(*order)
    shortlist = (daily.withColumn("__b", F.pmod(F.xxhash64("sid"), F.lit(buckets)))
                 .withColumn("__r", F.row_number().over(in_bucket))
                 .where(F.col("__r") <= top))
    per_day = Window.partitionBy("day").orderBy(*order)
    return (shortlist.withColumn("rank", F.row_number().over(per_day).cast("int"))
            .where(F.col("rank") <= top)
            .select("day", "rank", "sid", "talk_seconds"))


TOP_STATIONS_BY_TALK_TIME_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_time IS NOT NULL),
d AS (SELECT DATE '1970-01-01' + CAST(floor(call_time / 86400000) AS INTEGER) AS day, sid,
             CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT) AS talk_seconds
      FROM c GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY talk_seconds DESC, sid) AS INTEGER) AS rank,
             sid, talk_seconds FROM d)
SELECT * FROM r WHERE rank <= 10
"""


def station_hourly_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls and talk time per station in one-hour event-time windows."""
    df = _successes(calls(spark, data_dir, ["sid", "call_type", "call_time", "duration"]))
    return (windows.assign_windows(df, "call_time", 3_600_000)
            .groupBy("sid", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("talk_seconds")))


STATION_HOURLY_TALK_TIME_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log)
SELECT sid, call_time - (call_time % 3600000 + 3600000) % 3600000 AS window_start,
       call_time - (call_time % 3600000 + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS calls, CAST(coalesce(sum(duration), 0) AS BIGINT) AS talk_seconds
FROM c WHERE call_type = 'success' AND call_time IS NOT NULL GROUP BY 1, 2, 3
"""


# --- directory ----------------------------------------------------------------

def phone_book_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per listed number: the smallest non-null name, or null."""
    return enrich.resolve_directory(read_table(spark, data_dir, "phone_book"))


PHONE_BOOK_RESOLVE_SQL = """
SELECT phone_num, min(name) AS name FROM phone_book GROUP BY phone_num
"""


def call_name_enrichment(spark: SparkSession, data_dir: str, directory: DataFrame | None = None) -> DataFrame:
    """Successful calls with listed caller and callee numbers replaced by names.

    ``directory`` may come from a database (:func:`tidemark.sources.jdbc.read_directory`);
    by default the stored ``phone_book`` table is used.
    """
    directory = directory if directory is not None else read_table(spark, data_dir, "phone_book")
    resolved = enrich.resolve_directory(directory)
    facts = _successes(calls(spark, data_dir, CALL_COLUMNS))
    return enrich.replace_with_lookup(facts, ["call_out", "call_in"], resolved).select(*CALL_COLUMNS)


CALL_NAME_ENRICHMENT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_type = 'success'),
p AS (SELECT phone_num, min(name) AS name FROM phone_book GROUP BY phone_num)
SELECT c.seq, c.sid,
       CASE WHEN po.phone_num IS NOT NULL THEN po.name ELSE c.call_out END AS call_out,
       CASE WHEN pi.phone_num IS NOT NULL THEN pi.name ELSE c.call_in END AS call_in,
       c.call_type, c.call_time, c.duration
FROM c LEFT JOIN p po ON c.call_out = po.phone_num LEFT JOIN p pi ON c.call_in = pi.phone_num
"""


def directory_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers in successful calls that the directory does not list, with their call counts."""
    facts = _successes(calls(spark, data_dir, ["call_type", "call_out", "call_in"]))
    return enrich.unlisted_numbers(facts, ["call_out", "call_in"], read_table(spark, data_dir, "phone_book"))


DIRECTORY_MISS_REPORT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_type = 'success'),
n AS (SELECT seq, call_out AS number FROM c WHERE call_out IS NOT NULL
      UNION SELECT seq, call_in FROM c WHERE call_in IS NOT NULL)
SELECT number, count(*) AS calls FROM n
WHERE number NOT IN (SELECT phone_num FROM phone_book) GROUP BY number
"""


# --- per-row forms ----------------------------------------------------------------

def call_summary_lines(spark: SparkSession, data_dir: str, number_label: str = SUMMARY_NUMBER_LABEL,
                       end_label: str = SUMMARY_END_LABEL) -> DataFrame:
    """A summary line per successful call plus its real end time.

    The line joins the labels, station, numbers, time and duration as text
    with no separators; ``end_time`` adds the duration to the call time.
    """
    df = _successes(calls(spark, data_dir, CALL_COLUMNS))
    summary = F.concat(F.lit(number_label), text_or_null("sid"), text_or_null("call_out"), text_or_null("call_in"),
                       F.lit(end_label), text_or_null("call_time"), text_or_null("duration"))
    return df.select("seq", summary.alias("summary"),
                     (F.col("call_time") + F.col("duration") * F.lit(1000)).alias("end_time"))


CALL_SUMMARY_LINES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_type = 'success')
SELECT seq, '号码:' || coalesce(sid, 'null') || coalesce(call_out, 'null') || coalesce(call_in, 'null')
       || '结束时间' || coalesce(CAST(call_time AS VARCHAR), 'null') || coalesce(CAST(duration AS VARCHAR), 'null') AS summary,
       call_time + duration * 1000 AS end_time
FROM c
"""


def record_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call as an export line in the record's text form."""
    return calls(spark, data_dir, CALL_COLUMNS).select("seq", record_line().alias("line"))


RECORD_EXPORT_LINES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log)
SELECT seq, 'StationLog(' || coalesce(sid, 'null') || ',' || coalesce(call_out, 'null') || ','
       || coalesce(call_in, 'null') || ',' || coalesce(call_type, 'null') || ','
       || coalesce(CAST(call_time AS VARCHAR), 'null') || ',' || coalesce(CAST(duration AS VARCHAR), 'null') || ')' AS line
FROM c
"""


def fail_call_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call goes to the folder of output ``main`` and a copy of each failed one to that of ``side``, in one pass."""
    routed = routing.route_outputs(calls(spark, data_dir, CALL_COLUMNS),
                                   {"main": F.lit(True), "side": F.col("call_type") == F.lit(FAIL)})
    outputs = f"{new_work_dir(spark, 'call_outputs')}/outputs"
    routed.write.partitionBy("output").parquet(outputs)
    return spark.read.schema(routed.schema).parquet(outputs).select(routed.columns)


FAIL_CALL_SIDE_OUTPUT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, sid, call_out, call_in, call_type, call_time, duration FROM station_log)
SELECT 'main' AS output, * FROM c
UNION ALL SELECT 'side' AS output, * FROM c WHERE call_type = 'fail'
"""


def duration_split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call tagged ``>5`` or ``<=5`` by duration; a null duration gets no tag."""
    tagged = routing.tag_branches(calls(spark, data_dir, ["duration"]),
                                  {">5": F.col("duration") > 5, "<=5": F.col("duration") <= 5})
    return tagged.select("seq", F.explode("tags").alias("tag"))


DURATION_SPLIT_SELECT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log)
SELECT seq, CASE WHEN duration > 5 THEN '>5' ELSE '<=5' END AS tag FROM c WHERE duration IS NOT NULL
"""


def table_filter_append(spark: SparkSession, data_dir: str, condition: str = "duration > 4") -> DataFrame:
    """Calls passing a filter expression; a null result fails the filter."""
    return calls(spark, data_dir).where(F.expr(condition))


TABLE_FILTER_APPEND_SQL = """
SELECT DISTINCT ON (seq) * FROM station_log WHERE duration > 4
"""


def sql_select_all(spark: SparkSession, data_dir: str, view: str = "station_log_stream") -> DataFrame:
    """Register the call log under a name and select every row and column by SQL."""
    register_view(station_log(spark, data_dir), view)
    return spark.sql(f"SELECT * FROM {view}")


SQL_SELECT_ALL_SQL = """
SELECT * FROM station_log
"""


# --- running and windowed aggregates ----------------------------------------------

def station_talk_time_running(spark: SparkSession, data_dir: str,
                              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per station in arrival order, the running successful talk time after each successful call."""
    df = _successes(station_log(spark, data_dir).select("seq", "sid", "call_type", "duration")).drop("call_type")
    return running_sum(df, "sid", "seq", "duration", "total_duration",
                       block_rows=block_rows, dedup=True).select("seq", "sid", "total_duration")


STATION_TALK_TIME_RUNNING_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_type = 'success')
SELECT seq, sid, CAST(sum(coalesce(duration, 0)) OVER (PARTITION BY sid ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_duration FROM c
"""


def station_count_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per station (every type); the final state of the upsert stream."""
    return calls(spark, data_dir, ["sid"]).groupBy("sid").agg(F.count(F.lit(1)).alias("cnt"))


STATION_COUNT_UPSERT_SQL = """
SELECT sid, count(DISTINCT seq) AS cnt FROM station_log GROUP BY sid
"""


def _arrival(df: DataFrame) -> DataFrame:
    return df.withColumn("t", epoch_ms("arrival_time"))


def tumbling_count(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Calls per station in tumbling windows of arrival time."""
    df = _arrival(calls(spark, data_dir, ["sid", "arrival_time"]))
    return windows.window_count(df, ["sid"], "t", size_ms).select("sid", "window_start", "window_end", "cnt")


TUMBLING_COUNT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) sid, epoch_us(arrival_time) // 1000 AS t FROM station_log)
SELECT sid, t - t % 5000 AS window_start, t - t % 5000 + 5000 AS window_end, count(*) AS cnt
FROM c GROUP BY 1, 2, 3
"""


def window_size(rows: Column) -> Column:
    return F.size(rows).cast("long")


def tumbling_process_window(spark: SparkSession, data_dir: str, size_ms: int = 5_000,
                            window_function: Callable[[Column], Column] = window_size) -> DataFrame:
    """Hand all calls of each station's arrival-time window to a function; by default it counts them.

    ``window_function`` receives the window's calls as an array of call structs
    and returns the value stored as ``n``.
    """
    df = _arrival(calls(spark, data_dir, [*CALL_COLUMNS, "arrival_time"])).drop("arrival_time")
    row = F.struct(*CALL_COLUMNS)
    return windows.array_windows(df, ["sid"], "t", size_ms, None, row, window_function, "n")


TUMBLING_PROCESS_WINDOW_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) sid, epoch_us(arrival_time) // 1000 AS t FROM station_log)
SELECT sid, t - t % 5000 AS window_start, t - t % 5000 + 5000 AS window_end, count(*) AS n
FROM c GROUP BY 1, 2, 3
"""


def sliding_count(spark: SparkSession, data_dir: str, size_ms: int = 5_000, slide_ms: int = 3_000) -> DataFrame:
    """Calls per station over sliding arrival-time windows, with a mergeable count accumulator."""
    df = _arrival(calls(spark, data_dir, ["sid", "arrival_time"]))
    return window_aggregate(df, ["sid"], "t", size_ms, slide_ms, count_accumulator("cnt")) \
        .select("sid", "window_start", "window_end", "cnt")


SLIDING_COUNT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) sid, epoch_us(arrival_time) // 1000 AS t FROM station_log),
w AS (SELECT sid, t, t - t % 3000 AS s FROM c UNION ALL
      SELECT sid, t, t - t % 3000 - 3000 FROM c WHERE t - (t - t % 3000 - 3000) < 5000)
SELECT sid, s AS window_start, s + 5000 AS window_end, count(*) AS cnt FROM w GROUP BY 1, 2, 3
"""


LONGEST_CALL_RECORD = ["seq", "call_out", "call_in", "call_type", "call_time", "duration"]


def longest_call_sliding_window(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                                slide_ms: int = 5_000) -> DataFrame:
    """The longest successful call per station and sliding event-time window; later arrival wins ties."""
    # A maximum is not changed by copies of a call, so no de-duplication is needed.
    df = (_successes(station_log(spark, data_dir).select("sid", *LONGEST_CALL_RECORD))
          .where(F.col("call_time").isNotNull() & F.col("duration").isNotNull()))
    return windows.window_max_record(df, ["sid"], "call_time", size_ms, slide_ms,
                                     ["duration", "seq"], LONGEST_CALL_RECORD) \
        .select("sid", "window_start", "window_end", *LONGEST_CALL_RECORD)


LONGEST_CALL_SLIDING_WINDOW_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log
           WHERE call_type = 'success' AND call_time IS NOT NULL AND duration IS NOT NULL),
w AS (SELECT *, call_time - ((call_time % 5000) + 5000) % 5000 AS s FROM c
      UNION ALL SELECT *, call_time - ((call_time % 5000) + 5000) % 5000 - 5000 FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY sid, s ORDER BY duration DESC, seq DESC) AS rn FROM w)
SELECT sid, s AS window_start, s + 10000 AS window_end, seq, call_out, call_in, call_type, call_time, duration
FROM r WHERE rn = 1
"""


def longest_call_sliding_window_delayed(spark: SparkSession, data_dir: str, delay_ms: int = 3_000,
                                        size_ms: int = 10_000, slide_ms: int = 5_000,
                                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Longest successful call per station and window under a bounded-delay watermark.

    The watermark comes from every call (any type) before filtering, as a stream
    assigns event time before its filters; a call is dropped from a window that
    had already closed when it arrived.
    """
    # Copies of a call get the same watermark (the frame stops below their seq)
    # and cannot change a maximum, so the rows are used without de-duplication.
    timed = station_log(spark, data_dir).select("sid", *LONGEST_CALL_RECORD).where(F.col("call_time").isNotNull())
    marked = lateness.with_watermark_column(timed, "seq", "call_time", delay_ms, "__wm", block_rows)
    kept = lateness.drop_closed_windows(
        windows.assign_windows(_successes(marked).where(F.col("duration").isNotNull()), "call_time", size_ms, slide_ms),
        "__wm")
    best = F.max(F.struct("duration", "seq", "call_out", "call_in", "call_type", "call_time")).alias("__best")
    return (kept.groupBy("sid", "window_start", "window_end").agg(best)
            .select("sid", "window_start", "window_end", *[F.col(f"__best.{c}").alias(c) for c in LONGEST_CALL_RECORD]))


LONGEST_CALL_SLIDING_WINDOW_DELAYED_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_time IS NOT NULL),
m AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm FROM c),
w AS (SELECT *, call_time - ((call_time % 5000) + 5000) % 5000 AS s FROM m
      UNION ALL SELECT *, call_time - ((call_time % 5000) + 5000) % 5000 - 5000 FROM m),
k AS (SELECT * FROM w WHERE call_type = 'success' AND duration IS NOT NULL AND (wm IS NULL OR s + 10000 - 1 > wm)),
r AS (SELECT *, row_number() OVER (PARTITION BY sid, s ORDER BY duration DESC, seq DESC) AS rn FROM k)
SELECT sid, s AS window_start, s + 10000 AS window_end, seq, call_out, call_in, call_type, call_time, duration
FROM r WHERE rn = 1
"""


def window_allowed_lateness(spark: SparkSession, data_dir: str, delay_ms: int = 2_000, lateness_ms: int = 5_000,
                            size_ms: int = 10_000, slide_ms: int = 5_000,
                            block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Final calls per station and sliding event-time window, counting late refires, not expired rows."""
    return lateness.late_window_counts(station_log(spark, data_dir), ["sid"], "seq", "call_time", delay_ms,
                                       size_ms, slide_ms, lateness_ms, block_rows, dedup=True) \
        .select("sid", "window_start", "window_end", "cnt")


WINDOW_ALLOWED_LATENESS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_time IS NOT NULL),
m AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM c),
w AS (SELECT *, call_time - ((call_time % 5000) + 5000) % 5000 AS s FROM m
      UNION ALL SELECT *, call_time - ((call_time % 5000) + 5000) % 5000 - 5000 FROM m)
SELECT sid, s AS window_start, s + 10000 AS window_end, count(*) AS cnt FROM w
WHERE wm IS NULL OR s + 10000 - 1 + 5000 > wm GROUP BY 1, 2, 3
"""


def window_lateness_pairs(spark: SparkSession, data_dir: str, delay_ms: int = 2_000, lateness_ms: int = 5_000,
                          size_ms: int = 10_000, slide_ms: int = 5_000,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every (call, sliding window) pair with the watermark it met and its class.

    The class is ``on_time``, ``refire`` (the window had fired and fires again)
    or ``expired`` (the window was purged); it explains the allowed-lateness
    counts and the late side output row by row.
    """
    df = station_log(spark, data_dir).select("seq", "sid", "call_time")
    return lateness.classified_pairs(df, "seq", "call_time", delay_ms, size_ms, slide_ms, lateness_ms,
                                     block_rows, dedup=True) \
        .select("seq", "sid", "call_time", "window_start", "window_end", "watermark", "pair_class")


WINDOW_LATENESS_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_time IS NOT NULL),
m AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM c),
w AS (SELECT *, call_time - ((call_time % 5000) + 5000) % 5000 AS s FROM m
      UNION ALL SELECT *, call_time - ((call_time % 5000) + 5000) % 5000 - 5000 FROM m)
SELECT seq, sid, call_time, s AS window_start, s + 10000 AS window_end, wm AS watermark,
       CASE WHEN wm IS NULL OR s + 10000 - 1 > wm THEN 'on_time'
            WHEN s + 10000 - 1 + 5000 <= wm THEN 'expired' ELSE 'refire' END AS pair_class
FROM w
"""


def late_data_side_output(spark: SparkSession, data_dir: str, delay_ms: int = 2_000, lateness_ms: int = 5_000,
                          size_ms: int = 10_000, slide_ms: int = 5_000,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Calls that arrived after every one of their windows had expired."""
    return lateness.fully_expired_rows(station_log(spark, data_dir).select(*CALL_COLUMNS), "seq", "call_time",
                                       delay_ms, size_ms, slide_ms, lateness_ms, block_rows,
                                       dedup=True).select(*CALL_COLUMNS)


LATE_DATA_SIDE_OUTPUT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_time IS NOT NULL),
m AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM c)
SELECT seq, sid, call_out, call_in, call_type, call_time, duration FROM m
WHERE wm IS NOT NULL AND call_time - ((call_time % 5000) + 5000) % 5000 + 10000 - 1 + 5000 <= wm
"""


def table_tumble_groups(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """One row per tumbling event-time window and station that has calls."""
    return windows.window_groups(station_log(spark, data_dir), ["sid"], "call_time", size_ms)


TABLE_TUMBLE_GROUPS_SQL = """
SELECT DISTINCT call_time - ((call_time % 5000) + 5000) % 5000 AS window_start,
       call_time - ((call_time % 5000) + 5000) % 5000 + 5000 AS window_end, sid
FROM station_log WHERE call_time IS NOT NULL
"""


def table_slide_groups(spark: SparkSession, data_dir: str, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """One row per sliding event-time window and station that has calls."""
    return windows.window_groups(station_log(spark, data_dir), ["sid"], "call_time", size_ms, slide_ms)


TABLE_SLIDE_GROUPS_SQL = """
WITH s AS (SELECT sid, call_time - ((call_time % 5000) + 5000) % 5000 AS s FROM station_log WHERE call_time IS NOT NULL)
SELECT DISTINCT s AS window_start, s + 10000 AS window_end, sid FROM s
UNION SELECT DISTINCT s - 5000, s + 5000, sid FROM s
"""


# --- watermarks ----------------------------------------------------------------------

def watermark_ascending_audit(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Watermark (highest earlier event time - 1 ms) and late flag for every call."""
    return lateness.lateness_audit(station_log(spark, data_dir), "seq", "call_time", 1, block_rows, dedup=True)


WATERMARK_ASCENDING_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log),
m AS (SELECT seq, call_time, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark FROM c)
SELECT seq, call_time, watermark,
       CASE WHEN call_time IS NULL THEN NULL WHEN watermark IS NULL THEN false ELSE call_time <= watermark END AS is_late
FROM m
"""


def watermark_bounded_delay_audit(spark: SparkSession, data_dir: str, delay_ms: int = 3_000,
                                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Watermark (highest earlier event time - delay) and late flag for every call."""
    return lateness.lateness_audit(station_log(spark, data_dir), "seq", "call_time", delay_ms, block_rows,
                                   dedup=True)


WATERMARK_BOUNDED_DELAY_AUDIT_SQL = WATERMARK_ASCENDING_AUDIT_SQL.replace(") - 1 AS watermark", ") - 3000 AS watermark")


# --- per-caller and per-callee state ---------------------------------------------------

def caller_call_interval(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per caller in arrival order: milliseconds since the caller's previous call."""
    df = station_log(spark, data_dir).select("seq", "call_out", "call_time")
    return sequences.gaps_to_previous(df, "call_out", "seq", "call_time", "gap_ms", block_rows, dedup=True) \
        .select("seq", "call_out", "gap_ms")


CALLER_CALL_INTERVAL_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM station_log WHERE call_time IS NOT NULL),
g AS (SELECT seq, call_out, call_time - lag(call_time) OVER (PARTITION BY call_out ORDER BY seq) AS gap_ms,
             row_number() OVER (PARTITION BY call_out ORDER BY seq) AS rn FROM c)
SELECT seq, call_out, gap_ms FROM g WHERE rn > 1
"""


def caller_call_interval_nonzero(spark: SparkSession, data_dir: str,
                                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The caller gaps with first calls and every zero gap dropped."""
    return caller_call_interval(spark, data_dir, block_rows).where(F.col("gap_ms") != 0)


CALLER_CALL_INTERVAL_NONZERO_SQL = f"SELECT * FROM ({CALLER_CALL_INTERVAL_SQL}) WHERE gap_ms <> 0"


def caller_gap_stats(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per caller: number of gaps between consecutive calls, smallest, largest and mean."""
    return sequences.gap_stats(caller_call_interval(spark, data_dir, block_rows), "call_out", "gap_ms")


CALLER_GAP_STATS_SQL = f"""
SELECT call_out, count(*) AS gaps, min(gap_ms) AS min_gap_ms, max(gap_ms) AS max_gap_ms,
       CAST(avg(gap_ms) AS DOUBLE) AS mean_gap_ms FROM ({CALLER_CALL_INTERVAL_SQL}) GROUP BY call_out
"""


def failure_timer_alert(spark: SparkSession, data_dir: str, timeout_ms: int = 5_000,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per callee: a failed call arms a timer, any other call cancels it, an expired timer alerts."""
    df = station_log(spark, data_dir).select("seq", "call_in", "call_type", epoch_ms("arrival_time").alias("t"))
    return timers.timer_alerts(df, "call_in", "seq", "t", F.col("call_type") == F.lit(FAIL), timeout_ms,
                               "alert_time", block_rows, dedup=True)


def callee_daily_alerts(spark: SparkSession, data_dir: str, timeout_ms: int = 5_000,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Failure-timer alerts per callee and UTC day of the alert."""
    alerts = failure_timer_alert(spark, data_dir, timeout_ms, block_rows)
    return alerts.groupBy("call_in", utc_day("alert_time").alias("day")).agg(F.count(F.lit(1)).alias("alerts"))


# --- approximate dashboards ----------------------------------------------------------------

def approx_distinct_callers(spark: SparkSession, data_dir: str, log2_size: int = 13) -> DataFrame:
    """Estimated distinct callers per station and UTC day (copies do not matter to a distinct count)."""
    df = station_log(spark, data_dir).where(F.col("call_time").isNotNull()) \
        .select("sid", utc_day("call_time").alias("day"), "call_out")
    return sketches.approx_distinct(df, ["sid", "day"], "call_out", "callers", log2_size)


APPROX_DISTINCT_CALLERS_SQL = """
SELECT sid, DATE '1970-01-01' + CAST(floor(call_time / 86400000) AS INTEGER) AS day,
       count(DISTINCT call_out) AS callers
FROM station_log WHERE call_time IS NOT NULL GROUP BY 1, 2
"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact successful call count and approximate median and 95th percentile of duration per station."""
    df = _successes(calls(spark, data_dir, ["sid", "call_type", "duration"])).where(F.col("duration").isNotNull())
    return sketches.approx_quantiles(df, ["sid"], "duration", {"p50": 0.5, "p95": 0.95}, accuracy, "calls") \
        .select("sid", "calls", F.col("p50").cast("long"), F.col("p95").cast("long"))


def station_log_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call table with one row per ``seq``: the state after merging every batch."""
    return calls(spark, data_dir)


STATION_LOG_DEDUP_MERGE_SQL = """
SELECT DISTINCT ON (seq) * FROM station_log
"""
