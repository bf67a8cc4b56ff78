"""Word-count jobs over ``text_lines`` (one row per landed line, in ``seq`` order).

Tokens are split on single spaces exactly as documented in
:mod:`tidemark.functions.text`; case, punctuation, tabs and Unicode form are
kept, so ``Word``, ``word`` and ``word,`` are three words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tidemark.functions.text import trimmed_space_tokens
from tidemark.functions.timecols import epoch_ms
from tidemark.operators import sketches, words
from tidemark.operators.ordered import DEFAULT_BLOCK_ROWS
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table
from tidemark.sources.text_files import read_text_files


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def count_landed_words(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Count the tokens of all text files below ``landing`` and write the counts as the Parquet table ``table``."""
    counts = words.word_count(words.tokens(read_text_files(spark, landing, line_end="\n")))
    counts.write.mode("overwrite").parquet(table)
    return spark.read.schema(counts.schema).parquet(table)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final count per distinct token, the empty token included.

    The stored lines are landed as text files, which the job then reads.
    """
    work = new_work_dir(spark, "word_count")
    text_lines(spark, data_dir).select("line").write.text(f"{work}/landing")
    return count_landed_words(spark, f"{work}/landing", f"{work}/counts")


# Java-style split in DuckDB: '' -> [''], spaces only -> [], else split(rtrim(line, ' '), ' ').
_DUCK_TOKENS = """
WITH t AS (
  SELECT seq, arrival_time, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines),
tok AS (SELECT seq, arrival_time, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
               unnest(toks) AS word FROM t)
"""

BATCH_WORD_COUNT_SQL = _DUCK_TOKENS + "SELECT word, count(*) AS cnt FROM tok GROUP BY word"


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its position, empty tokens included."""
    return words.tokens(text_lines(spark, data_dir), keep=("seq",), with_pos=True).select("seq", "pos", "word")


TOKENIZE_LINES_SQL = _DUCK_TOKENS + "SELECT seq, pos, word FROM tok"


def filter_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every line without the empty ones, with their positions."""
    toks = words.tokens(text_lines(spark, data_dir), keep=("seq",), with_pos=True)
    return toks.where(F.length("word") > 0).select("seq", "pos", "word")


FILTER_EMPTY_TOKENS_SQL = _DUCK_TOKENS + "SELECT seq, pos, word FROM tok WHERE word <> ''"


def streaming_word_count_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts of non-empty tokens (the state a streaming count ends with)."""
    return words.word_count(words.tokens(text_lines(spark, data_dir).select("line"), drop_empty=True))


STREAMING_WORD_COUNT_SQL = _DUCK_TOKENS + "SELECT word, count(*) AS cnt FROM tok WHERE word <> '' GROUP BY word"


def running_word_count(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every token occurrence in (seq, pos) order with its word's count so far."""
    toks = words.tokens(text_lines(spark, data_dir), keep=("seq",), with_pos=True)
    return words.running_word_count(toks, ("seq", "pos"), "cnt", block_rows).select("seq", "pos", "word", "cnt")


RUNNING_WORD_COUNT_SQL = _DUCK_TOKENS + """
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM tok
"""


@udtf(returnType="word: string, one: bigint")
class TrimSplitWords:
    """Table function: trim the line, split on single spaces, yield (word, 1)."""

    def eval(self, line: str):
        if line is None:
            return
        trimmed = line.strip("".join(chr(c) for c in range(0x21)))
        for word in trimmed.split(" "):
            yield word, 1


def udtf_word_count(spark: SparkSession, data_dir: str, table_function=TrimSplitWords) -> DataFrame:
    """Apply a user table function to every line and sum its (word, 1) rows per word as ``tot``."""
    lines = text_lines(spark, data_dir).select("line")
    rows = lines.lateralJoin(table_function(F.col("line").outer()))
    return rows.groupBy("word").agg(F.sum("one").alias("tot"))


_DUCK_TRIM_TOKENS = """
WITH t AS (SELECT seq, line, string_split(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' ') AS toks
           FROM text_lines),
tok AS (SELECT seq, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t)
"""

UDTF_WORD_COUNT_SQL = _DUCK_TRIM_TOKENS + "SELECT word, count(*) AS tot FROM tok GROUP BY word"


def retract_changelog(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The full add/withdraw changelog of the trimmed-token word count."""
    toks = words.tokens(text_lines(spark, data_dir), keep=("seq",), tokenizer=trimmed_space_tokens, with_pos=True)
    return words.retract_changelog(toks, ("seq", "pos"), "tot", block_rows)


RETRACT_CHANGELOG_SQL = _DUCK_TRIM_TOKENS + """,
r AS (SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM tok)
SELECT seq, pos, true AS is_add, word, n AS tot FROM r
UNION ALL SELECT seq, pos, false AS is_add, word, n - 1 AS tot FROM r WHERE n > 1
"""


def windowed_word_count(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Non-empty token counts per word and one-hour window of arrival time."""
    lines = text_lines(spark, data_dir).select(epoch_ms("arrival_time").alias("t"), "line")
    toks = words.tokens(lines, keep=("t",), drop_empty=True)
    return words.windowed_word_count(toks, "t", size_ms).select("window_start", "window_end", "word", "cnt")


WINDOWED_WORD_COUNT_SQL = _DUCK_TOKENS + """
SELECT (epoch_us(arrival_time) // 1000) - (epoch_us(arrival_time) // 1000) % 3600000 AS window_start,
       (epoch_us(arrival_time) // 1000) - (epoch_us(arrival_time) // 1000) % 3600000 + 3600000 AS window_end,
       word, count(*) AS cnt
FROM tok WHERE word <> '' GROUP BY 1, 2, 3
"""


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100, capacity: int = 4096) -> DataFrame:
    """The ``k`` most frequent non-empty tokens with approximate counts, from mergeable summaries."""
    toks = words.tokens(text_lines(spark, data_dir).select("line"), drop_empty=True)
    return sketches.heavy_hitters(toks, "word", k, capacity, "cnt")


KAFKA_TOKEN_PUBLISH_SQL = _DUCK_TOKENS + "SELECT seq, pos, word AS value FROM tok"


def kafka_count_messages_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest keyed message per word: key the word, value its total count as text."""
    counts = words.word_count(words.tokens(text_lines(spark, data_dir).select("line")))
    return counts.select(F.col("word").alias("key"), F.col("cnt").cast("string").alias("value"))


KAFKA_COUNT_PUBLISH_SQL = _DUCK_TOKENS + "SELECT word AS key, CAST(count(*) AS VARCHAR) AS value FROM tok GROUP BY word"

REDIS_WORD_COUNT_UPSERT_SQL = _DUCK_TOKENS + \
    "SELECT word AS field, CAST(count(*) AS VARCHAR) AS value FROM tok GROUP BY word"

CHECKPOINTED_WORD_COUNT_SQL = BATCH_WORD_COUNT_SQL
