"""Word counts: final, running, windowed and as a retract changelog.

Tokens come from :mod:`tidemark.functions.text`. All counts are built-in
aggregates; the running forms use the blockwise running sum, so a very common
word is counted in many tasks rather than one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens
from tidemark.operators.ordered import DEFAULT_BLOCK_ROWS, running_sum
from tidemark.operators.windows import assign_windows

Tokenizer = Callable[[Column], Column]


def tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
           tokenizer: Tokenizer = space_tokens, drop_empty: bool = False, with_pos: bool = False) -> DataFrame:
    """One row per token occurrence (``word``), with ``pos`` when asked and ``keep`` columns."""
    gen = F.posexplode(tokenizer(F.col(line_col))).alias("pos", "word") if with_pos \
        else F.explode(tokenizer(F.col(line_col))).alias("word")
    out = lines.select(*keep, gen)
    if drop_empty:
        out = out.where(F.length("word") > 0)
    return out


def word_count(words: DataFrame, word_col: str = "word", out_col: str = "cnt") -> DataFrame:
    """One row per distinct token with its number of occurrences."""
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias(out_col))


def running_word_count(words: DataFrame, order_cols=("seq", "pos"), out_col: str = "cnt",
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every occurrence with the count of its word up to and including it."""
    return running_sum(words, "word", list(order_cols), F.lit(1).cast("long"), out_col, block_rows=block_rows)


def retract_changelog(words: DataFrame, order_cols=("seq", "pos"), out_col: str = "tot",
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The changelog of a running word count as (is_add, word, total) changes.

    The first occurrence of a word adds total 1; each later one withdraws the
    previous total and adds the new one.
    """
    return total_changes(running_word_count(words, order_cols, out_col, block_rows), order_cols, "word", out_col)


def total_changes(running: DataFrame, order_cols, key: str, total_col: str) -> DataFrame:
    """Running counts (one row per occurrence) as changes: withdraw the total before, add the new one."""
    total = F.col(total_col)
    added = F.struct(F.lit(True).alias("is_add"), total.alias(total_col))
    withdrawn = F.struct(F.lit(False).alias("is_add"), (total - 1).alias(total_col))
    changes = F.when(total == 1, F.array(added)).otherwise(F.array(withdrawn, added))
    return running.select(*order_cols, key, F.inline(changes)).select(*order_cols, "is_add", key, total_col)


def windowed_word_count(words: DataFrame, time_col: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Occurrences per word and window of ``time_col`` (epoch ms)."""
    return (assign_windows(words, time_col, size_ms, slide_ms)
            .groupBy("window_start", "window_end", "word")
            .agg(F.count(F.lit(1)).alias("cnt")))

