"""Order-dependent computations that stay parallel under hot keys.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` sends all of a
key's rows to one task, and a global one (no key) sends the whole table there.
When one key holds a third of all rows that task becomes the job. The helpers
here cut the order into blocks of ``block_rows`` consecutive order values:

1. the running value is computed inside each (key, block) partition;
2. each (key, block) is summarised into one row;
3. a running value over those summaries, ordered by block, gives what came
   before the block (this table has one row per key and block, so it is small
   next to the input);
4. the two are combined after a join on (key, block).

Every step is a built-in window or aggregate, so the whole plan stays in the JVM
and no task sees more than one block of one key.

When the input holds identical copies of some rows (an at-least-once load),
pass ``dedup=True``: the copies of a row share its key and block, so the
input is shuffled once by (key, block), copies are dropped inside that
partitioning, and the window reuses it without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per block. A block of a unique order column holds at most this
# many rows; with 1e12 rows this still leaves about four million blocks.
DEFAULT_BLOCK_ROWS = 1 << 18

_BLK = "__blk"


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def with_block(df: DataFrame, order_col: str, block_rows: int) -> DataFrame:
    """Add the block number of ``order_col`` (floor division, negatives included)."""
    return df.withColumn(_BLK, F.floor(F.col(order_col) / F.lit(block_rows)).cast("long"))


def _key_columns(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for nullable keys: the value (or a default) and an is-null flag.

    Partitioning, windows and joins then use plain equality on non-null
    columns, so a null key is still one group, no not-null filter is inferred
    on one side only, and every step keeps the same hash partitioning.
    """
    cols = []
    for i, c in enumerate(keys):
        field = df.schema[c]
        if not field.nullable:
            cols.append(c)
            continue
        default = {"string": F.lit(""), "boolean": F.lit(False)}.get(field.dataType.typeName(), F.lit(0))
        df = (df.withColumn(f"__k{i}", F.coalesce(F.col(c), default.cast(field.dataType)))
              .withColumn(f"__z{i}", F.col(c).isNull()))
        cols += [f"__k{i}", f"__z{i}"]
    return df, cols


def _join_blocks(rows: DataFrame, per_block: DataFrame, part: list[str]) -> DataFrame:
    """Left join of the per-block summaries on the partitioning columns."""
    right = per_block.select(*part, *[c for c in per_block.columns if c not in part])
    return rows.join(right, part, "left")


def _partitioned(df: DataFrame, part: list[str], dedup: bool) -> DataFrame:
    """Hash-partition by (part, block); drop identical copies inside that partitioning."""
    if not dedup:
        return df
    return df.repartition(*part, _BLK).distinct()


# Blocks per super-block in the two-level prefix over the per-block table.
SUPER_BLOCKS = 4096


def _max_before_block(per_block: DataFrame) -> DataFrame:
    """(block, largest value of all earlier blocks), without one window over every block.

    Blocks are grouped into super-blocks: a prefix inside each super-block,
    then a prefix over the super-blocks' maxima, which is the only window
    without a partition key and has one row per ``SUPER_BLOCKS`` blocks.
    """
    sup = F.floor(F.col(_BLK) / F.lit(SUPER_BLOCKS)).cast("long")
    blocks = per_block.withColumn("__sup", sup)
    inside = Window.partitionBy("__sup").orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__in_sup", F.max("__blk_max").over(inside))
    earlier = Window.orderBy("__sup").rowsBetween(Window.unboundedPreceding, -1)
    supers = (blocks.groupBy("__sup").agg(F.max("__blk_max").alias("__sup_max"))
              .select("__sup", F.max("__sup_max").over(earlier).alias("__sup_before")))
    return (blocks.join(supers, "__sup", "left")
            .select(_BLK, F.greatest(F.col("__sup_before"), F.col("__in_sup")).alias("__before")))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` of all rows with a smaller ``order_col``.

    Nulls are ignored; the first row (and any row preceded only by nulls) gets
    null. Rows sharing an ``order_col`` value (copies) never see each other,
    because the frame is a range ending below the row's own value, so copies
    get the same result as their original. The result is a global running
    maximum computed without a single-partition window over the input.
    """
    raw = with_block(df, order_col, block_rows)
    inside = Window.partitionBy(_BLK).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    blocked = _partitioned(raw, [], dedup).withColumn("__in_max", F.max(value_col).over(inside))
    # A maximum ignores copies, so blocks are summarised from the raw rows,
    # combined on each task before the shuffle.
    per_block = _max_before_block(raw.groupBy(_BLK).agg(F.max(value_col).alias("__blk_max")))
    return (
        _join_blocks(blocked, per_block, [_BLK])
        .withColumn(out_col, F.greatest(F.col("__before"), F.col("__in_max")))
        .drop(_BLK, "__in_max", "__before")
    )


def running_sum(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str,
                value: Column | str, out_col: str, block_col: str | None = None,
                block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False,
                keep: tuple[str, str] | None = None) -> DataFrame:
    """Add ``out_col``: per key, the sum of ``value`` over rows up to and including this one.

    Rows are ordered by ``order_cols`` (unique within a key). Blocks are cut on
    ``block_col`` (default: the first order column), which must not decrease
    along the order. Null values add nothing. ``keep`` names two more columns:
    the row's block and the sum before it. With keys that cannot be null the
    result is partitioned by (keys, block).
    """
    keys, order_cols = _cols(keys), _cols(order_cols)
    value = F.col(value) if isinstance(value, str) else value
    keyed, kcols = _key_columns(df.withColumn("__v", F.coalesce(value, F.lit(0))), keys)
    base = _partitioned(with_block(keyed, block_col or order_cols[0], block_rows), kcols, dedup)
    inside = (Window.partitionBy(*kcols, _BLK).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocked = base.withColumn("__in_sum", F.sum("__v").over(inside))
    # A sum counts copies, so blocks are summarised from the de-duplicated rows
    # (the same shuffle as the window, reused).
    per_block = base.groupBy(*kcols, _BLK).agg(F.sum("__v").alias("__blk_sum"))
    earlier = Window.partitionBy(*kcols).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*kcols, _BLK,
                                 F.coalesce(F.sum("__blk_sum").over(earlier), F.lit(0)).alias("__before"))
    out = (_join_blocks(blocked, per_block, [*kcols, _BLK])
           .withColumn(out_col, F.col("__before") + F.col("__in_sum")))
    if keep:
        out = out.withColumnsRenamed({_BLK: keep[0], "__before": keep[1]})
    return out.drop(_BLK, "__v", "__in_sum", "__before", *[c for c in kcols if c not in keys])


def previous_value(df: DataFrame, keys: Sequence[str] | str, order_col: str, value_col: str,
                   out_col: str, block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False) -> DataFrame:
    """Add ``out_col``: per key, ``value_col`` of the previous row in ``order_col`` order.

    ``order_col`` must be unique within a key. The first row of a key gets null.
    """
    keys = _cols(keys)
    keyed, kcols = _key_columns(df, keys)
    raw = with_block(keyed, order_col, block_rows)
    inside = Window.partitionBy(*kcols, _BLK).orderBy(order_col)
    blocked = (_partitioned(raw, kcols, dedup).withColumn("__prev_in", F.lag(value_col).over(inside))
               .withColumn("__first", F.row_number().over(inside) == 1))
    # The last value of a block ignores copies: summarised from the raw rows,
    # combined on each task before the shuffle.
    last = raw.groupBy(*kcols, _BLK).agg(F.max_by(value_col, order_col).alias("__last"))
    by_block = Window.partitionBy(*kcols).orderBy(_BLK)
    last = last.select(*kcols, _BLK, F.lag("__last").over(by_block).alias("__prev_blk"))
    out = (_join_blocks(blocked, last, [*kcols, _BLK])
           .withColumn(out_col, F.when(F.col("__first"), F.col("__prev_blk")).otherwise(F.col("__prev_in"))))
    return out.drop(_BLK, "__prev_in", "__first", "__prev_blk", *[c for c in kcols if c not in keys])


def next_min(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str, value: Column | str,
             out_col: str, block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False) -> DataFrame:
    """Add ``out_col``: per key, the smallest ``value`` of all rows after this one, null if none has a value.

    Rows are ordered by ``order_cols`` (unique within a key); blocks are cut on the first.
    """
    keys, order_cols = _cols(keys), _cols(order_cols)
    keyed, kcols = _key_columns(df.withColumn("__v", F.col(value) if isinstance(value, str) else value), keys)
    raw = with_block(keyed, order_cols[0], block_rows)
    inside = (Window.partitionBy(*kcols, _BLK).orderBy(*order_cols).rowsBetween(1, Window.unboundedFollowing))
    blocked = _partitioned(raw, kcols, dedup).withColumn("__in_min", F.min("__v").over(inside))
    later = Window.partitionBy(*kcols).orderBy(_BLK).rowsBetween(1, Window.unboundedFollowing)
    # A minimum ignores copies, so blocks are summarised from the raw rows.
    per_block = (raw.groupBy(*kcols, _BLK).agg(F.min("__v").alias("__blk_min"))
                 .select(*kcols, _BLK, F.min("__blk_min").over(later).alias("__after")))
    out = (_join_blocks(blocked, per_block, [*kcols, _BLK])
           .withColumn(out_col, F.least("__in_min", "__after")))
    return out.drop(_BLK, "__v", "__in_min", "__after", *[c for c in kcols if c not in keys])


def max_before(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str, value: Column | str,
               out_col: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``out_col``: per key, the largest ``value`` (a struct, say) of all rows before this one, null if there is none.

    Rows are ordered by ``order_cols`` (unique within a key); blocks are cut on the first.
    """
    keys, order_cols = _cols(keys), _cols(order_cols)
    keyed, kcols = _key_columns(df.withColumn("__v", F.col(value) if isinstance(value, str) else value), keys)
    raw = with_block(keyed, order_cols[0], block_rows)
    inside = Window.partitionBy(*kcols, _BLK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*kcols).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    per_block = (raw.groupBy(*kcols, _BLK).agg(F.max("__v").alias("__blk_max"))
                 .select(*kcols, _BLK, F.max("__blk_max").over(earlier).alias("__before")))
    out = (_join_blocks(raw.withColumn("__in_max", F.max("__v").over(inside)), per_block, [*kcols, _BLK])
           .withColumn(out_col, F.greatest("__before", "__in_max")))
    return out.drop(_BLK, "__v", "__in_max", "__before", *[c for c in kcols if c not in keys])
