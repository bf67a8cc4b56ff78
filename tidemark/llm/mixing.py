"""Mixing sources to target weights: Sainte-Laguë apportionment of equal blocks of words.

The mix is a number of equal-sized blocks. Seats (blocks) go to the sources, and
within a source to its shards, by the highest quotients target / (2 k + 1), so
each shard gets a whole number of blocks. A shard puts its documents in a seeded
order and takes its blocks one after another from a seeded start, going round
again for blocks it owes more than once. All that is held per document is its
size; the texts are read only by :func:`mixed_documents`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.text import WORD, word_count
from tidemark.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
PASSES = 2


def sainte_lague(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats per party by the highest quotients ``votes / (2 k + 1)``, at most ``most`` each.

    The divisor at which the rounded shares first fit the seats is found by
    bisection; the few seats left go to the next highest quotients, ties to the
    earlier party. If all parties reach their limit the rest stays empty.
    """
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    seats = int(min(seats, most[votes > 0].sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)

    def given(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(votes / divisor + 0.5), most).astype(np.int64)

    low, high = 0.0, 2.0 * votes.max() + 1.0
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if given(middle).sum() <= seats else (middle, high)
    out = given(high)
    left = seats - int(out.sum())
    if left:
        quotient = np.where(out < most, votes / (2 * out + 1), -1.0)
        out[np.argsort(-quotient, kind="stable")[:left]] += 1
    return out


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   passes: int = PASSES) -> DataFrame:
    """Words each source is to give: ``share`` of all words, split by weight.

    ``sizes`` has one row per source (source, source_size). Weights repeat over
    the sources in code-point order, null last. No target exceeds ``passes``
    times the source's size; what is over is shared again by weight among the
    others. This fills sources in the order in which they reach their limit:
    with those before it full, a source is full too if an even fill of the rest
    would overflow it. The window holds one row per source.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(passes))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * float(share)
    level = ((total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    full = F.col("level") * F.col("weight") >= F.col("limit")
    # The first source that is not full has the highest level of those that are not.
    rest = F.max(F.when(~full, F.col("level"))).over(everything)
    return (limits.withColumn("level", level).withColumn("rest", rest)
            .select("source", "source_size", F.when(full, F.col("limit"))
                    .otherwise(F.col("rest") * F.col("weight")).alias("target")))


def _shard_quotas(shards: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """Blocks each shard is to give: ``shards`` has source, shard, shard_size.

    The first apportionment has one row per source, the second one per shard of a source.
    """
    limits = shards.groupBy("source").agg(
        F.sum(F.ceil(F.col("shard_size") / block_words) * PASSES).cast("long").alias("most"))

    def among_sources(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last")
        target = rows["target"].to_numpy(float)
        rows["seats"] = sainte_lague(target, round(target.sum() / block_words), rows["most"].to_numpy(np.int64))
        return rows

    seats = (targets.join(limits.withColumnRenamed("source", "of"), targets["source"].eqNullSafe(F.col("of")))
             .select("source", "source_size", "target", "most").groupBy()
             .applyInPandas(among_sources, "source string, source_size long, target double, most long, seats long"))
    joined = shards.join(seats.withColumnRenamed("source", "of"), shards["source"].eqNullSafe(F.col("of"))).select(
        "source", "shard", "shard_size", "source_size", "target", "seats")

    def among_shards(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        size = rows["shard_size"].to_numpy(np.int64)
        rows["quota"] = sainte_lague(size, int(rows["seats"].iloc[0]), PASSES * -(-size // block_words))
        return rows.drop(columns="seats")

    return joined.groupBy("source").applyInPandas(
        among_shards, "source string, shard long, shard_size long, source_size long, target double, quota long")


def _covered(start: Column, end: Column, lo: Column, hi: Column) -> Column:
    """Words of [start, end) inside [lo, hi)."""
    return F.greatest(F.lit(0), F.least(end, hi) - F.greatest(start, lo))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, seed: int = 42,
                block_words: int = 16, shard_words: int = 1_000_000) -> DataFrame:
    """What the mix takes of every document.

    ``documents`` has doc_id, text and source; other columns are ignored.
    Returns one row per row of ``documents``: doc_id, source, size (words; 0
    for null or blank text), source_size, target (the source's), taken (words
    taken, repeats counted), and how: ``copies`` whole copies, then the words
    from ``head`` to the end and the first ``tail`` words once more (null
    ``head``: none). Reruns agree: order and starts depend on ids, sizes and
    ``seed`` alone. A source is cut into shards of about ``shard_words``, so a
    source with most of the rows spreads over many tasks.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share), "mix-targets")
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    shard = F.pmod(F.shiftrightunsigned(order, 8), F.ceil((F.col("source_size") + 1) / shard_words))
    dealt = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
             .select("doc_id", sized["source"], "size", order.alias("order"), shard.cast("long").alias("shard")))
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = _shard_quotas(shards, targets, block_words)
    placed = (dealt.join(quotas.withColumnRenamed("source", "quota_source"), (dealt["shard"] == quotas["shard"])
                         & dealt["source"].eqNullSafe(F.col("quota_source")))
              .drop(quotas["shard"]).drop("quota_source"))
    in_shard = (Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, 0))
    blocks = F.ceil(F.col("shard_size") / block_words)
    run_start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.greatest(blocks, F.lit(1))) * block_words
    ahead = (placed.withColumn("end", F.sum("size").over(in_shard)).withColumn("start", F.col("end") - F.col("size"))
             .withColumn("copies", F.when(blocks > 0, F.floor(F.col("quota") / blocks)).otherwise(F.lit(0)))
             .withColumn("run", (F.col("quota") - F.col("copies") * blocks) * block_words)
             .withColumn("lo", run_start).withColumn("hi", F.col("lo") + F.col("run")))
    size, start, end = F.col("size"), F.col("start"), F.col("end")
    # The run of blocks may pass the shard's end and go on from its beginning.
    over = F.greatest(F.lit(0), F.col("hi") - blocks * block_words)
    first = _covered(start, end, F.col("lo"), F.col("hi"))
    again = _covered(start, end, F.lit(0), over)
    return ahead.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") * size + first + again).cast("long").alias("taken"),
        F.col("copies").cast("int").alias("copies"),
        F.when(first > 0, F.greatest(F.col("lo"), start) - start).cast("long").alias("head"),
        first.cast("long").alias("head_words"), again.cast("long").alias("tail"))


def mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as it was taken.

    A document cut by the edge of a run of blocks gives the words inside, joined
    by single spaces; all other texts are unchanged. Documents of which nothing
    was taken are left out. Rows that share their id and size are taken alike.
    """
    piece = F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("words"))
    pieces = F.filter(F.concat(F.array_repeat(piece, F.col("copies")), F.array(
        F.struct(F.coalesce("head", F.lit(0)).alias("from"), F.col("head_words").alias("words")),
        F.struct(F.lit(0).cast("long").alias("from"), F.col("tail").alias("words")))), lambda p: p["words"] > 0)
    take = (mix.where("taken > 0").groupBy(F.col("doc_id").alias("__id"), F.col("size").alias("__size"))
            .agg(F.max(pieces).alias("__pieces")))
    same = documents["doc_id"].eqNullSafe(F.col("__id")) & (word_count(documents["text"]) == F.col("__size"))
    rows = documents.join(take, same).withColumn("__piece", F.explode("__pieces"))
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))
    cut = F.array_join(F.slice(words, (F.col("__piece.from") + 1).cast("int"), F.col("__piece.words").cast("int")), " ")
    text = F.when(F.col("__piece.words") == F.col("__size"), F.col("text")).otherwise(cut)
    return rows.withColumn("text", text).select(*documents.columns)


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix of the sources of ``documents`` at the standard weights, as rows of the same columns."""
    return mixed_documents(documents, mix_sources(documents))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into the mix of all sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))
