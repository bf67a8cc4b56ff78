"""Quality rules whose limits follow the corpus instead of fixed cut-offs.

Every document is measured once. Quantile sketches of the measures are kept per
language and source; they merge, so a small group borrows from the sketch of its
language and limits need no second look at the texts. A document fails a rule
when its value lies far above the middle half of its group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
# Each measure is a ratio of two counts, with the least spread it is granted, so
# that a group of nearly equal values keeps some room.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.04),
    "capitals_per_char": ("n_capitals", "word_chars", 0.05),
    "repeated_per_word": ("n_repeat_words", "n_words", 0.15),
    "dup_lines_per_word": ("n_dup_lines", "n_words", 0.03),
}
_SYMBOL_BYTES = SYMBOLS.encode()
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def measure(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all 0 for null and blank text.

    Symbols are single characters of ``SYMBOLS``, duplicate lines those with a
    word that equal an earlier line, repeated words those inside a three-word
    window that occurs at least twice in the text.
    """
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode()
    words = raw.split()
    blank = sum(map(text.count, " \t\n\v\f\r"))
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\v\f\r"))
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    repeated = covered = 0
    if len(seen) < len(windows):
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(covered, at)
                covered = at + 3
    return (len(words), len(text) - blank, len(raw) - len(raw.translate(None, _SYMBOL_BYTES)),
            lines.total() - len(lines), repeated, len(raw) - len(raw.translate(None, _CAPITALS)))


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the ``COUNTS`` of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = list(zip(*[measure(t.as_py()) for t in batch.column(3)], strict=True)) or [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *[pa.array(c, pa.int64()) for c in counts]], ["doc_id", "lang", "source", *COUNTS])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
        compute, f"doc_id {id_type}, lang string, source string, {', '.join(f'{c} long' for c in COUNTS)}")


def _ratio(name: str):
    over, under, _ = MEASURES[name]
    return F.col(over) / F.greatest(F.col(under), F.lit(1))


def group_limits(rows: DataFrame, reach: float = 3.0, borrowed_rows: int = 200) -> DataFrame:
    """Upper limit of each measure per language and source: lang, source, limit_<measure>.

    The limit stands ``reach`` times the distance between the quartiles above
    the upper one. A small group says little about its quartiles, so they are drawn
    towards those of its language's merged sketch, as if that stood for
    ``borrowed_rows`` rows of the group. Only sketches are shuffled.
    """
    sketches = rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(_ratio(m)).alias(m) for m in MEASURES])
    sketches = stored(sketches, "quality-sketches")
    languages = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    joined = sketches.join(languages, sketches["lang"].eqNullSafe(languages["of_lang"]))

    def limit(name: str):
        own, common = ([F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75)]
                       for sketch in (name, f"all_{name}"))
        share = F.col("rows") / (F.col("rows") + borrowed_rows)
        low, high = (a * share + b * (1 - share) for a, b in zip(own, common, strict=True))
        return (high + reach * F.greatest(high - low, F.lit(MEASURES[name][2]))).alias(f"limit_{name}")

    return joined.select("lang", "source", *[limit(m) for m in MEASURES])


def judge_quality(documents: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Counts and verdict of every row of ``documents`` (doc_id, text, lang, source; others ignored).

    Returns doc_id, the ``COUNTS``, base_failed (fewer than ``min_words`` words,
    or more than ``max_repeated`` of them in repeated windows) and kept: not
    failed, and no measure above its group's limit. Null texts count as empty
    and fail; null languages and sources are groups of their own.
    """
    rows = stored(measured(documents), "quality-counts")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    limits = group_limits(rows.where(~F.col("base_failed")))
    same = rows["lang"].eqNullSafe(limits["lang"]) & rows["source"].eqNullSafe(limits["source"])
    within = F.lit(True)
    for name in MEASURES:
        within &= _ratio(name) <= F.col(f"limit_{name}")
    return rows.join(limits, same, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, fixed checks and adaptive verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
