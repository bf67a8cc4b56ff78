"""Language-model scores from a log-bilinear model trained with noise-contrastive estimation.

All words of the training documents are counted with Spark. Those that every
task can hold have a number each; the rarer ones share numbers, called pools, by
their hash. Numbers stand in classes, and both the count of classes and their
size grow with the vocabulary. The vectors of the two tokens before a position,
each weighted by its distance, add up to a prediction. It gives normalised
probabilities of the class, of the number within the class and, for a rare word,
of the word within its pool.

Training goes over the text once, in rounds that each take a larger part of it.
In a round, pieces of fixed size are learnt side by side with noise-contrastive
steps from the same start, and each vector is averaged over the pieces by how
often it was used. The size of the cluster therefore hardly changes a score, and
more text gives a better model. The vectors of rare words are fitted and used
pool by pool, so no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.text import held_out
from tidemark.sources.tables import read_table

# Stands for the end of a text; no word can be a line break.
END = b"\n"
SMOOTHING = 0.1
CONTEXT = 2
_COUNTED_CHARACTERS = 32_000_000


class Numbers(dict):
    """The number of each frequent word; any other word has that of its pool."""

    pools = 1

    def __missing__(self, word: bytes) -> int:
        return len(self) + crc32(word) % self.pools


@dataclass
class Vocabulary:
    """Counts of the most frequent words, by falling count, and totals over all words.

    ``share`` is the part of all tokens that each number has, ``starts`` the
    first number of each class and the end of the last. Classes have equal sums
    of the roots of their shares, so that frequent words stand in small ones.
    """

    words: Numbers
    counts: np.ndarray
    tokens: int
    distinct: int
    share: np.ndarray = field(init=False)
    starts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        rare = self.distinct + 1 - len(self.words)
        self.words.pools = pools = int(np.ceil(np.sqrt(rare)))
        left = self.tokens - self.counts.sum() + SMOOTHING * rare
        self.share = np.concatenate((self.counts + SMOOTHING, np.full(pools, left / pools))) / self.total
        filled = np.cumsum(np.sqrt(self.share))
        classes = int(np.ceil(np.sqrt(len(self.share))))
        starts = np.searchsorted(filled, filled[-1] * np.arange(1, classes) / classes)
        self.starts = np.unique(np.concatenate(([0], starts, [len(self.share)])))

    @property
    def total(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    @cached_property
    def frequent(self) -> pa.Array:
        """The frequent words in the order of their numbers."""
        return pa.array(self.words, pa.binary())

    def pooled(self, words: pa.Array) -> np.ndarray:
        """The pool's number of each word that is not frequent."""
        _, bounds, letters = words.buffers()
        bounds = np.frombuffer(bounds, np.int32)[words.offset:words.offset + len(words) + 1].tolist()
        letters = memoryview(letters or b"")
        return len(self.words) + np.fromiter((crc32(letters[a:b]) for a, b in pairwise(bounds)), np.int64,
                                             len(words)) % self.words.pools

    def classes(self, number: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[number]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts with A-Z lower-cased, one after another, and how many each text has."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, lengths = parts.flatten(), pc.list_value_length(parts).to_numpy()
    # White space at either end of a text leaves an empty word there.
    there = pc.not_equal(pc.binary_length(words), 0)
    if pc.all(there).as_py() is False:
        owner = np.repeat(np.arange(len(texts)), lengths)
        lengths = np.bincount(owner[there.to_numpy(zero_copy_only=False)], minlength=len(texts))
        words = words.filter(there)
    return words.cast(pa.binary()), lengths.astype(np.int64)


def count_words(documents: DataFrame) -> DataFrame:
    """word (binary) and c, its count in all texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _portions(batch.column(0), _COUNTED_CHARACTERS):
                words, counts = split_words(texts)[0].value_counts().flatten()
                yield pa.RecordBatch.from_arrays([words, counts], ["word", "c"])
                yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([len(texts)])], ["word", "c"])

    return (documents.select("text").mapInArrow(count, "word binary, c long")
            .groupBy("word").agg(F.sum("c").alias("c")))


def frequent_words(counts: DataFrame, most: int = 150_000) -> Vocabulary:
    """The vocabulary; every task holds its frequent words: all words above the lowest count that at most ``most`` words reach.

    The count is found in a histogram, so only words that are kept reach the driver.
    """
    steps = counts.groupBy(F.floor(F.log2("c") * 8).alias("step")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("c").alias("c"), F.min("c").alias("lowest")).orderBy("step").collect()
    kept, lowest = 0, None
    for row in reversed(steps):
        kept += row.words
        if kept > most:
            break
        lowest = row.lowest
    top = counts.where(F.col("c") >= lowest).toArrow() if lowest is not None else None
    pairs = sorted(zip(top["c"].to_pylist(), top["word"].to_pylist(), strict=True),
                   key=lambda p: (-p[0], p[1])) if top is not None else []
    return Vocabulary(Numbers((w, i) for i, (_, w) in enumerate(pairs)), np.array([c for c, _ in pairs], np.int64),
                      sum(r.c for r in steps), sum(r.words for r in steps))


def _summed(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that go to each place."""
    width = rows.shape[1]
    flat = (places[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat, rows.ravel(), size * width).reshape(size, width)


def _log_shares(wanted: np.ndarray, outputs: np.ndarray, share: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Natural log of the normalised probability of each unit: its share, raised or lowered by the prediction."""
    out, columns, share = np.empty(len(unit)), outputs.T.copy(), share.astype(np.float32)
    # As many rows at a time as a processor's cache holds.
    step = max(32, 50_000 // len(share))
    for at in range(0, len(unit), step):
        grown, own = wanted[at:at + step] @ columns, unit[at:at + step]
        np.exp(grown, out=grown)
        out[at:at + step] = np.log(grown[np.arange(len(grown)), own] * share[own] / (grown @ share))
    return out


def _contrast(wanted: np.ndarray, outputs: np.ndarray, unit: np.ndarray,
              noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes for the predictions and the outputs: tell the units from shared draws of their frequencies.

    A unit's frequency is part of its score and of how often it is drawn, so
    only the number of draws is left of both.
    """
    units, others, draws = outputs.take(unit, axis=0), outputs.take(noise, axis=0), np.float32(np.log(len(noise)))
    true_error = np.einsum("ij,ij->i", wanted, units) - draws
    noise_error = wanted @ others.T
    np.subtract(draws, noise_error, out=noise_error)
    # Where a score is so low or high that its exponential is infinite, the error is 0 or 1, as it should be.
    with np.errstate(over="ignore"):
        np.exp(true_error, out=true_error)
        np.exp(noise_error, out=noise_error)
    true_error = 1 / (1 + true_error)
    noise_error += 1
    np.divide(-1, noise_error, out=noise_error)
    to_outputs = _summed(np.concatenate((unit, noise)),
                         np.concatenate((true_error[:, None] * wanted, noise_error.T @ wanted)), len(outputs))
    return true_error[:, None] * units + noise_error @ others, to_outputs


def _move(parameter: np.ndarray, square: np.ndarray, slope: np.ndarray, batch: int, rate: float) -> None:
    """One step along the slope, scaled by the running squares."""
    slope = (slope / np.sqrt(batch)).astype(np.float32)
    square += slope * slope
    parameter += np.float32(rate) * slope / np.sqrt(square)


def _groups(places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each place that occurs and where it does."""
    order = np.argsort(places.astype(np.uint16) if places.max(initial=0) < 65536 else places, kind="stable")
    found, first = np.unique(places[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:]), strict=True) if len(found) else iter(())


@dataclass
class LogBilinear:
    """Vectors of the numbers as context (the last is for the start), distance weights, vectors of the classes and
    of the numbers as outputs. The last component of a prediction is always 1."""

    vocabulary: Vocabulary
    inputs: np.ndarray
    distance: np.ndarray
    classes: np.ndarray
    outputs: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary, size: int = 17, seed: int = 7) -> LogBilinear:
        """Small seeded vectors: at first, nearly the frequencies themselves."""
        rng = np.random.default_rng(seed)
        numbers = len(vocabulary.share)
        return cls(vocabulary, rng.normal(0, 0.3, (numbers + 1, size)).astype(np.float32),
                   np.full((CONTEXT, size), 0.5, np.float32),
                   rng.normal(0, 0.05, (len(vocabulary.starts) - 1, size)).astype(np.float32),
                   np.zeros((numbers, size), np.float32))

    @property
    def parts(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.distance, self.classes, self.outputs

    def with_rows(self, rows: np.ndarray) -> LogBilinear:
        """The model whose vectors, one part after another, are ``rows``."""
        return LogBilinear(self.vocabulary, *np.split(rows, np.cumsum([len(p) for p in self.parts])[:-1]))

    def predict(self, context: np.ndarray) -> np.ndarray:
        wanted = sum(self.inputs.take(context[:, k], axis=0) * self.distance[k] for k in range(CONTEXT))
        wanted[:, -1] = 1
        return wanted

    def log_probabilities(self, context: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Natural log of the normalised probability of each number after its context."""
        wanted, starts, share = self.predict(context), self.vocabulary.starts, self.vocabulary.share
        places = self.vocabulary.classes(number)
        out = _log_shares(wanted, self.classes, np.add.reduceat(share, starts[:-1]), places)
        for place, own in _groups(places):
            low, high = starts[place], starts[place + 1]
            if high - low > 1:
                out[own] += _log_shares(wanted.take(own, axis=0), self.outputs[low:high],
                                        share[low:high] / share[low:high].sum(), number[own] - low)
        return out

    def fit(self, context: np.ndarray, number: np.ndarray, squares: list[np.ndarray], used: list[np.ndarray],
            rng: np.random.Generator, noise_words: int, step_tokens: int, rate: float) -> None:
        """Noise-contrastive steps for the numbers within their classes, then for the classes and the contexts.

        ``squares`` are the running squares of each part, ``used`` counts how often each vector took part.
        """
        starts, share = self.vocabulary.starts, self.vocabulary.share
        filled = np.concatenate(([0], np.cumsum(share)))
        places, wanted = self.vocabulary.classes(number), self.predict(context)
        from_numbers = np.zeros_like(wanted)
        for place, own in _groups(places):
            low, high = starts[place], starts[place + 1]
            if high - low == 1:
                continue
            for at in range(0, len(own), step_tokens):
                some = own[at:at + step_tokens]
                drawn = filled[low] + rng.random(noise_words) * (filled[high] - filled[low])
                noise = np.clip(np.searchsorted(filled, drawn, "right") - 1, low, high - 1) - low
                from_numbers[some], slope = _contrast(wanted.take(some, axis=0), self.outputs[low:high], number[some] - low, noise)
                _move(self.outputs[low:high], squares[3][low:high], slope, len(some), rate)
                np.add.at(used[3], noise + low, 1)
        class_ends = filled[starts[1:]] / filled[-1]
        places_of = np.empty(len(self.inputs), np.int64)
        for at in range(0, len(number), step_tokens):
            near, unit = context[at:at + step_tokens], places[at:at + step_tokens]
            vectors = [self.inputs.take(near[:, k], axis=0) for k in range(CONTEXT)]
            wanted = sum(v * d for v, d in zip(vectors, self.distance, strict=True))
            wanted[:, -1] = 1
            noise = np.minimum(np.searchsorted(class_ends, rng.random(noise_words), "right"), len(class_ends) - 1)
            to_wanted, to_classes = _contrast(wanted, self.classes, unit, noise)
            to_wanted += from_numbers[at:at + step_tokens]
            to_wanted[:, -1] = 0
            to_distance = np.stack([np.einsum("ij,ij->j", to_wanted, v) for v in vectors])
            # Sums for the inputs that occur, each at the last place where it does.
            flat = near.T.ravel()
            places_of[flat] = np.arange(len(flat))
            last = places_of[flat]
            there = np.flatnonzero(last == np.arange(len(flat)))
            to_inputs = _summed(last, np.concatenate([to_wanted * d for d in self.distance]), len(flat)).take(there, axis=0)
            there = flat[there]
            inputs, square = self.inputs.take(there, axis=0), squares[0].take(there, axis=0)
            _move(inputs, square, to_inputs, len(unit), rate)
            self.inputs[there], squares[0][there] = inputs, square
            _move(self.distance, squares[1], to_distance, len(unit), rate)
            _move(self.classes, squares[2], to_classes, len(unit), rate)
        used[0] += np.bincount(context.ravel(), minlength=len(used[0]))
        used[3] += np.bincount(number, minlength=len(used[3]))
        for k in (1, 2):
            used[k] += len(number)


def _numbered(texts: pa.Array, vocabulary: Vocabulary,
              characters: int = 1_000_000) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For about so many characters at a time: tokens that are not frequent words, tokens per text, each token's number and its context.

    Words are looked up for eight times as many at once, since each look-up first hashes the vocabulary.
    """
    end = vocabulary.words[END]
    for many in _portions(texts, 8 * characters):
        words, lengths = split_words(many)
        found = pc.fill_null(pc.index_in(words, vocabulary.frequent), -1).to_numpy()
        text = word = 0
        for size in map(len, _portions(many, characters)):
            own = lengths[text:text + size]
            last = word + own.sum()
            yield _in_context(words[word:last], np.append(found[word:last], end if end < len(vocabulary.words) else -1),
                              own + 1, vocabulary)
            text, word = text + size, last


def _in_context(words: pa.Array, found: np.ndarray, lengths: np.ndarray,
                vocabulary: Vocabulary) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """``found`` has the number of each frequent word, else -1, and that of the end."""
    ends = np.cumsum(lengths) - 1
    inside = np.ones(lengths.sum(), bool)
    inside[ends] = False
    places = np.full(len(inside), len(words))
    places[inside] = np.arange(len(words))
    numbers = found[places].astype(np.int64)
    rare = np.flatnonzero(numbers < 0)
    others = pa.concat_arrays([words, pa.array([END])]).take(pa.array(places[rare]))
    numbers[rare] = vocabulary.pooled(others)
    start = len(vocabulary.share)
    first = ends + 1 - lengths
    context = np.full((len(numbers), CONTEXT), start)
    for k in range(CONTEXT):
        context[k + 1:, k] = numbers[:max(0, len(numbers) - k - 1)]
        for late in range(k + 1):
            context[np.minimum(first + late, len(numbers) - 1)[lengths > late], k] = start
    return others, lengths, numbers, context


def _portions(column: pa.Array, characters: int = 1_000_000) -> Iterator[pa.Array]:
    """Slices of about so many characters; a longer text stands alone."""
    start, size = 0, 0
    for at, length in enumerate(pc.fill_null(pc.utf8_length(column), 0).to_pylist()):
        if at > start and size + length > characters:
            yield column.slice(start, at - start)
            start, size = at, 0
        size += length
    if start < len(column):
        yield column.slice(start)


def _slices(tokens: int, piece_tokens: int, growth: int = 4) -> list[tuple[float, float]]:
    """Bounds of the parts of a corpus that the rounds learn from: the first is one piece at most, each next bound ``growth`` times higher."""
    bounds = [1.0]
    while bounds[0] * tokens > piece_tokens:
        bounds.insert(0, bounds[0] / growth)
    return list(zip([0.0, *bounds], bounds))


def train(documents: DataFrame, vocabulary: Vocabulary, piece_tokens: int = 1_000_000, noise_words: int = 32,
          step_tokens: int = 2048, rate: float = 0.1) -> LogBilinear:
    """Fit the model once on every token of ``documents`` (doc_id and text); its size follows the vocabulary.

    Rounds learn from ever larger parts of the corpus. Within a round, pieces of
    ``piece_tokens`` are learnt side by side from the same start, however many
    tasks there are, and averaged; the next round starts from there.
    """
    spark = documents.sparkSession
    model = LogBilinear.start(vocabulary)
    size = model.inputs.shape[1]
    scales = np.full(sum(map(len, model.parts)), 0.1, np.float32)
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    slices = _slices(vocabulary.tokens, piece_tokens)
    for number, (low, high) in enumerate(slices):
        sent = spark.sparkContext.broadcast((model, scales))
        blocks = -(-len(scales) // 2048)

        def fit(batches: Iterator[pa.RecordBatch], sent=sent, number=number,
                blocks=blocks) -> Iterator[pa.RecordBatch]:
            first, scales = sent.value
            rng = np.random.default_rng(number)
            start = np.column_stack((np.concatenate(first.parts), scales))
            sums, weights = np.zeros_like(start), np.zeros(len(start), np.float32)
            ends = np.cumsum([len(p) for p in first.parts])[:-1]

            def piece(portions: Iterator[tuple]) -> bool:
                model, learnt = first.with_rows(start[:, :-1].copy()), 0
                squares = np.split(np.repeat(start[:, -1:] ** 2, size, axis=1), ends)
                used = [np.zeros(len(p), np.float32) for p in model.parts]
                for _, _, numbers, context in portions:
                    model.fit(context, numbers, squares, used, rng, noise_words, step_tokens, rate)
                    learnt += len(numbers)
                    if learnt >= piece_tokens:
                        break
                if learnt:
                    # A short last piece has learnt less, so it counts for less.
                    own = np.concatenate(used) * np.float32(learnt / piece_tokens)
                    some = np.flatnonzero(own)
                    rows = np.column_stack((np.concatenate(model.parts)[some],
                                            np.sqrt(np.concatenate(squares)[some].mean(axis=1))))
                    sums[some] += own[some, None] * rows
                    weights[some] += own[some]
                return learnt >= piece_tokens

            portions = chain.from_iterable(_numbered(batch.column(0), first.vocabulary, piece_tokens) for batch in batches)
            while piece(portions):
                pass
            for block in range(blocks):
                places = np.arange(block, len(sums), blocks)
                places = places[weights[places] > 0]
                if len(places):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), *[pa.array([a.tobytes()], pa.binary()) for a in (
                            places.astype(np.int32), weights[places],
                            (sums[places] / weights[places, None]).astype(np.float16))]],
                        ["block", "places", "weights", "rows"])

        def average(copies: pa.Table) -> pa.Table:
            places, weights, rows = (np.frombuffer(b"".join(copies[c].to_pylist()), kind) for c, kind in (
                ("places", np.int32), ("weights", np.float32), ("rows", np.float16)))
            found, place = np.unique(places, return_inverse=True)
            total = np.bincount(place, weights)
            rows = _summed(place, rows.reshape(len(places), -1) * weights[:, None], len(found)) / total[:, None]
            return pa.table({"places": pa.array([found.tobytes()], pa.binary()),
                             "rows": pa.array([rows.astype(np.float32).tobytes()], pa.binary())})

        part = documents.where((place >= low) & (place < high)).select("text")
        pieces = max(1, round((high - low) * vocabulary.tokens / piece_tokens))
        # Only the last and largest part is learnt where it lies, by no more tasks than it has pieces.
        part = part.repartition(pieces) if number < len(slices) - 1 else part.coalesce(pieces)
        fitted = (part.mapInArrow(fit, "block long, places binary, weights binary, rows binary")
                  .groupBy("block").applyInArrow(average, "places binary, rows binary").toArrow())
        rows = np.column_stack((np.concatenate(model.parts), scales))
        for places, values in zip(fitted["places"].to_pylist(), fitted["rows"].to_pylist(), strict=True):
            rows[np.frombuffer(places, np.int32)] = np.frombuffer(values, np.float32).reshape(-1, rows.shape[1])
        model, scales = model.with_rows(rows[:, :-1]), rows[:, -1]
        sent.unpersist()
    return model


def score_pool(wanted: np.ndarray, word: np.ndarray, learnt: np.ndarray, noise_words: int = 32,
               step_tokens: int = 2048, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Count in the learnt tokens, and natural log of the probability within the pool, of each token's word.

    The words' vectors are fitted on the tokens that are ``learnt``. Words
    without any share one more vector and the count 0.
    """
    counts = np.bincount(word[learnt], minlength=word.max() + 1)
    seen = np.flatnonzero(counts)
    unit = np.full(len(counts), len(seen))
    unit[seen] = np.arange(len(seen))
    unit, share = unit[word], np.append(counts[seen], 0) + SMOOTHING
    share /= share.sum()
    outputs = np.zeros((len(share), wanted.shape[1]), np.float32)
    square, rng = np.full(outputs.shape, 1e-2, np.float32), np.random.default_rng(len(word))
    own = np.flatnonzero(learnt)
    for at in range(0, len(own), step_tokens):
        some = own[at:at + step_tokens]
        noise = rng.choice(len(share), noise_words, p=share)
        _move(outputs, square, _contrast(wanted[some], outputs, unit[some], noise)[1], len(some), rate)
    return counts[word], _log_shares(wanted, outputs, share, unit)


def score_texts(documents: DataFrame, model: LogBilinear) -> DataFrame:
    """Score every text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``documents`` has doc_id, held_out and text; the model's vocabulary counts
    those not held out. Frequent words are scored where the text is. The others,
    a small share of the tokens and none of them frequent, meet in their pools.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        vocabulary = model.vocabulary
        base = np.log10(vocabulary.share)
        for batch in batches:
            done = 0
            for others, lengths, numbers, context in _numbered(batch.column(2), vocabulary):
                frequent = numbers < len(vocabulary.words)
                logs = model.log_probabilities(context, numbers) / np.log(10)
                owner = np.repeat(np.arange(len(lengths)), lengths)
                known = owner[frequent]
                rare = np.flatnonzero(~frequent)
                ends = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=len(lengths)))))
                rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(numbers[rare], pa.int32()), others,
                     *[pa.array(context[rare, k], pa.int32()) for k in range(CONTEXT)]],
                    ["pool", "word", *[f"before{k}" for k in range(CONTEXT)]]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(lengths)), batch.column(1).slice(done, len(lengths)),
                     pa.array(lengths), pa.array(np.bincount(known, minlength=len(lengths))),
                     pa.array(np.bincount(known, base[numbers[frequent]], len(lengths))),
                     pa.array(np.bincount(owner, logs, len(lengths))), rare],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
                done += len(lengths)

    def pool(tokens: pa.Table) -> pa.Table:
        model = sent.value
        context = np.stack([tokens[f"before{k}"].to_numpy() for k in range(CONTEXT)], axis=1)
        word = tokens["word"].combine_chunks().dictionary_encode()
        word = (word.combine_chunks() if isinstance(word, pa.ChunkedArray) else word).indices.to_numpy()
        counts, logs = score_pool(model.predict(context), word, ~tokens["held_out"].to_numpy())
        rows, place = np.unique(tokens["row"].to_numpy(), return_inverse=True)
        base = np.log10((counts + SMOOTHING) / model.vocabulary.total)
        return pa.table({"row": rows, "known": np.bincount(place, counts > 0).astype(np.int64),
                         "base": np.bincount(place, base), "logs": np.bincount(place, logs / np.log(10))})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    befores = ", ".join(f"before{k}: int" for k in range(CONTEXT))
    scored = stored(
        documents.select("doc_id", "held_out", "text").mapInArrow(
            score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, score double, "
                   f"rare array<struct<pool: int, word: binary, {befores}>>")
        .withColumn("row", F.monotonically_increasing_id()), "lm-scores")
    rare = (scored.select("row", "held_out", F.inline("rare")).groupBy("pool")
            .applyInArrow(pool, "row long, known long, base double, logs double")
            .groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "logs")]))
    filled = {c: F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "logs")}
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + filled["known"]).alias("n_known"),
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + filled["base"]).alias("base_score"), (F.col("score") + filled["logs"]).alias("score"))


def score_documents(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Train on all but one fold of ``documents`` and score every text of it.

    base_score sums the log10 smoothed frequency of each token, score its log10
    probability by the model; both include the end of the text. Words never seen
    in training have the share of one unseen word, in the model that of their
    pool. Null texts count as empty. Other columns are ignored.
    """
    rows = documents.select("doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), "text")
    learnt = rows.where(~F.col("held_out"))
    counts = stored(count_words(learnt), "lm-counts")
    return score_texts(rows, train(learnt, frequent_words(counts)))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(read_table(spark, data_dir, "documents"))
