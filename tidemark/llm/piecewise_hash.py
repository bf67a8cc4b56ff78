"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes decides where a text is cut: at block size
2^k wherever its lowest k bits are zero. Each piece becomes one letter, so an edit
changes the letters near it and leaves the others. Pieces are between a quarter of
the block size and twice as long as it, so repetitive texts, whose hashes cut at every
turn or never, are described as closely as any other. A fingerprint holds the letters at
the block size that suits the length of the text and at twice that size; two
fingerprints are compared by edit distance where their block sizes meet.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 7
# A text has this many blocks at least, where it is long enough, and less than twice as many.
BLOCKS = 32
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_FACTOR, _STIR = np.uint32(0x01000193), np.uint32(0x9E3779B1)
# Bytes hashed at a time.
_SLICE = 1 << 20


def cut_sizes(data: bytes) -> np.ndarray:
    """For each byte the largest k at which a piece of block size 2^k ends behind it."""
    out = np.empty(len(data), np.uint8)
    for start in range(0, len(data), _SLICE):
        before = min(start, WINDOW - 1)
        one = np.frombuffer(data, np.uint8, min(_SLICE, len(data) - start) + before, start - before).astype(np.uint32)
        rolling = one.copy()
        factor = _FACTOR
        for back in range(1, WINDOW):
            rolling[back:] += one[:-back] * factor
            factor = np.uint32(int(factor) * int(_FACTOR) & 0xFFFFFFFF)
        rolling ^= rolling >> np.uint32(15)
        rolling *= _STIR
        rolling ^= rolling >> np.uint32(16)
        out[start:start + _SLICE] = np.bitwise_count((rolling & -rolling) - np.uint32(1))[before:]
    return out


def _signature(data: bytes, sizes: np.ndarray, block: int) -> str:
    """One letter per piece at block size 2^block."""
    cuts = (np.flatnonzero(sizes >= block) + 1).tolist()
    shortest, longest = max(1, (1 << block) // 4), 2 << block
    start, pieces = 0, []
    view, digest = memoryview(data), xxhash.xxh32_intdigest
    while start < len(data):
        at = bisect_left(cuts, start + shortest)
        end = cuts[at] if at < len(cuts) else len(data)
        if end > start + longest:
            # No cut in reach: the last of the places closest to one, so that repetitive texts are cut alike after an edit.
            end = start + longest - int(sizes[start + shortest - 1:start + longest][::-1].argmax())
        # A short piece is hashed with the bytes that led to its cut, else single characters would look alike.
        pieces.append(digest(view[max(0, min(start, end - WINDOW)):end]) >> 26)
        start = end
    return _LETTERS[pieces].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``k:letters:letters`` at block sizes 2^k and 2^(k+1); ``0::`` for an empty or null text."""
    data = (text or "").encode()
    if not data:
        return "0::"
    sizes = cut_sizes(data)
    block = max(0, (len(data) // BLOCKS).bit_length() - 1)
    return f"{block}:{_signature(data, sizes, block)}:{_signature(data, sizes, block + 1)}"


def likeness(a: Column, b: Column) -> Column:
    """Similarity of two fingerprints from 0 to 1: 1 less the edit distance over the longer signature.

    The best value counts where both signatures can be compared. Fingerprints
    whose block sizes are further apart than a factor of two give 0, equal ones 1.
    """
    (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = ([F.split_part(x, F.lit(":"), F.lit(k)) for k in (1, 2, 3)]
                                                              for x in (a, b))
    step = size_a.cast("int") - size_b.cast("int")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest).otherwise(0.0)

    return (F.when(a == b, 1.0).when(step == 0, F.greatest(alike(fine_a, fine_b), alike(coarse_a, coarse_b)))
            .when(step == 1, alike(fine_a, coarse_b)).when(step == -1, alike(coarse_a, fine_b)).otherwise(0.0))


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with each text column named in ``columns`` replaced by a fingerprint column of the given name.

    Every row is treated for itself: repeated rows have equal fingerprints, null
    and empty texts that of the empty text. An empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in columns]
    if clash := set(kept) & set(columns.values()):
        raise ValueError(f"columns exist already: {sorted(clash)}")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([fingerprint(t.as_py()) for t in batch.column(c)], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], [*kept, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept]
    return rows.mapInArrow(compute, ", ".join([*fields, *(f"`{name}` string" for name in columns.values())]))
