"""Near-duplicates by SimHash fingerprints, found with Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most two bits, some segment is equal in both and the next one differs in at
most two bits. The perfect Golay code (23, 12) maps every 23-bit string to the
one codeword within three bits; the codewords of a segment and of its
one-bit neighbours (one or six different ones) always have one in common with
those of a segment up to two bits away. So a key is an equal segment plus one of
these codewords for the next: about 16 keys per fingerprint, joined and then
verified by counting the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

HASH_SEED = 42
MAX_BITS = 2
# Segments of a fingerprint as (first bit, width).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011
# Buckets up to this size are compared pair by pair, larger ones by common neighbours.
PAIRWISE = 64

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_PLACE = np.arange(8, dtype=np.uint16) * 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the whole text as an unsigned integer.

    A-Z are lower-cased and shingles of words hashed with XXH64, repeats
    included; a text of fewer words is one shingle, one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    else:
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], HASH_SEED)
                  for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist(), strict=False)]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((octets + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 12-bit high parts by the generator, and the error of each remainder."""
    def remainder(x: int) -> int:
        for bit in range(22, 10, -1):
            if x >> bit & 1:
                x ^= GENERATOR << (bit - 11)
        return x

    high = np.array([remainder(i << 11) for i in range(4096)])
    errors = np.zeros(2048, np.int64)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[high[error >> 11] ^ (error & 2047)] = error
    return high, errors


def codeword_index(x: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword nearest to each 23-bit string."""
    high, errors = _golay()
    return (x ^ errors[high[x >> 11] ^ (x & 2047)]) >> 11


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of signed 64-bit fingerprints: (row numbers, keys), without repeats within a row."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i, exact in enumerate(parts):
        partner = (i + 1) % len(SEGMENTS)
        flips = np.concatenate(([0], 1 << np.arange(SEGMENTS[partner][1])))
        near = np.sort(codeword_index(parts[partner][:, None] ^ flips), axis=1)
        first = np.concatenate((np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]), axis=1)
        row, column = np.nonzero(first)
        rows.append(row)
        keys.append((i << 40) | (exact[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and the signed fingerprint of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(compute, f"doc_id {id_type}, print long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``MAX_BITS`` bits apart, as (a, b).

    Small buckets give their verified pairs. In large ones every fingerprint
    lists itself and its 64 one-bit neighbours: two are at most two bits apart
    exactly if their lists meet, so linking each list entry's owners to the
    smallest one connects the same fingerprints with work in proportion to their
    number.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, found = bucket_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(values[rows])], ["key", "print"])

    keyed = prints.select("print").mapInArrow(keys, "key long, print long")
    shared = stored(keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1"),
                    "simhash-buckets")
    few = shared.where(F.col("n") <= PAIRWISE)
    a, b = few.select("key", F.col("print").alias("a")), few.select("key", F.col("print").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    pairs = a.join(b, (a["key"] == b["key"]) & near).select("a", "b")
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    owners = (shared.where(F.col("n") > PAIRWISE).select("print").distinct()
              .select("print", F.explode(flips).alias("flip"))
              .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("near")))
    smallest = F.min("print").over(Window.partitionBy("near"))
    crowded = owners.select(F.col("print").alias("a"), smallest.alias("b")).where("a != b")
    return pairs.unionByName(crowded)


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``documents``.

    Documents whose fingerprints differ in at most two bits are linked;
    component_id is the smallest id that links reach, the document's own
    included. Null and blank texts have fingerprint zero and are linked like any
    other; null ids never name a component, and one of null ids alone has none.
    Equal fingerprints are merged before the search, so thousands of copies cost
    as much as one.
    """
    rows = stored(fingerprints(documents, shingle_words), "simhash-prints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected_components(near_links(prints)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(ids, "root").select("print", "component_id")
    hexed = F.lpad(F.lower(F.hex("print")), 16, "0")
    return rows.join(named, "print").select("doc_id", hexed.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with the one of smallest id of each component, all columns kept.

    Rows that share an id count as one document; rows without an id stay.
    """
    dropped = (near_duplicates(documents).where("doc_id != component_id")
               .select(F.col("doc_id").alias("__dropped")).distinct())
    return documents.join(dropped, documents["doc_id"] == dropped["__dropped"], "left_anti")
