"""Ranked lexical search: the best documents for each of many queries, in one pass over the documents.

Queries of one set share terms. Terms that stand in the same queries are summed
once per document, and of these sums the pairs that most queries have in common
are mined and summed once as well. What comes out is a graph of partial scores in
which every query is the sum of a few nodes, most of them shared
(:func:`share_sums`). A task fills the graph for a block of documents at a time
and keeps each query's best documents so far, so neither the documents nor the
scores of a query meet in one place.

Scores follow BM25 in whole numbers, so they do not depend on the order of sums.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

TOP = 20
# A term is a run of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
# Bytes of text split at a time, and cells of the score table filled at a time.
_PIECE, _CELLS = 1 << 20, 4 << 20
# A set of queries goes over the documents together up to this many queries and terms.
BLOCK_QUERIES, BLOCK_TERMS = 1_000, 50_000


def count_terms(text: bytes | None) -> Counter:
    """How often each term stands in a UTF-8 text; nothing for null."""
    data, counts, start = (text or b"").translate(_TERM_BYTES), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


@dataclass
class SharedSums:
    """Partial sums over terms: node ``terms + k`` adds up the nodes ``parts[k]``; ``tops`` has each query's node."""

    terms: int
    parts: list[np.ndarray]
    tops: np.ndarray

    def fill(self, table: np.ndarray) -> np.ndarray:
        """Scores (queries x documents); the first ``terms`` rows of ``table`` hold what each term gives a document."""
        for k, members in enumerate(self.parts):
            np.sum(table[members], axis=0, out=table[self.terms + k])
        return table[self.tops]


def share_sums(queries: list[Counter]) -> SharedSums:
    """The graph of partial sums for queries given as counts of term numbers 0, 1, 2..."""
    users = defaultdict(list)
    for q, query in enumerate(queries):
        for term, count in query.items():
            for repeat in range(count):
                users[term, repeat].append(q)
    terms = 1 + max((term for term, _ in users), default=-1)
    parts: list[list[int]] = []

    def node(members: list[int]) -> int:
        if len(members) == 1:
            return members[0]
        parts.append(members)
        return terms + len(parts) - 1

    together = defaultdict(list)
    for (term, _), of in users.items():
        together[tuple(of)].append(term)
    needs: list[set[int]] = [set() for _ in queries]
    alone: list[list[int]] = [[] for _ in queries]
    for of, members in together.items():
        if len(of) == 1:
            alone[of[0]] += members
        else:
            # A node of its own even for one term, since repeats of a term can be shared differently.
            parts.append(members)
            for q in of:
                needs[q].add(terms + len(parts) - 1)
    while True:
        shared = Counter(pair for need in needs for pair in combinations(sorted(need), 2))
        taken: set[int] = set()
        for (a, b), count in sorted(shared.items(), key=lambda item: (-item[1], item[0])):
            if count < 2:
                break
            if a in taken or b in taken:
                continue
            taken |= {a, b}
            both = node([a, b])
            for need in needs:
                if a in need and b in need:
                    need -= {a, b}
                    need.add(both)
        if not taken:
            break
    for need, rest in zip(needs, alone, strict=True):
        parts.append([*sorted(need), *rest])
    tops = terms + len(parts) - len(queries) + np.arange(len(queries))
    return SharedSums(terms, [np.array(members, np.int64) for members in parts], tops)


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """Ids and term counts of the queries, a bounded number at a time."""
    ids, counts, size = [], [], 0
    for name, text in queries.toLocalIterator():
        terms = count_terms(None if text is None else text.encode())
        if ids and (len(ids) == BLOCK_QUERIES or size + len(terms) > BLOCK_TERMS):
            yield ids, counts
            ids, counts, size = [], [], 0
        ids, counts, size = [*ids, name], [*counts, terms], size + len(terms)
    if ids:
        yield ids, counts


def _document_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms with repeats) and the documents' counts of the numbered terms, without texts that have none."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, length, terms, counts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                found = count_terms(text.as_py())
                if found:
                    known = found.keys() & numbers.keys()
                    keep.append(row)
                    length.append(found.total())
                    terms.append([numbers[t] for t in known])
                    counts.append([found[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep, pa.int64())), pa.array(length, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>")


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """The first ``top`` rows of each query: columns query, score, whether the id is null, doc_id."""
    found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < top]


def _ranked_block(documents: DataFrame, ids: list, queries: list[Counter], top: int) -> DataFrame:
    numbers = {term: k for k, term in enumerate(sorted(set().union(*queries)))}
    rows = stored(_document_terms(documents, numbers), "search-terms")
    total, length = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the block of queries.
    holders = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holders.get(k, 0) + 1)))
                        for k in range(len(numbers))], np.int64)
    graph = share_sums([Counter({numbers[term]: n for term, n in query.items()}) for query in queries])
    height = graph.terms + len(graph.parts)
    width = max(16, _CELLS // max(height, 1))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.zeros((4, 0), np.int64), np.ones(len(ids), np.int64)
        table = np.zeros((height, width), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, width):
                batch = whole.slice(start, width)
                names, n, terms, counts = batch.columns
                document = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())
                term, tf = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
                m = 75 + 25 * n.to_numpy() * total // length
                table[:graph.terms] = 0
                table[term, document] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[document]))
                scores = graph.fill(table)[:, :len(n)]
                query, column = np.nonzero(scores >= least[:, None])
                missing, name = names.is_null().to_numpy(zero_copy_only=False), names.fill_null(0).to_numpy()
                best = _best(np.hstack((best, np.stack((query, scores[query, column], missing[column], name[column])))), top)
                last = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == top)
                least[last] = best[1, np.searchsorted(best[0], last, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[0]), pa.array(best[3], mask=best[2] == 1), pa.array(best[1])], ["query", "doc_id", "score"])

    found = rows.mapInArrow(rank, "query long, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    place = F.row_number()
    # In two steps, so that the best rows of thousands of tasks do not meet at once.
    part = Window.partitionBy("query", F.pmod(F.hash("doc_id"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", place.over(part)).where(F.col("rank") <= top)
    found = found.withColumn("rank", place.over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)
    names = documents.sparkSession.createDataFrame(list(enumerate(ids)), "query long, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for every row of ``queries``.

    ``documents`` has doc_id and text, ``queries`` has item_id and text; both ids
    are integers and other columns are ignored. Returns item_id, rank (from 1),
    doc_id and score. Equal scores stand by ascending doc_id, a null one last. A
    term that a query repeats counts each time. Null and term-free texts match
    nothing and count for no statistic. Rows of ``queries`` that share an id are
    ranked each for itself; repeated documents are ranked as often as they occur.

    The documents are read once for each block of ``BLOCK_QUERIES`` queries (fewer
    if these have more than ``BLOCK_TERMS`` terms).
    """
    names = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    ranked = [_ranked_block(documents, ids, terms, top) for ids, terms in _blocks(names)]
    nothing = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked) if ranked else nothing


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item, the first place to look for leaked test data."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
