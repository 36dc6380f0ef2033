"""Ranked lexical search: the documents that share the most telling terms with a query.

A document's score is an inner product of its term frequencies and the query's term
weights.  Each task keeps its documents in ball trees: a node's centre and radius bound the
score of every document below it, so most subtrees are never looked at, and what is left is
scored exactly, in integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablero.llm.ranking import first_rows
from tablero.llm.storage import scratch, stored

#: Terms are runs of ASCII letters, digits and anything beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Terms of the queries that one pass over the documents answers.
BLOCK_TERMS = 100_000
TREE_ROWS, LEAF_ROWS = 4096, 64


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class Vectors:
    """Sparse vectors, none of them empty, with the ``values`` that scores sum and their ``scaled`` coordinates."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    scaled: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Vectors(self.ids[rows], starts, self.terms[at], self.values[at], self.scaled[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.scaled * dense[self.terms], self.starts[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        own = slice(self.starts[row], self.starts[row + 1])
        return np.bincount(self.terms[own], self.scaled[own], width)


@dataclass
class Ball:
    """A node: all its vectors lie within ``radius`` of ``centre``; a leaf holds them.

    ``above`` has, for each term, how far they exceed the centre.  It gives a smaller radius
    where only a query's terms count.
    """

    centre: np.ndarray
    radius: float
    above: np.ndarray
    halves: tuple[Ball, Ball] | None
    vectors: Vectors | None

    def bound(self, terms: np.ndarray, scaled: np.ndarray, norm: float) -> float:
        """No vector below has a greater inner product with the query, rounding errors included."""
        above = self.above[terms]
        return (self.centre[terms] @ scaled + norm * min(self.radius, float(np.sqrt(above @ above)))) * (1 + 1e-9) + 1


def ball_tree(vectors: Vectors, width: int) -> Ball:
    """The tree of ``vectors`` over ``width`` terms.  Nodes are halved between two vectors far apart."""
    n = len(vectors.ids)
    centre = np.bincount(vectors.terms, vectors.scaled, width) / n
    norms = np.add.reduceat(vectors.scaled**2, vectors.starts[:-1])
    away = norms - 2 * vectors.dot(centre) + centre @ centre
    radius = float(np.sqrt(max(0.0, away.max()) + 1e-12 * norms.max()))
    above = np.zeros(width)
    np.maximum.at(above, vectors.terms, vectors.scaled)
    above -= centre
    if n <= LEAF_ROWS:
        return Ball(centre, radius, above, None, vectors)
    one = vectors.dense(int(away.argmax()), width)
    other = vectors.dense(int((norms - 2 * vectors.dot(one)).argmax()), width)
    order = np.argsort(vectors.dot(other - one), kind="stable")
    halves = tuple(ball_tree(vectors.take(np.sort(half)), width) for half in np.array_split(order, 2))
    return Ball(centre, radius, above, halves, None)


@dataclass
class Query:
    """Weights by term, and the best documents found so far."""

    terms: np.ndarray
    weights: np.ndarray
    scaled: np.ndarray
    scores: np.ndarray
    ids: np.ndarray

    def search(self, tree: Ball, k: int, dense: np.ndarray) -> None:
        """Take over documents of ``tree`` that belong to the best ``k``; ``dense`` is all zeros, also afterwards."""
        norm, number = float(np.sqrt(self.scaled @ self.scaled)), count()
        nodes = [(-tree.bound(self.terms, self.scaled, norm), next(number), tree)]
        dense[self.terms] = self.weights
        while nodes:
            bound, _, node = heappop(nodes)
            if len(self.scores) == k and -bound < self.scores[-1]:
                break
            for half in node.halves or ():
                heappush(nodes, (-half.bound(self.terms, self.scaled, norm), next(number), half))
            if node.vectors:
                self.add(node.vectors, k, dense)
        dense[self.terms] = 0

    def add(self, vectors: Vectors, k: int, dense: np.ndarray) -> None:
        found = np.add.reduceat(vectors.values * dense[vectors.terms], vectors.starts[:-1])
        good = found >= (self.scores[-1] if len(self.scores) == k else 1)
        scores, ids = np.concatenate([self.scores, found[good]]), np.concatenate([self.ids, vectors.ids[good]])
        best = np.lexsort((ids, -scores))[:k]
        self.scores, self.ids = scores[best], ids[best]


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, Counter[bytes]]]]:
    """Different rows of ``item_id, text`` with the terms of their texts, in blocks of bounded size."""
    block, size = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        terms = Counter(terms_of((row["text"] or "").encode()))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((row["item_id"], terms))
            size += len(terms)
    if block:
        yield block


def term_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, tf`` for every document with a term: all its terms counted, and those of the vocabulary."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, starts, found = [], [], [0], ([], [])
            for row, text in enumerate(batch.column("text").cast(pa.large_binary())):
                terms = terms_of(text.as_py() or b"")
                if terms:
                    known = [(vocabulary[t], n) for t, n in Counter(terms).items() if t in vocabulary]
                    for column, values in zip(found, zip(*known, strict=True), strict=False):
                        column.extend(values)
                    rows.append(row)
                    sizes.append(len(terms))
                    starts.append(starts[-1] + len(known))
            lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32())) for x in found]
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.record_batch([ids, pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n long, terms array<int>, tf array<int>")


def best_by_task(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, k: int) -> DataFrame:
    """``query, doc_id, score``: the best ``k`` documents for each query among those of each task.

    ``vectors`` has ``doc_id, m, terms, tf``, where ``m`` is the document's length penalty;
    ``queries`` has the terms of each query and how often it has them.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots, dense, none = np.sqrt(weights), np.zeros(len(weights), np.int64), np.zeros(0, np.int64)
        asked = [Query(terms, n * weights[terms], n * roots[terms], none, none) for terms, n in queries]
        for rows in gathered(batches):
            terms = rows.column("terms").combine_chunks()
            starts = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
            ids = terms.flatten().to_numpy()
            tf = rows.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64)
            values = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(rows.column("m").to_numpy(), np.diff(starts)))
            tree = ball_tree(Vectors(rows.column("doc_id").to_numpy(), starts, ids, values, values * roots[ids]), len(weights))
            for query in asked:
                query.search(tree, k, dense)
        numbers = np.repeat(np.arange(len(asked)), [len(q.ids) for q in asked])
        found = [np.concatenate([none, *(getattr(q, name) for q in asked)]) for name in ("ids", "scores")]
        yield pa.record_batch([pa.array(c) for c in (numbers, *found)], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches, ``TREE_ROWS`` at a time."""
    waiting, n = [], 0
    for batch in batches:
        for start in range(0, len(batch), TREE_ROWS):
            waiting.append(batch.slice(start, TREE_ROWS))
            n += len(waiting[-1])
            if n >= TREE_ROWS:
                yield pa.Table.from_batches(waiting)
                waiting, n = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query, the best with rank 1.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``.  A document's score
    sums, over the query's terms with their repeats, the term's weight times its saturated
    frequency: rare terms weigh more, repeats in a document count less and less, and
    terms of long documents count less.  All arithmetic after the weights is in integers.

    Equal scores rank by ascending ``doc_id``.  Documents with score 0 are never returned, so a
    query may get fewer rows, or none.  Repeated documents rank one after the other; equal
    queries are asked once, and different texts with one ``item_id`` separately.  Documents
    without an id count in the statistics but aren't returned.  Other columns are ignored.
    """
    spark, item = docs.sparkSession, queries.schema["item_id"]
    out = spark.createDataFrame([], StructType([item])).selectExpr("item_id", "0 rank", "0L doc_id", "0L score")
    for block in query_blocks(queries):
        asked = StructType([StructField("query", LongType()), item])
        items = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], asked)
        out = out.union(_answers(docs, block, k).join(items, "query").select("item_id", "rank", "doc_id", "score"))
    return out


def _answers(docs: DataFrame, block: list[tuple[object, Counter[bytes]]], k: int) -> DataFrame:
    """``query, rank, doc_id, score`` for one block of queries, numbered in its order."""
    vocabulary = {t: n for n, t in enumerate(dict.fromkeys(t for _, terms in block for t in terms))}
    with scratch(docs.sparkSession) as keep:
        vectors = keep(term_frequencies(docs, vocabulary))
        n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        weights = np.array([int(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
        penalty = F.expr(f"75 + (25 * n * {n_docs}L) div {max(1, n_terms)}L").alias("m")
        rows = vectors.where("doc_id is not null and size(terms) > 0").select("doc_id", penalty, "terms", "tf")
        asked = [(np.array([vocabulary[t] for t in terms]), np.array(list(terms.values()))) for _, terms in block]
        found = keep(best_by_task(rows, asked, weights, k))
        return stored(first_rows(found, ["query"], [F.desc("score"), F.asc("doc_id")], k))
