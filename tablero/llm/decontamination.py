"""Find documents that hold test items of a benchmark."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.batches import text_slices
from tablero.llm.item_index import GROUPS, ItemIndex, plain_words, whole_score

#: Items that one index holds; more are searched for in several.
ITEMS_AT_ONCE = 20_000
SHINGLE = 5
#: Half the length of the passages in which short items are looked for, in words.
SHORTEST_STRIDE = 64

MATCHES = "array<struct<item_id:long,start_word:long,score:double,question_overlap:double,answer_overlap:double>>"


class ItemFinder:
    """Finds items in texts: passages are sieved, searched in an index and verified.

    Whether a text holds an item depends on these two alone.  An item's passages are as long
    as its own length calls for, and the index retrieves every item that could pass the
    verification, whatever weights the other items give to its words.
    """

    def __init__(self, items: list[tuple[int, str, str | None]], min_overlap: float):
        classes: dict[int, list[Item]] = {}
        for item_id, question, answer in items:
            item = Item(item_id, plain_words(question), plain_words(answer))
            classes.setdefault(item.stride, []).append(item)
        self.searches = [PassageSearch(stride, found, min_overlap) for stride, found in sorted(classes.items())]

    def find(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text, the items it holds with their best passage."""
        words = [plain_words(t) for t in texts]
        return [list(chain.from_iterable(parts)) for parts in zip(*(s.find(words) for s in self.searches), strict=True)]


class Item:
    """A test item: the words of its question and answer, and what of them a passage has."""

    def __init__(self, item_id: int, question: list[bytes], answer: list[bytes]):
        self.id, self.words, self.answer = item_id, question + answer, set(answer)
        self.size = min(SHINGLE, len(question))
        self.shingles = shingle_set(question, self.size)
        #: A passage is two strides long and starts at every stride, so the item lies whole in one.
        self.stride = max(SHORTEST_STRIDE, 1 << (len(self.words) - 1).bit_length())

    def overlaps(self, passage: list[bytes]) -> tuple[float | None, float | None]:
        """Shares of the question's shingles and of the answer's words that the passage has."""
        return (
            len(self.shingles & shingle_set(passage, self.size)) / len(self.shingles) if self.shingles else None,
            len(self.answer.intersection(passage)) / len(self.answer) if self.answer else None,
        )

    def least_score(self, scores: dict[bytes, float], min_overlap: float) -> float:
        """A score that every passage with ``min_overlap`` of both parts reaches.

        Each word's score is shared out among the shingles that have it.  A passage then
        scores at least the shares of its shingles, and the lowest ones give the bound.
        Words of the answer add to it as far as they can't all be in the question.
        """
        holders = Counter(word for shingle in self.shingles for word in set(shingle))
        shares = sorted(sum(scores[w] / holders[w] for w in set(shingle)) for shingle in self.shingles)
        others = sorted(scores[w] for w in self.answer if w not in holders)
        n_answer = ceil(len(self.answer) * min_overlap - 1e-9) - (len(self.answer) - len(others))
        return sum(shares[: ceil(len(shares) * min_overlap - 1e-9)]) + sum(others[: max(0, n_answer)])


class PassageSearch:
    """The search for items that share a stride."""

    def __init__(self, stride: int, items: list[Item], min_overlap: float):
        self.stride, self.items, self.min_overlap = stride, items, min_overlap
        #: The least score of each item as a share of the one for its own text.
        self.least: list[float] = []

        def goal(item: int, scores: dict[bytes, float]) -> float:
            least = items[item].least_score(scores, min_overlap)
            self.least.append(least / whole_score(item, scores))
            return least

        self.index = ItemIndex([i.words for i in items], goal)

    def find(self, words: list[list[bytes]]) -> list[list[tuple]]:
        """For each text, given as words, the items it holds with their best passage."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        strides = np.maximum(1, -(-sizes // self.stride))
        first = np.cumsum(strides) - strides
        terms = np.fromiter(map(self.index.terms.get, chain.from_iterable(words), repeat(-1)), np.int64, sizes.sum())
        place = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        stride = np.repeat(first, sizes) + place // self.stride
        known = terms >= 0
        n_terms = max(1, len(self.index.terms))
        stride, terms = np.divmod(np.unique(stride[known] * n_terms + terms[known]), n_terms)

        total = int(strides.sum())
        reach = np.zeros((total + 1, GROUPS), np.float32)
        if len(terms):
            starts = np.flatnonzero(np.diff(stride, prepend=-1))
            reach[stride[starts]] = np.add.reduceat(self.index.bounds[terms], starts)
        owner = np.repeat(np.arange(len(words)), strides)
        joined = np.append(owner[1:] == owner[:-1], False)  # strides that another one of their text follows
        reach = reach[:-1] + reach[1:] * joined[:, None]

        found: list[dict[int, tuple]] = [{} for _ in words]
        for k in np.flatnonzero(reach.max(axis=1) >= 1 - 1e-3).tolist():
            here = np.unique(terms[np.searchsorted(stride, k) : np.searchsorted(stride, k + 1 + joined[k])])
            start = (k - int(first[owner[k]])) * self.stride
            passage = words[owner[k]][start : start + 2 * self.stride]
            for at, score in self.index.search(here.tolist(), 1 - 1e-9):
                overlaps = self.items[at].overlaps(passage)
                shares = [o for o in overlaps if o is not None]
                best = found[owner[k]].get(at)
                if min(shares) >= self.min_overlap - 1e-9 and (best is None or sum(shares) > best[0]):
                    found[owner[k]][at] = (sum(shares), (self.items[at].id, start, score * self.least[at], *overlaps))
        return [[match for _, match in f.values()] for f in found]


def shingle_set(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(size)), strict=False))


def item_matches(text: Column | str, finder: ItemFinder) -> Column:
    """The items that each text holds, as an array; empty for a null text."""

    @F.arrow_udf(MATCHES)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["item_id", "start_word", "score", "question_overlap", "answer_overlap"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        for texts in batches:
            found = [rows for part in text_slices(texts) for rows in finder.find(part)]
            columns = zip(*(row for rows in found for row in rows), strict=True)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)] if any(found) else [pa.array([], k) for k in kinds]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(arrays, names))

    return matches(text)


def finders(items: DataFrame, min_overlap: float) -> Iterator[ItemFinder]:
    """Indexes of at most ``ITEMS_AT_ONCE`` items each, until all items are in one."""
    rows = items.select(F.col("item_id").cast("long"), "question", "answer").toLocalIterator()
    usable = (tuple(r) for r in rows if plain_words(r["question"]) or plain_words(r["answer"]))
    while part := list(islice(usable, ITEMS_AT_ONCE)):
        yield ItemFinder(part, min_overlap)


def find_test_items(docs: DataFrame, items: DataFrame, min_overlap: float = 0.6) -> DataFrame:
    """The test items that documents hold: a row for each document and item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, question, answer``.  Every
    passage of every document is a query to a BM25 index of the items.  All items are
    retrieved that it scores as high as their verification takes at least: the passage has
    to have ``min_overlap``, which is above 0, of the five-word shingles of the question and
    of the words of the answer.  So no item's matches depend on the other items.

    Returns ``doc_id, item_id, start_word, score, question_overlap, answer_overlap``, where
    ``start_word`` is the passage's place, ``score`` is a share of the item's score for its
    own text, and an overlap is null if the item lacks that
    part.  Items without words match nothing, repeated items and rows each count, and a
    null text holds none.  Other columns aren't read.

    Each task gets one index of bounded size; a larger set of items is searched for in parts.
    """
    found = None
    for finder in finders(items, min_overlap):
        rows = docs.select("doc_id", F.explode(item_matches("text", finder)).alias("m")).select("doc_id", "m.*")
        found = rows if found is None else found.union(rows)
    if found is None:
        found = docs.select("doc_id", F.explode(F.array().cast(MATCHES)).alias("m")).select("doc_id", "m.*")
    return found


def without_test_items(docs: DataFrame, items: DataFrame, min_overlap: float = 0.6) -> DataFrame:
    """The rows of ``docs`` that hold no test item (see ``find_test_items``), with all columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("row_text"))
    for finder in finders(items, min_overlap):
        rows = rows.where(F.size(item_matches("row_text", finder)) == 0)
    return rows.select("row.*")


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items given as one text (``item_id, text``): the last sentence is the answer.

    An item of a single sentence is all question.
    """
    last = r"(?s)^(.*[.?!])\s+(\S.*)$"
    both = F.col("text").rlike(last)
    return benchmark.select(
        "item_id",
        F.when(both, F.regexp_extract("text", last, 1)).otherwise(F.col("text")).alias("question"),
        F.when(both, F.regexp_extract("text", last, 2)).alias("answer"),
    )
