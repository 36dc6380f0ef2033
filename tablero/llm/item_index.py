"""A BM25 index of test items that is searched with block-max WAND."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PLAIN = bytes.maketrans(PUNCTUATION + bytes(range(65, 91)), b" " * len(PUNCTUATION) + bytes(range(97, 123)))

K1, B = 1.2, 0.75
#: Postings that share one maximum, and groups of items that share one when passages are sieved.
BLOCK, GROUPS = 64, 128


def plain_words(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation, A-Z lower-cased."""
    return (text or "").encode().translate(PLAIN).split()


def whole_score(item: int, scores: dict[bytes, float]) -> float:
    """An item's score for its own text."""
    return sum(scores.values())


class ItemIndex:
    """Inverted lists of items by word.

    A word's weight for an item is its BM25 score divided by the item's ``goal``, which is
    given the item's number and the scores of its words.  So a passage that reaches the goal
    scores 1; unless another one is given, it has to hold the whole item.
    """

    def __init__(self, items: Iterable[list[bytes]], goal: Callable[[int, dict[bytes, float]], float] = whole_score):
        counts = [Counter(words) for words in items]
        self.sizes = sizes = np.array([max(1, c.total()) for c in counts])
        holders = Counter(word for c in counts for word in c)
        self.terms = {word: n for n, word in enumerate(holders)}
        idf = {w: np.log1p((len(counts) - n + 0.5) / (n + 0.5)) for w, n in holders.items()}
        lists: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        self.bounds = np.zeros((len(self.terms), GROUPS), np.float32)
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * sizes[item] / sizes.mean())
            scores = {w: idf[w] * n * (K1 + 1) / (n + norm) for w, n in c.items()}
            whole, group = goal(item, scores), item * GROUPS // len(counts)
            for word, score in scores.items():
                term = self.terms[word]
                lists[term].append((item, score / whole))
                self.bounds[term, group] = max(self.bounds[term, group], score / whole)
        self.items = [[i for i, _ in postings] for postings in lists]
        self.weights = [[w for _, w in postings] for postings in lists]
        self.block_max = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.list_max = [max(w) for w in self.weights]

    def search(self, terms: Iterable[int], threshold: float) -> list[tuple[int, float]]:
        """All items that the different ``terms`` score at least ``threshold`` for.

        The lists advance together in order of items.  The pivot is the first item that
        could reach the threshold by the lists' maxima; it is scored only if the maxima of
        its blocks allow it too, and else the lists skip to where a block ends.
        """
        found = []
        cursors = [[self.items[t][0], 0, t, self.list_max[t]] for t in terms]
        while cursors:
            cursors.sort()
            reach, last = 0.0, -1
            for last, cursor in enumerate(cursors):
                reach += cursor[3]
                if reach >= threshold:
                    break
            if reach < threshold:
                break
            pivot = cursors[last][0]
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            reach = 0.0
            following = cursors[last + 1][0] if last + 1 < len(cursors) else len(self.sizes)
            for _, start, term, _ in cursors[: last + 1]:
                items = self.items[term]
                at = bisect_left(items, pivot, start)
                if at < len(items):
                    reach += self.block_max[term][at // BLOCK]
                    following = min(following, items[min(len(items), (at // BLOCK + 1) * BLOCK) - 1] + 1)
            if reach >= threshold:
                following = pivot + 1
                self._advance(cursors, last, pivot)
                score = sum(self.weights[term][at] for item, at, term, _ in cursors if item == pivot)
                if score >= threshold:
                    found.append((pivot, score))
            self._advance(cursors, len(cursors) - 1, following)
        return found

    def _advance(self, cursors: list[list], last: int, item: int) -> None:
        """Move the first lists to their next entry at ``item`` or after; those at their end go."""
        for cursor in cursors[: last + 1]:
            if cursor[0] < item:
                items = self.items[cursor[2]]
                cursor[1] = bisect_left(items, item, cursor[1])
                cursor[0] = items[cursor[1]] if cursor[1] < len(items) else -1
        cursors[:] = [c for c in cursors if c[0] >= 0]
