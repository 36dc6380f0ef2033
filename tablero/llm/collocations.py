"""Phrase mining: word sequences that occur together more often than their parts suggest.

Each task numbers its words and counts phrases in a burst trie: small hash containers below a
few digits of the word numbers.  When it holds too many, whole subtrees leave it as sorted
runs, and Spark merges the runs of all tasks by the phrases' first words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.batches import text_slices
from tablero.llm.ranking import first_rows
from tablero.llm.storage import scratch, stored

#: Phrases that occur less often are no candidates.
LEAST = 10
#: A phrase goes if a longer one has this share of its occurrences, in percent.
COVERED = 50
#: Bits of a word number; a phrase of up to three words is one integer, with zeros for missing words.
WORD_BITS, DIGIT_BITS = 21, 7
#: Where the digits of a phrase are: those of the first word, then those of the second.
DIGITS = (42, 49, 56, 21, 28, 35)
#: Entries at which a container bursts, and at which subtrees leave the tries of a task.
BURST, FULL = 20_000, 600_000
#: Characters counted between two looks at the size.
SLICE = 1_000_000
#: A-Z become a-z, the marks and line ends that no phrase reaches across become line feeds.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
BREAK = b"\n"
SPACE, TAB, LINE_END = (pa.scalar(x, pa.large_binary()) for x in (b" ", b"\t", b"\n"))


class Trie:
    """Counts of integers in hash containers, one for each value of a digit."""

    def __init__(self, depth: int = 0) -> None:
        self.depth = depth
        self.children: dict[int, Counter[int] | Trie] = {}

    def __len__(self) -> int:
        return sum(map(len, self.children.values()))

    def add(self, phrases: np.ndarray) -> None:
        digits = ((phrases >> DIGITS[self.depth]) % (1 << DIGIT_BITS)).astype(np.uint8)
        order = np.argsort(digits, kind="stable")
        ends = np.cumsum(np.bincount(digits, minlength=1 << DIGIT_BITS))
        for digit in np.unique(digits).tolist():
            own = phrases[order[ends[digit - 1] if digit else 0 : ends[digit]]]
            child = self.children.setdefault(digit, Counter())
            if isinstance(child, Trie):
                child.add(own)
            else:
                child.update(own.tolist())
                if len(child) > BURST and self.depth + 1 < len(DIGITS):
                    self.children[digit] = burst = Trie(self.depth + 1)
                    burst.take(child)

    def take(self, container: Counter[int]) -> None:
        """Deal the entries of a container that has burst out to the children."""
        for phrase, n in container.items():
            self.children.setdefault((phrase >> DIGITS[self.depth]) % (1 << DIGIT_BITS), Counter())[phrase] = n

    def items(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for child in self.children.values():
            if isinstance(child, Trie):
                yield from child.items()
            else:
                yield np.fromiter(child, np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))

    def cut(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remove whole subtrees, the largest first, until ``keep`` entries are left."""
        size = len(self)
        for digit in sorted(self.children, key=lambda d: len(self.children[d]), reverse=True):
            if size <= keep:
                return
            gone = Trie(self.depth)
            gone.children[digit] = self.children.pop(digit)
            size -= len(gone)
            yield from gone.items()


class PhraseCounts:
    """The phrases of one language in a task."""

    def __init__(self) -> None:
        self.trie, self.n_words = Trie(), 0
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__, {})
        self.numbers[BREAK]  # is 0

    def add(self, texts: list[bytes]) -> None:
        words = []
        for text in texts:
            for piece in text.translate(LETTERS).split(BREAK):
                words += piece.split()
                words.append(BREAK)
        first = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        second, third = np.append(first[1:], 0), np.append(first[2:], [0, 0])[: len(first)]
        one = first << 2 * WORD_BITS
        two = one | second << WORD_BITS
        self.n_words += int(np.count_nonzero(first))
        self.trie.add(np.concatenate([one[first > 0], two[(first > 0) & (second > 0)], (two | third)[(first > 0) & (second > 0) & (third > 0)]]))

    def runs(self, keep: int, n_prefixes: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Sorted runs of the subtrees that leave the trie: their prefix numbers, and a line for each phrase.

        Phrases that begin with the same two words have the same prefix number in every task.
        A line is ``phrase TAB n``, or ``phrase`` if it was found once; the empty phrase stands
        for all words.
        """
        yield np.zeros(1, np.int64), pa.array([f"\t{self.n_words}"])
        self.n_words = 0
        parts = list(self.trie.cut(keep))
        if parts:
            phrases, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            hashes = np.fromiter(map(crc32, self.numbers), np.int64, len(self.numbers))
            numbers = [phrases >> shift & (1 << WORD_BITS) - 1 for shift in (2 * WORD_BITS, WORD_BITS, 0)]
            prefixes = (hashes[numbers[0]] + 31 * hashes[numbers[1]]) % n_prefixes
            order = np.lexsort((phrases, prefixes))
            words = pa.array(self.numbers, pa.large_binary())
            columns = [words.take(pa.array(x[order], mask=x[order] == 0)) for x in numbers]
            text = pc.binary_join_element_wise(*columns, SPACE, null_handling="skip")
            counts = pa.array(n[order], mask=n[order] == 1).cast(pa.string()).cast(pa.large_binary())
            lines = pc.binary_join_element_wise(text, counts, TAB, null_handling="skip")
            starts = np.flatnonzero(np.diff(prefixes[order], prepend=-1))
            lists = pa.LargeListArray.from_arrays(pa.array(np.append(starts, len(order))), lines)
            yield prefixes[order][starts], pc.binary_join(lists, LINE_END).cast(pa.large_string()).cast(pa.string())
        if not self.trie.children:
            self.__init__()


def phrase_runs(docs: DataFrame, n_prefixes: int) -> DataFrame:
    """``lang, prefix, run``: what each task has counted in its part of ``docs`` (``text, lang``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, PhraseCounts] = defaultdict(PhraseCounts)

        def runs(keep: int = 0) -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                for prefixes, lines in own.runs(keep, n_prefixes):
                    yield pa.record_batch([pa.array([lang] * len(lines)), pa.array(prefixes), lines], ["lang", "prefix", "run"])

        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text"), SLICE):
                by_lang = defaultdict(list)
                for lang, text in zip(batch.column("lang").slice(start, len(texts)).to_pylist(), texts, strict=True):
                    by_lang[lang].append(text.encode())
                start += len(texts)
                for lang, own in by_lang.items():
                    counts[lang].add(own)
                if sum(len(c.trie) for c in counts.values()) > FULL:
                    yield from runs(FULL // 2 // len(counts))
                if any(len(c.numbers) > 1 << WORD_BITS - 1 for c in counts.values()):
                    yield from runs()
        yield from runs()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(read, "lang string, prefix long, run string")


def merged_counts(runs: DataFrame) -> DataFrame:
    """``lang, phrase, n``: the runs of all tasks added up.  Each prefix is merged where its runs have been sent."""
    lines = runs.repartition("prefix").select("prefix", "lang", F.explode(F.split("run", "\n")).alias("line"))
    lines = lines.withColumn("line", F.split("line", "\t"))
    n = F.sum(F.coalesce(F.get("line", F.lit(1)).cast("long"), F.lit(1)))
    return lines.groupBy("prefix", "lang", F.get("line", F.lit(0)).alias("phrase")).agg(n.alias("n")).drop("prefix")


def part(start: Column | int, size: Column | int) -> Column:
    """``size`` words of ``words`` from number ``start`` on, as a phrase."""
    return F.array_join(F.slice("words", F.lit(start) + 1, size), " ")


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` for phrases of two or more words, cut where the two parts are worst explained.

    ``a``, ``l`` and ``r`` count the phrase and its parts; the score is ``a * a / (l * r)`` in
    millionths, rounded down.
    """
    longer = counts.where(F.size("words") > 1)
    k = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", k.alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(0, F.col("k")).alias("left"), part(F.col("k"), F.size("words")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Products pass 64 bits, so they are decimals.
    score = F.expr("(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    return (
        scored.groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def covered_phrases(counts: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: phrases inside longer ones, with the count of the most frequent of those."""
    longer = counts.where(F.size("words") == 3)
    inner = F.explode(F.array(part(0, 2), part(1, 2))).alias("phrase")
    return longer.select("lang", "n", inner).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_phrases(docs: DataFrame, best: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of two and three words in each language.

    ``docs`` has ``text, lang``.  Words are separated by spaces and tabs, and no phrase reaches
    across a punctuation mark or a line end; only A-Z are lower-cased.  A phrase has to occur
    ten times, overlaps included, and goes if half of its occurrences lie in one longer
    phrase.  ``score`` compares it with its parts where it is cut worst (see
    ``weakest_cuts``); ``n`` counts all words of the language.

    Equal scores rank by descending ``a``, then by phrase.  A null language is ``und``, a null
    text is empty; repeated rows count each time.  Other columns are ignored.
    """
    with scratch(docs.sparkSession) as keep:
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        merged = merged_counts(phrase_runs(docs, 8 * partitions)).where((F.col("phrase") == "") | (F.col("n") >= LEAST))
        every = keep(merged.withColumn("words", F.split("phrase", " ")))
        counts = every.where("phrase <> ''")
        scored = weakest_cuts(counts).join(covered_phrases(counts), ["lang", "phrase"], "left")
        own = scored.where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True))).drop("longer")
        ranked = first_rows(own, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
        totals = every.where("phrase = ''").select("lang", "n")
        return stored(ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
