"""An interpolated modified Kneser-Ney model of word n-grams, counted, joined and applied in Spark.

The model is a table with a row for each n-gram of the texts it is trained on, however many
there are.  A text's log probability is a sum over its n-grams: each has a weight for what
its last word gains over the shorter context, and for what it leaves to words that never
followed it.  So a text is scored by one join of its n-grams with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.storage import scratch, stored
from tablero.llm.text_statistics import words_of

ORDER = 3
#: Stands for the end of a text; no word has a line feed.
END = "\n"
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Texts whose n-grams are counted at a time.
SLICE = 500
#: At most so many of the model's n-grams, the most frequent ones, are looked up in the tasks that read texts: 64 MB.
FREQUENT = 1 << 22
#: Bits of the map of known n-grams.
KNOWN_BITS = 1 << 28


@dataclass
class Model:
    """``weights`` has ``gram, weight, n``; ``unseen`` is the log2 probability of an unknown word.

    ``n`` tells frequent n-grams from rare ones.
    """

    weights: DataFrame
    unseen: float


def word_hashes(text: Column | str) -> Column:
    """A hash for each word of a text, and for its end."""
    return F.transform(F.concat(words_of(F.col(text)), F.array(F.lit(END))), lambda word: F.xxhash64(word))


def grams(words: np.ndarray) -> list[np.ndarray]:
    """For each order from 1 on, a number for each n-gram of a text, given its words' hashes."""
    levels = [words.view(np.uint64)]
    while len(levels) < ORDER:
        levels.append(levels[-1][:-1] * BASE + levels[0][len(levels) :])
    return levels


def count_grams(texts: DataFrame) -> DataFrame:
    """``size, gram, context, ending, n`` over all rows of ``texts`` (``text``).

    ``context`` is the n-gram without its last word, ``ending`` without its first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                levels = [grams(t.values.to_numpy()) for t in batch.column(0).slice(start, SLICE)]
                for size in range(1, ORDER + 1):
                    gram, first, n = np.unique(np.concatenate([t[size - 1] for t in levels]), return_index=True, return_counts=True)
                    parts = [np.zeros(len(gram), np.uint64)] * 2
                    if size > 1:
                        shorter = [t[size - 2] for t in levels]
                        parts = [np.concatenate([s[:-1] for s in shorter])[first], np.concatenate([s[1:] for s in shorter])[first]]
                    columns = [np.full(len(gram), size), *(c.view(np.int64) for c in (gram, *parts)), n]
                    yield pa.record_batch([pa.array(c) for c in columns], ["size", "gram", "context", "ending", "n"])

    rows = texts.select(word_hashes("text")).mapInArrow(count, "size long, gram long, context long, ending long, n long")
    return rows.groupBy("size", "gram", "context", "ending").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, store: Callable[[DataFrame], DataFrame] = stored) -> Model:
    """The model of all rows of ``texts`` (``text``), its table written by ``store``.

    The highest order uses counts; each lower one counts the different words that come
    before an n-gram, and one for an n-gram that only starts texts.  Every order takes
    discounts of its own off counts of one, of two and of more.
    """
    with scratch(texts.sparkSession) as keep:
        counted = keep(count_grams(texts))
        levels = [counted.where(F.col("size") == ORDER)]
        for size in range(ORDER - 1, 0, -1):
            before = levels[-1].groupBy(F.col("ending").alias("gram")).agg(F.count("*").alias("before"))
            level = counted.where(F.col("size") == size).join(before, "gram", "left")
            levels.append(keep(level.withColumn("n", F.coalesce("before", F.lit(1))).drop("before")))
        words = levels.pop()
        discount = _discount(words)
        total, kinds, taken = (x or 0 for x in words.agg(F.sum("n"), F.count("*"), F.sum(discount)).first())
        unseen = (taken / total if total else 1.0) / (kinds + 1)
        lower = words.select("gram", ((F.col("n") - discount) / F.lit(max(total, 1)) + unseen).alias("p"), "n")
        weights = lower.select("gram", F.log2(F.col("p") / unseen).alias("weight"), "n")
        for level in reversed(levels):
            discount = _discount(level)
            contexts = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("rest"))
            rest = F.col("rest") * F.col("p")
            seen = keep(
                level.join(contexts, "context")
                .join(lower.select(F.col("gram").alias("ending"), "p"), "ending")
                .select("gram", ((F.col("n") - discount) / F.col("total") + rest).alias("p"), rest.alias("else"), level["n"])
            )
            weights = weights.union(seen.select("gram", F.log2(F.col("p") / F.col("else")), "n"))
            weights = weights.union(contexts.select("context", F.log2("rest"), "total"))
            lower = seen.select("gram", "p")
        merged = weights.groupBy("gram").agg(F.sum("weight").alias("weight"), F.max("n").alias("n"))
        return Model(store(merged), float(np.log2(unseen)))


def _discount(level: DataFrame) -> Column:
    """What is taken off a count ``n`` for words that never followed.

    It is estimated from how many n-grams have each low count, or half the count where one of
    these numbers is zero, as in very small texts.
    """
    seen = level.agg(*(F.count_if(F.col("n") == n) for n in range(1, 5))).first()
    one, two, more = 0.5, 1.0, 1.5
    if all(seen[:3]):
        share = seen[0] / (seen[0] + 2 * seen[1])
        one, two, more = (min(n - 0.05, max(0.1, n - (n + 1) * share * seen[n] / seen[n - 1])) for n in (1, 2, 3))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def text_key(text: str = "text") -> Column:
    """What texts are told apart by; null for a null or empty text."""
    return F.when(F.length(text) > 0, F.xxhash64(text))


@dataclass
class Lookup:
    """What the tasks that read texts know of a model.

    ``grams`` are its most frequent n-grams in order, with their ``weights``; ``known`` has a
    bit for each hash bucket that holds any n-gram of the model.
    """

    grams: np.ndarray
    weights: np.ndarray
    known: np.ndarray

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each n-gram, 0 if it isn't frequent, and whether the model's table has to be asked for it."""
        weight, rare = np.zeros(len(gram)), np.zeros(len(gram), bool)
        bit = gram & (KNOWN_BITS - 1)
        asked = np.flatnonzero(self.known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
        at = np.searchsorted(self.grams, gram[asked])
        at[at == len(self.grams)] = 0
        found = self.grams[at] == gram[asked] if len(self.grams) else np.zeros(len(asked), bool)
        weight[asked[found]] = self.weights[at[found]]
        rare[asked[~found]] = True
        return weight, rare


def lookup_of(weights: DataFrame) -> tuple[Lookup, Column]:
    """The lookup for a model's ``weights``, and a condition for the rows that it leaves to a join.

    Its size has a fixed bound.  A larger model only leaves more to the join.
    """
    level = F.floor(F.log2("n") * 4).cast("int")
    least, share, room = 1 << 30, 0.0, FREQUENT
    for row in weights.groupBy(level.alias("level")).count().sort(F.desc("level")).collect():
        least, share = row["level"], min(1.0, room / row["count"])
        room -= row["count"]
        if room <= 0:
            break
    # Of the last level that has room, a share by hash.
    is_frequent = (level > least) | ((level == least) & (F.pmod(F.xxhash64("gram"), F.lit(1000)) < int(share * 1000)))
    frequent = weights.where(is_frequent).select("gram", "weight").toArrow().sort_by("gram")
    bit = F.col("gram").bitwiseAND(KNOWN_BITS - 1) + 1
    parts = weights.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    known = np.zeros(KNOWN_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        known[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return Lookup(frequent["gram"].to_numpy(), frequent["weight"].to_numpy(), known), ~is_frequent


def perplexities(docs: DataFrame, model: Model, store: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """``text_key, perplexity`` per word for each different text of ``docs`` (``text``) that isn't empty.

    The weights of frequent n-grams are added up where a text is read, so no frequent n-gram
    is a key of the join.  N-grams that the model doesn't know add nothing and stay there too.
    The others are written by ``store`` and joined with the model's table.
    """
    lookup, rare_rows = lookup_of(model.weights)
    shared = docs.sparkSession.sparkContext.broadcast(lookup)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains, rest = [], []
            for text in batch.column(1):
                gram = np.concatenate(grams(text.values.to_numpy())).view(np.int64)
                weight, rare = shared.value.find(gram)
                gains.append(weight.sum())
                rest.append(gram[rare])
            n_words = pc.list_value_length(batch.column(1)).cast(pa.int64())
            yield pa.record_batch(
                [batch.column(0), n_words, pa.array(gains, "double"), pa.array(rest, pa.list_(pa.int64()))],
                ["text_key", "n_words", "gain", "rest"],
            )

    texts = docs.select(text_key().alias("text_key"), "text").where("text_key is not null")
    words = texts.select("text_key", word_hashes("text").alias("words"))
    rows = store(words.mapInArrow(score, "text_key long, n_words long, gain double, rest array<long>"))
    rest = rows.select("text_key", F.explode("rest").alias("gram"))
    found = rest.join(model.weights.where(rare_rows), "gram").groupBy("text_key").agg(F.sum("weight").alias("more"))
    # Copies of a text add up under its key, in words and in gains alike.
    sums = rows.groupBy("text_key").agg(F.sum("n_words").alias("n_words"), F.sum("gain").alias("gain"))
    mean = (F.col("gain") + F.coalesce("more", F.lit(0.0))) / F.col("n_words") + model.unseen
    return sums.join(found, "text_key", "left").select("text_key", F.pow(F.lit(2.0), -mean).alias("perplexity"))
