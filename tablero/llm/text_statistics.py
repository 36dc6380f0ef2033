"""Counts of words, symbols and repetition for whole texts, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text has more than once.

    Windows are compared by a 64-bit hash of their words.
    """

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))

    def covered(ordered: Column) -> Column:
        """Words below the repeated windows, given (hash, start) in order."""

        def repeated(x: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(ordered, i + step)["hash"] == x["hash"], F.lit(False)) for step in (-1, 1)]
            return same[0] | same[1]

        starts = F.array_sort(F.transform(F.filter(ordered, repeated), lambda x: x["start"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            state,
            lambda s, start: F.struct(
                (s["n"] + start + WINDOW - F.greatest(start, s["end"])).alias("n"), (start + WINDOW).alias("end")
            ),
            lambda s: s["n"],
        )

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.array_sort(pairs), covered))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(windows(words), count))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every row of ``docs`` (``doc_id, text``); a null text has none of anything.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_upper`` capital letters; ``n_marks``, other characters of words that
    are neither letters nor digits; ``n_lines`` and ``n_distinct_words``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words in windows of
    five words that the text has more than once.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": repeated_lines(F.col("text")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_upper": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D#*$%&|<>]")),
        "n_lines": F.size(F.split("text", "\n")),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    return split.select("doc_id", *(c.cast("long").alias(name) for name, c in counts.items()))
