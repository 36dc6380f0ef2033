"""Removal of repeated and nearly repeated lines by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.storage import scratch, stored

SIMILARITY = 0.8
#: Buckets of word hashes whose occurrences are counted.
BUCKETS = 1 << 16
#: Words above which a line has parities for half its words too.
LONG = 60
#: Characters at a line's start and at its end by which near copies find the earliest of them.
EDGE = 24
BLANKS = "\t\x0b\x0c\r"


def lines_of(text: Column | str) -> Column:
    return F.split(text, "\n")


def words_of(line: Column) -> Column:
    """The words of a line, whatever white space stands between or around them."""
    for blank in BLANKS:
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def rarity_ranks(docs: DataFrame) -> Column:
    """An array with a rank for each bucket of word hashes, in the highest 7 bits; a higher one for more frequent words.

    The words of all ``docs`` (``text``) are counted.  A bucket's count is at least that
    of each of its words, so a word that is frequent never has a low rank.
    """
    words = docs.select(F.explode(words_of(F.replace("text", F.lit("\n"), F.lit(" ")))).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count().collect()
    ranks = {r["bucket"]: int(2 * log2(r["count"])) << 57 for r in counts}
    return F.split(F.lit(" ".join(str(ranks.get(i, 0)) for i in range(BUCKETS))), " ").cast("array<bigint>")


def _bucket(token: Column) -> Column:
    return token.bitwiseAND(BUCKETS - 1).cast("int")


def tokens_of(line: Column, ranks: Column) -> Column:
    """The different words of a line as numbers, the rarest first: 7 bits of rank, then 57 of hash."""

    def ranked(token: Column) -> Column:
        return F.get(ranks, _bucket(token)).bitwiseOR(F.shiftrightunsigned(token, 7))

    return F.sort_array(F.array_distinct(F.transform(F.transform(words_of(line), lambda word: F.xxhash64(word)), ranked)))


def least_overlap(size: Column) -> Column:
    """The common tokens that similar lines have, given the sum of their sizes."""
    return F.ceil(size * (SIMILARITY / (1 + SIMILARITY)) - 1e-9).cast("int")


def _first_tokens(tokens: Column) -> Column:
    """The rarest tokens of a line, of which every similar line has one among its own.

    A line so short that only an equal set is similar is represented by the whole set.
    31 bits of each token will do: a clash only adds a candidate.
    """
    size = F.size(tokens)
    count = size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1
    few = F.when(size * (1 - SIMILARITY) < SIMILARITY - 1e-9, F.array(F.xxhash64(tokens))).otherwise(
        F.slice(tokens, F.lit(1), count)
    )
    return F.transform(few, lambda token: token.bitwiseAND(0x7FFFFFFF).cast("int"))


def _parities(tokens: Column, one: Callable[[Column], Column] = lambda token: F.lit(1).cast("long")) -> Column:
    """64 bits, each set if an odd number of tokens belongs to it; ``one`` is 0 for tokens to leave out.

    Two sets differ in at least as many tokens as their parities do in bits.
    """

    def flipped(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", one(token), token.bitwiseAND(63).cast("int")))

    return F.aggregate(tokens, F.lit(0).cast("long"), flipped)


def _half_parities(tokens: Column) -> Column:
    """The parities of about half the tokens, by which long lines are told apart better; null for others."""
    return F.when(F.size(tokens) > LONG, _parities(tokens, lambda token: F.shiftright(token, 6).bitwiseAND(1)))


def _least_difference() -> Column:
    """Tokens in which lines ``a`` and ``b`` differ at least, by their parities."""
    every = F.col("parities_a").bitwiseXOR(F.col("parities_b"))
    half = F.col("half_a").bitwiseXOR(F.col("half_b"))
    return F.coalesce(F.bit_count(half) + F.bit_count(every.bitwiseXOR(half)), F.bit_count(every))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, repeated``: which lines ``remove_repeated_lines`` cuts out.

    ``docs`` has ``doc_id, text``.  A row for each document with such lines; ``text_hash``
    is its text's ``xxhash64``, and ``repeated`` has the lines' numbers, from 0 on.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = docs.select("doc_id", "text_hash", F.posexplode(lines_of("text")).alias("line_no", "line")).where(
        F.col("line").rlike(r"[^\x20\x09-\x0D]")
    )
    ranks = rarity_ranks(docs)
    keyed = lines.select(F.xxhash64("line").alias("line_key"), F.struct("doc_id", "text_hash", "line_no").alias("place"), "line")
    with scratch(docs.sparkSession) as keep:
        different = keep(
            keyed.withColumn("tokens", tokens_of(F.col("line"), ranks))
            .select(
                "line_key",
                "place",
                F.struct(
                    F.size("tokens").alias("size"),
                    _parities(F.col("tokens")).alias("parities"),
                    _half_parities(F.col("tokens")).alias("half"),
                    _first_tokens(F.col("tokens")).alias("rare"),
                    F.array(F.xxhash64(F.left("line", F.lit(EDGE))), F.xxhash64(F.right("line", F.lit(EDGE)))).alias("edges"),
                ).alias("set"),
            )
            .groupBy("line_key")
            .agg(F.min("place").alias("place"), F.first("set").alias("set"), F.count("*").alias("n"))
            .select("line_key", "place", "n", "set.*")
        )
        near = keep(near_copies(different))
        likely = near.select(F.col("b").alias("line_key")).distinct()
        # Both sides of the join read this table, so Spark shuffles its tokens once.
        open_lines = keep(different.drop("place", "n", "edges").join(likely, "line_key", "left_anti"))
        copies = different.join(likely, "line_key", "left_semi")
        pairs = keep(near.union(similar_candidates(open_lines, copies)))
        sets = keep(token_sets(docs, different, pairs, ranks))
        later = keep(later_lines(pairs, sets))
        # Likely copies that turned out not to be any have yet to meet each other and the true ones.
        missed = similar_candidates(copies.join(later, "line_key", "left_anti"), copies.join(later, "line_key", "left_semi"))
        later = later.union(later_lines(missed, sets)).distinct().withColumn("later", F.lit(True))
        verdicts = different.select("line_key", F.col("place").alias("first"), "n").join(later, "line_key", "left").where(F.col("later") | (F.col("n") > 1))
        again = (
            keyed.drop("line")
            .join(verdicts, "line_key")
            .where(F.col("later") | ~F.col("place").eqNullSafe(F.col("first")))
        )
        return stored(again.groupBy("place.doc_id", "place.text_hash").agg(F.collect_list("place.line_no").alias("repeated")))


def _may_be_similar() -> Column:
    """Whether sizes and parities of lines ``a`` and ``b`` allow the similarity."""
    size = F.col("size_a") + F.col("size_b")
    return (F.greatest("size_a", "size_b") * SIMILARITY <= F.least("size_a", "size_b") + 1e-9) & (
        _least_difference() <= size - 2 * least_overlap(size)
    )


def near_copies(different: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of a line and a later one that starts or ends alike and may be similar.

    Only the earliest line with a start or an end is an ``a``, so a large group of near copies
    has a few pairs for each of them, not one for any two.
    """
    own = ["line_key", "size", "parities", "half"]
    rows = different.select("place", *own, F.explode(F.array_distinct("edges")).alias("edge"))
    first = rows.groupBy("edge").agg(F.min(F.struct("place", *own)).alias("first"), F.count("*").alias("n")).where("n > 1")
    a = first.select("edge", *(F.col(f"first.{c}") for c in own)).toDF("edge", "a", "size_a", "parities_a", "half_a")
    b = rows.drop("place").toDF("b", "size_b", "parities_b", "half_b", "edge")
    return a.join(b, "edge").where((F.col("a") != F.col("b")) & _may_be_similar()).select("a", "b").distinct()


def similar_candidates(open_lines: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different lines whose rarest tokens allow the similarity.

    Each of ``open_lines`` meets the rest of them and all ``others``, which don't meet each other.
    Lines meet at their rare tokens.  Sizes and positions bound how many tokens they can
    have in common: those before a shared one and after it at each meeting, and then the
    shared ones that were found and what follows the last of them.  Parities bound how many
    they don't have in common, which ends most meetings of unrelated lines at a rare word.
    """

    def rows(lines: DataFrame, side: str) -> DataFrame:
        columns = ["line_key", "size", "parities", "half"]
        return lines.select(*columns, F.posexplode("rare")).toDF(side, *(f"{c}_{side}" for c in [*columns[1:], "at"]), "token")

    a = rows(open_lines, "a")
    # No line is in both tables.  The second condition only lets Spark see that it can use the same shuffle of ``a``.
    meetings = a.join(rows(open_lines, "b"), "token").where("a < b").union(a.join(rows(others, "b"), "token").where("a != b"))
    need = least_overlap(F.col("size_a") + F.col("size_b"))
    following = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) - 1
    whole_set = F.col("size_a") * (1 - SIMILARITY) < SIMILARITY - 1e-9
    return (
        meetings.where((F.least("at_a", "at_b") + 1 + following >= need) & _may_be_similar())
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b"))
        .where(whole_set | (F.col("shared") + following >= need))
        .select("a", "b")
    )


def token_sets(docs: DataFrame, different: DataFrame, pairs: DataFrame, ranks: Column) -> DataFrame:
    """``line_key, place, tokens`` with all tokens of the lines that are in ``pairs``."""
    keys = pairs.select(F.col("a").alias("line_key")).union(pairs.select("b")).distinct()
    wanted = (
        different.join(keys, "line_key")
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.collect_list(F.struct("line_key", "place")).alias("wanted"))
    )
    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["text_hash"] == wanted["text_hash"])
    found = docs.join(wanted, same).select(lines_of("text").alias("lines"), F.explode("wanted").alias("w"))
    lines = found.select("w.line_key", "w.place", F.get("lines", F.col("w.place.line_no")).alias("line"))
    return lines.dropDuplicates(["line_key"]).select("line_key", "place", tokens_of(F.col("line"), ranks).alias("tokens"))


def later_lines(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``line_key`` of each line that is truly similar to an earlier one, by all their tokens."""
    a, b = sets.toDF("a", "place_a", "tokens_a"), sets.toDF("b", "place_b", "tokens_b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similar = common / (F.size("tokens_a") + F.size("tokens_b") - common) >= SIMILARITY
    later = F.when(F.col("place_a") > F.col("place_b"), F.col("a")).otherwise(F.col("b"))
    return pairs.join(a, "a").join(b, "b").where(similar).select(later.alias("line_key")).distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``, any other columns) without lines that an earlier line resembles.

    Lines are sets of words.  A line goes if an earlier one, by ``doc_id`` and place in
    the text, has the same text or a Jaccard similarity of 0.8 or more.  All rows stay, a
    text of which every line is a repetition as an empty one.  Lines without words stay
    unless nothing else does.  A null text stays null, and a null id comes first.  Rows
    with equal id and text are one document and are treated alike.

    The join is exact.  Tokens are ordered by rarity, so lines meet at rare words only;
    equal lines are merged before, however many there are.
    """
    repeated = unused_name(docs, "repeated")
    found = repeated_lines(docs).toDF("found_id", "found_hash", repeated)
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    kept = F.filter(lines_of("text"), lambda line, i: ~F.array_contains(repeated, i))
    worded = F.exists(kept, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    text = F.when(F.isnull(repeated), F.col("text")).when(worded, F.array_join(kept, "\n")).otherwise("")
    joined = docs.join(found, same, "left")
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
