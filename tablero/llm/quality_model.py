"""A quality classifier: documents that read too unlike trusted text are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.ngram_model import perplexities, text_key, train
from tablero.llm.storage import scratch, stored

#: The share of each language's trusted documents that the threshold lets pass.
QUANTILE = 0.995


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that every label of theirs calls good and not toxic (``doc_id, quality, toxic``)."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.groupBy("doc_id").agg(F.bool_and(F.coalesce(good, F.lit(False))).alias("good")).where("good").select("doc_id")


def different_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text_key, text, half`` for each different text of ``docs`` that isn't empty.

    ``half`` deals the trusted texts into 0 and 1 and is null for others.  A text is trusted
    if one of its documents is.  Labels grow with the documents, so their ids are never broadcast.
    """
    keyed = docs.select("doc_id", text_key().alias("text_key"), "text").where("text_key is not null")
    trusted = keyed.select("doc_id", "text_key").join(trusted_ids(labels).hint("merge"), "doc_id", "left_semi")
    halves = trusted.select("text_key", F.pmod("text_key", F.lit(2)).alias("half")).distinct()
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
    return texts.join(halves.hint("merge"), "text_key", "left")


def text_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text_key, perplexity`` of each different text under models of all trusted ones.

    Each half of the trusted texts makes a model.  A trusted text is scored by the other
    half's, so it is new to it; any other text gets the geometric mean of both.  Where a half is
    empty there is nothing to compare with, and every text scores 1.
    """
    with scratch(docs.sparkSession) as keep:
        texts = keep(different_texts(docs, labels))
        scores = [_half_scores(texts, half) for half in (0, 1)]
        if any(score is None for score in scores):
            return stored(texts.select("text_key", F.lit(1.0).alias("perplexity")))
    return scores[0].union(scores[1]).groupBy("text_key").agg(F.exp(F.avg(F.log("perplexity"))).alias("perplexity"))


def _half_scores(texts: DataFrame, half: int) -> DataFrame | None:
    """``text_key, perplexity`` of the texts outside a half under its model, which is deleted then; None for an empty half."""
    with scratch(texts.sparkSession) as keep:
        model = train(texts.where(F.col("half") == half), keep)
        return stored(perplexities(texts.where(~F.col("half").eqNullSafe(F.lit(half))), model, keep)) if model.unseen else None


def perplexity_limit(scored: DataFrame, labels: DataFrame, quantile: float) -> Column:
    """The highest perplexity that a row of ``scored`` may have, by its ``lang``; null without trusted texts.

    It is the quantile over the language's trusted documents.  Only the languages
    and their limits come back from the cluster.
    """
    share = F.percentile_approx("perplexity", quantile, 10_000)
    trusted = stored(scored.join(trusted_ids(labels), "doc_id", "left_semi"))
    limit = F.lit(trusted.agg(share).first()[0]).cast("double")
    for lang, own in trusted.groupBy("lang").agg(share).collect():
        limit = F.when(F.col("lang").eqNullSafe(F.lit(lang)), F.coalesce(F.lit(own).cast("double"), limit)).otherwise(limit)
    return limit


def is_kept(limit: Column) -> Column:
    score = F.col("perplexity")
    return score.isNotNull() & F.coalesce(score <= limit, F.lit(True))


def classify_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for every row of ``docs`` (``doc_id, text, lang``).

    Language models are trained on all documents that ``labels`` (``doc_id, quality,
    toxic``) call good and not toxic; copies of a text count once.  A document is kept if its
    perplexity is at most the given quantile of all trusted documents in its language, each
    scored by a model that doesn't know it; a language without any takes the quantile over
    all, and a null language is one of its own.

    A null or empty text has no perplexity and is rejected.  Without trusted documents
    every other text is kept.  Repeated rows stay.  Other columns aren't read.
    """
    scored = score_documents(docs, text_scores(docs, labels))
    limit = perplexity_limit(scored, labels, quantile)
    return scored.select("doc_id", "lang", "perplexity", limit.alias("threshold"), is_kept(limit).alias("kept"))


def score_documents(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity`` for every row of ``docs``, given the scores of its texts."""
    rows = docs.select("doc_id", "lang", text_key().alias("text_key"))
    return stored(rows.join(scores, "text_key", "left").drop("text_key"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The rows of ``docs`` that ``classify_quality`` keeps, with all columns."""
    scores = stored(text_scores(docs, labels))
    limit = perplexity_limit(score_documents(docs, scores), labels, quantile)
    packed = docs.select(F.struct("*").alias("row"), "lang", text_key().alias("text_key"))
    return packed.join(scores, "text_key").where(is_kept(limit)).select("row.*")
