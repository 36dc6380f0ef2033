"""Quality rules for documents: fixed limits first, then a learned decision list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.decision_list import first_rule, learn_rules
from tablero.llm.storage import stored
from tablero.llm.text_statistics import text_statistics

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: What learned rules may look at: counts of ``text_statistics`` as shares of other counts.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (fewer than 10 words, or over a fifth of them in repeated windows),
    ``kept``, and ``rule``, the learned rule that rejects the document.

    The rules are learned from all documents that pass the fixed limits and that
    ``labels`` (``doc_id, quality``) calls good (1) or bad (0).  Without such labels there
    are none.  A null or empty text fails the limits.  Repeated rows stay; labels that
    contradict each other count as bad.  Other columns aren't read.
    """
    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    shares = {name: F.coalesce(F.try_divide(a, b), F.lit(0.0)) for name, (a, b) in SHARES.items()}
    rows = stored(text_statistics(docs).withColumns({**shares, "base_failed": failed}))
    verdicts = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") < 1).alias("bad"))
    labelled = rows.where("not base_failed").join(verdicts, "doc_id").withColumnRenamed("doc_id", "key")
    judged = rows.withColumn("rule", F.when(~F.col("base_failed"), first_rule(learn_rules(labelled, list(SHARES)))))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.isnull("rule")).alias("kept"), "rule",
    )
