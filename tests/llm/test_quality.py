import re
from collections import Counter

import numpy as np
import pytest

from tablero.llm import ngram_model
from tablero.llm.decision_list import Condition, learn_rules
from tablero.llm.ngram_model import END, ORDER, perplexities, train
from tablero.llm.quality_model import classify_quality, keep_good_documents
from tablero.llm.quality_rules import judge_quality
from tests.llm.rows import ODD, documents, prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def labelled_documents(spark, n=400):
    """Prose, a fourth of it with a symbol after every word, and labels for all but the last hundred."""
    rows = [(i, prose(i, 60).replace(" ", " ### ") if i % 4 == 0 else prose(i, 60)) for i in range(n)]
    labels = [(i, 0 if i % 4 == 0 else 1, 0) for i in range(n - 100)]
    return rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_rules_count_as_plain_python_and_learn_the_labels(spark):
    rows, labels = labelled_documents(spark)
    loop = "a b c d e f " * 9
    odd = [(1000 + i, t) for i, (_, t) in enumerate(ODD)] + [(2000, loop), (2001, "p q r s t u v w p q r s t x y z" + prose(5, 90)), (2002, "q\n\nq\n q\nq")]
    got = {r["doc_id"]: r for r in judge_quality(documents(spark, rows + odd, extra="rule"), labels).collect()}
    for i, text in rows + odd:
        r, counts = got[i], plain_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
    held_out = range(300, 400)
    assert all(got[i]["kept"] == (i % 4 != 0) for i in held_out)
    assert not got[2000]["kept"] and got[2001]["kept"]


def test_rules_without_labels_or_documents(spark):
    docs, labels = documents(spark, ODD), labelled_documents(spark)[1]
    assert judge_quality(docs, labels.limit(0)).where("rule is not null").count() == 0
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_rule_list_covers_one_cause_after_the_other(spark):
    rows = [(i, i % 10 < 3, float(i % 10 == 0), float(i % 10 in (1, 2)) * (i % 7 + 1)) for i in range(3000)]
    rules = learn_rules(spark.createDataFrame(rows, "key long, bad boolean, a double, b double"), ["a", "b"])
    assert [(c.feature, c.above) for rule in rules for c in rule] == [("b", True), ("a", True)]
    assert all(isinstance(c, Condition) for rule in rules for c in rule)


def plain_model(texts):
    """The probability of a word after some others, and all words, from plain counts."""
    sequences = [[*t.split(), END] for t in texts]
    counts = {k: Counter(tuple(s[i : i + k]) for s in sequences for i in range(len(s) - k + 1)) for k in range(1, ORDER + 1)}
    for k in range(1, ORDER):
        before = Counter(g[1:] for g in counts[k + 1])
        counts[k] = {g: before[g] or 1 for g in counts[k]}
    discounts = {}
    for k, level in counts.items():
        n1, n2, n3, n4 = (sum(n == m for n in level.values()) for m in (1, 2, 3, 4))
        discounts[k] = [0, 0.5, 1, 1.5]
        if n1 and n2 and n3:
            y = n1 / (n1 + 2 * n2)
            estimates = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
            discounts[k] = [0, *(min(m - 0.05, max(0.1, d)) for m, d in enumerate(estimates, 1))]

    def probability(context, word):
        k = len(context) + 1
        lower = probability(context[1:], word) if context else 1 / (len(counts[1]) + 1)
        following = [n for g, n in counts[k].items() if g[:-1] == context]
        if not following:
            return lower
        n = counts[k].get((*context, word), 0)
        taken = sum(discounts[k][min(f, 3)] for f in following)
        return (n - discounts[k][min(n, 3)] + taken * lower) / sum(following)

    return probability, [g[0] for g in counts[1]]


@pytest.mark.parametrize("looked_up", [ngram_model.FREQUENT, 40])
def test_probabilities_of_each_context_sum_to_one_and_make_the_perplexity(spark, monkeypatch, looked_up):
    monkeypatch.setattr(ngram_model, "FREQUENT", looked_up)
    texts = [prose(i, 40) for i in range(6)] + [" ".join(prose(i, 40).split()[5 : 30 - 4 * n]) for i in (1, 2) for n in range(2 * i)]
    probability, words = plain_model(texts)
    first = texts[0].split()
    for context in [(), tuple(first[:1]), tuple(first[:2]), ("unknown", first[0]), (first[0], "unknown")]:
        assert np.isclose(sum(probability(context, w) for w in [*words, "unknown"]), 1)
    tested = [texts[0], prose(50, 30), "unknown words " + " ".join(first[4:9]), " \n", texts[6], texts[6]]
    model = train(documents(spark, list(enumerate(texts))))
    got = sorted(r["perplexity"] for r in perplexities(documents(spark, list(enumerate(tested))), model).collect())
    expected = []
    for text in set(tested):
        s = [*text.split(), END]
        logs = [np.log2(probability(tuple(s[max(0, i + 1 - ORDER) : i]), w)) for i, w in enumerate(s)]
        expected.append(2 ** -np.mean(logs))
    assert np.allclose(got, sorted(expected))


def test_senseless_order_of_real_words_reads_worse(spark):
    texts = [f"{a} runs along the old {b} wall near {a} town" for a in ("north", "south", "east") for b in ("stone", "brick", "clay")]
    mixed = " ".join(sorted(texts[0].split()))
    model = train(documents(spark, list(enumerate(texts))))
    rows = documents(spark, [(0, texts[0]), (1, mixed), (2, texts[0].upper())]).select("text")
    got = [r["perplexity"] for r in perplexities(rows, model).sort("perplexity").collect()]
    assert len(got) == 3 and got[1] > 3 * got[0] and got[2] > got[1]


def test_classifier_keeps_held_out_prose_and_rejects_noise(spark):
    rows, labels = labelled_documents(spark)
    docs = documents(spark, rows, extra="threshold")
    got = {r["doc_id"]: r["kept"] for r in classify_quality(docs, labels).collect()}
    assert not any(got[i] for i in range(0, 400, 4))
    assert sum(got[i] for i in range(300, 400) if i % 4) >= 70
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, k in got.items() if k}


def test_every_trusted_text_is_known_when_others_are_judged(spark):
    """Each of these made-up texts has words that only one trusted text holds."""
    trusted = [(i, f"thing{i} stands by gate{i} near wall{i}") for i in range(40)]
    tested = [(100 + i, f"{text} today") for i, text in trusted] + [(200, "none of it was ever read before today")]
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in trusted], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["perplexity"] for r in classify_quality(documents(spark, trusted + tested), labels).collect()}
    assert all(got[100 + i] < 0.8 * min(got[i], got[200]) for i, _ in trusted)


def test_classifier_on_odd_rows(spark):
    docs, labels = documents(spark, ODD), labelled_documents(spark)[1]
    got = classify_quality(docs, labels.limit(0)).collect()
    assert sorted((str(r["doc_id"]), r["kept"]) for r in got) == sorted((str(i), bool(t)) for i, t in ODD)
    assert classify_quality(docs.limit(0), labels).count() == 0
    assert keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0
