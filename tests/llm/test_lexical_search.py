import re
from collections import Counter
from math import log

import numpy as np
import pytest

from tablero.llm import lexical_search
from tablero.llm.lexical_search import Query, Vectors, ball_tree, search_documents
from tests.llm.rows import ODD, documents, prose


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    """All scores, one by one."""
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, tf in counted:
            m = 100 - 25 + 25 * tf.total() * n_docs // n_terms
            weight = {t: int(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in plain_terms(text)}
            score = sum(weight[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in plain_terms(text))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)



@pytest.mark.parametrize("block_terms", [100_000, 10])
def test_equals_scoring_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    rows = [(i, prose(i % 70, 5 + i % 90)) for i in range(150)] + [(1000 + n, t) for n, (_, t) in enumerate(ODD)]
    rows += [(None, "amberbirch without an id"), (2000, "ÉTÉ été Été")]
    items = [(i, prose(i, 12)) for i in range(6)] + [(7, "amberbirch amberbirch Deltaember"), (8, "été, x"), (9, None), (10, "?!"), (11, "unheard")]
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = sorted(tuple(r) for r in search_documents(documents(spark, rows, extra="score"), queries, 20).collect())
    assert got == plain_search(rows, items, 20)


def test_trees_find_the_best_and_skip_the_rest(monkeypatch):
    rng = np.random.default_rng(5)
    groups = [rng.permutation(300)[:8] for _ in range(20)]
    terms = np.sort([rng.permutation(groups[i % 20])[:5] for i in range(2000)], axis=1)
    values = rng.integers(1, 10**6, terms.size)
    vectors = Vectors(np.arange(2000), np.arange(0, terms.size + 1, 5), terms.ravel(), values, values.astype(float))
    tree, looked_at, add = ball_tree(vectors, 300), [], Query.add
    monkeypatch.setattr(Query, "add", lambda self, rows, *rest: looked_at.append(len(rows.ids)) or add(self, rows, *rest))
    for group in groups:
        weights, none = np.arange(1, 9), np.zeros(0, np.int64)
        query = Query(group, weights, weights.astype(float), none, none)
        query.search(tree, 10, np.zeros(300, np.int64))
        dense = np.bincount(group, weights, 300).astype(np.int64)
        every = (values * dense[terms.ravel()]).reshape(-1, 5).sum(1)
        best = sorted(range(2000), key=lambda i: (-every[i], i))[:10]
        assert query.ids.tolist() == best and query.scores.tolist() == every[best].tolist()
    assert sum(looked_at) < 0.7 * 20 * 2000


def test_empty_tables(spark):
    docs = documents(spark, ODD)
    queries = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert search_documents(docs.limit(0), queries).count() == 0 == search_documents(docs, queries.limit(0)).count()
    assert sorted(tuple(r)[:3] for r in search_documents(docs, queries).collect()) == [("a", 1, 4), ("a", 2, 4)]
