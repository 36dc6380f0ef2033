from itertools import product

import pytest

from tablero.llm import decontamination
from tablero.llm.decontamination import find_test_items, split_items, without_test_items
from tablero.llm.item_index import ItemIndex, plain_words
from tests.llm.rows import ODD, documents, prose


def items(spark, rows):
    return split_items(spark.createDataFrame(rows, "item_id long, text string"))


def test_finds_items_wherever_they_stand(spark):
    bench = [(i, prose(100 + i, 30)) for i in range(40)] + [(90, None), (91, "?!"), (92, "Yes.")]
    clean = [(i, prose(i, 700)) for i in range(6)]
    words = prose(50, 900).split(" ")
    planted = [(1000 + at, " ".join([*words[:at], bench[at % 40][1].upper(), *words[at:]])) for at in (0, 31, 450, 899)]
    found = find_test_items(documents(spark, clean + planted), items(spark, bench)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, (i - 1000) % 40) for i, _ in planted}
    kept = without_test_items(documents(spark, clean + planted, extra="score"), items(spark, bench))
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _ in clean]


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_matches_equal_brute_force_whatever_other_items_there_are(spark, monkeypatch):
    bench = [(i, f"{prose(100 + i, 20 + 9 * i)[:-1]}. {prose(300 + i, 6)[:-1]}.") for i in range(16)]
    docs = []
    for i in range(60):
        words, item = prose(i, 400).split(" "), bench[i % 16][1].split(" ")
        cut = item[: len(item) * (i % 5 + 4) // 8] + item[len(item) * (i % 5 + 5) // 8 :]
        docs.append((i, " ".join([*words[: 5 * i], *cut, *words[5 * i :]])))
    expected = set()
    for item in items(spark, bench).collect():
        question, answer = plain_words(item["question"]), set(plain_words(item["answer"]))
        stride = 64
        while stride < len(question) + len(plain_words(item["answer"])):
            stride *= 2
        for doc_id, text in docs:
            words = plain_words(text)
            for start in range(0, len(words), stride):
                passage = words[start : start + 2 * stride]
                common = len(shingles(question) & shingles(passage)) / len(shingles(question))
                if common >= 0.6 and len(answer & set(passage)) >= 0.6 * len(answer):
                    expected.add((doc_id, item["item_id"]))
    assert 20 < len(expected) < 60
    unrelated = [(1000, "other " * 4000 + "words. Yes."), *((2000 + i, f"{docs[0][1].split(' ')[i]} unlike{i} any. No.") for i in range(50))]
    for rows, at_once in ((bench, 20_000), (bench + unrelated, 20_000), (unrelated + bench, 30)):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        found = find_test_items(documents(spark, docs), items(spark, rows)).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found if r["item_id"] < 1000} == expected


@pytest.mark.parametrize("threshold", [0.05, 0.2, 0.6])
def test_search_equals_scoring_every_item(threshold):
    index = ItemIndex([plain_words(prose(i, 12)[:60]) for i in range(400)])
    for seed in range(25):
        terms = sorted({index.terms[w] for w in plain_words(prose(seed, 40)) if w in index.terms})
        scores = {}
        for t in terms:
            for item, weight in zip(index.items[t], index.weights[t], strict=True):
                scores[item] = scores.get(item, 0) + weight
        expected = {i: s for i, s in scores.items() if s >= threshold}
        assert dict(index.search(terms, threshold)) == pytest.approx(expected)


def test_odd_rows(spark):
    docs, bench = documents(spark, ODD), items(spark, [(1, "two words"), (1, "two words"), (None, "one")])
    found = [(r["doc_id"], r["item_id"]) for r in find_test_items(docs, bench).collect()]
    assert sorted(found, key=str) == sorted([(None, 1), (None, 1), (4, None), (4, None)], key=str)
    for d, b in product((docs, docs.limit(0)), (bench, bench.limit(0))):
        if not (d is docs and b is bench):
            assert find_test_items(d, b).count() == 0
            assert without_test_items(d, b).count() == d.count()
