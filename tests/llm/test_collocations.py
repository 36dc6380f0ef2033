import re
from collections import Counter, defaultdict

import pytest

from tablero.llm import collocations
from tablero.llm.collocations import mine_phrases
from tests.llm.rows import ODD, documents, prose


def plain_phrases(rows, best):
    """The same by counting everything in one place."""
    total, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in candidates.items():
            longer = [n for q, n in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture(params=["large", "small"])
def trie_size(request, monkeypatch):
    """Tries as they are, and so small that they burst and spill all the time."""
    if request.param == "small":
        for name, value in (("BURST", 5), ("FULL", 60), ("SLICE", 100)):
            monkeypatch.setattr(collocations, name, value)


def test_equals_counting_in_one_place(spark, trie_size):
    words = "on the other hand we see a red fox and The Other side of one red fox, too".split(" ")
    texts = [" ".join(words[i % 7 : i % 7 + 4 + i % 9]) + (".\n" if i % 3 else "\t") + prose(i % 4, 9) for i in range(90)]
    texts += ["so so so so", "ça va ça va! ça va", "a\x0bb\x0cc\rd", ""] * 12 + [t for _, t in ODD]
    rows = [(("en", "fr", None)[i % 3], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "lang string, text string")
    for best in (2000, 5):
        assert sorted(tuple(r) for r in mine_phrases(df, best).collect()) == plain_phrases(rows, best)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_003, 3_000_000_000_007
    counts = [("en", "new york", a, ["new", "york"]), ("en", "new", left, ["new"]), ("en", "york", right, ["york"])]
    df = spark.createDataFrame(counts, "lang string, phrase string, n long, words array<string>")
    assert collocations.weakest_cuts(df).first()["score"] == 10**6 * a * a // (left * right)


def test_empty_table_and_other_columns(spark):
    docs = documents(spark, [(i, "one two") for i in range(10)], extra="phrase")
    assert [tuple(r) for r in mine_phrases(docs).collect()] == [("en", 1, "one two", 10, 10, 10, 20, 10**6)]
    assert mine_phrases(docs.limit(0)).count() == 0
