from math import log2

import numpy as np
import pytest

from tablero.llm import fingerprints
from tablero.llm.fingerprints import LEVELS, REACH, WEAK, WIDTH, entropy_levels, entropy_ranks, features, fingerprint_texts, likeness, read
from tests.llm.rows import ODD, documents, prose


def plain_level(window):
    return LEVELS * (1 - sum(n / WIDTH * log2(n) for n in map(window.count, set(window))) / log2(WIDTH))


def plain_features(text, ranks):
    """Where the windows are that rank before all others near them, found one by one."""
    padded = bytes(WIDTH - 1) + text
    order = [(ranks[int(entropy_levels(np.frombuffer(padded[i : i + WIDTH], np.uint8))[0])], i) for i in range(len(text))]
    return [i for i, own in enumerate(order) if own == min(order[max(0, i - REACH) : i + REACH + 1])]


def test_levels_are_entropies():
    data = np.frombuffer((prose(1, 60) + "a" * 40).encode(), np.uint8)
    expected = [plain_level(data[i : i + WIDTH].tolist()) for i in range(len(data) - WIDTH + 1)]
    assert np.abs(entropy_levels(data) - expected).max() <= 1


def test_features_equal_a_search_window_by_window(monkeypatch):
    texts = [prose(k, n).encode() for k, n in enumerate((1, 0, 30, 3, 200))] + [b"", b"x" * 100]
    ranks = np.random.default_rng(1).permutation(LEVELS + 1)
    whole = features(texts, ranks)
    for text, found in zip(texts, whole, strict=True):
        assert len(found) == len(plain_features(text, ranks))
    monkeypatch.setattr(fingerprints, "BLOCK", 50)
    assert all((a == b).all() for a, b in zip(features(texts, ranks), whole, strict=True))


def test_ranks_put_rare_entropies_first_and_weak_ones_last(spark):
    texts = [prose(k, 80) for k in range(20)]
    counts = np.zeros(LEVELS + 1, int)
    for text in texts:
        padded = np.frombuffer(bytes(WIDTH - 1) + text.encode(), np.uint8)
        counts += np.bincount(entropy_levels(padded), minlength=LEVELS + 1)
    by_rank = np.argsort(entropy_ranks(documents(spark, list(enumerate(texts)))))
    strong = by_rank[: LEVELS + 1 - WEAK]
    assert min(strong) == WEAK and (np.diff(counts[strong]) >= 0).all()


def test_likeness_follows_the_shared_part(spark):
    base, other = prose(1, 900), prose(2, 900)
    rows = [(n, base, base[: int(len(base) * share)] + other[int(len(base) * share) :]) for n, share in enumerate((1, 0.75, 0.5, 0))]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    got = [r["near_edited"] for r in fingerprint_texts(df, entropy_ranks(df), "text", ["edited"]).orderBy("doc_id").collect()]
    assert got[0] == 1 and got[3] < 0.15
    assert got[1] == pytest.approx(0.75, abs=0.12) and got[2] == pytest.approx(0.5, abs=0.15)


def test_fingerprints_survive_being_written():
    chain = fingerprints.filled_filters(features([prose(3, 2000).encode()], np.arange(LEVELS + 1))[0])
    assert len(chain) > 1 and (read(fingerprints.written(chain)) == chain).all() and likeness(chain, chain) == 1


def test_odd_rows(spark):
    docs = documents(spark, ODD, extra="near_text")
    found = fingerprint_texts(docs, entropy_ranks(docs))
    assert sorted(found.columns) == sorted(docs.columns)
    got = [(r["doc_id"], r["text"]) for r in found.collect()]
    assert len(got) == len(ODD) and len({t for i, t in got if i == 4}) == 1
    assert {t for i, t in got if i in (1, 2)} == {""} and all(t for i, t in got if i not in (1, 2))
    assert fingerprint_texts(docs.limit(0), entropy_ranks(docs.limit(0))).count() == 0
