import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tablero.llm.graph import connected_components
from tablero.llm.simhash import fingerprint_links, near_duplicate_groups, one_per_group
from tests.llm.rows import ODD, documents, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    """The least member of each node's group."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_equal_a_comparison_of_all_pairs(spark):
    base = prose(1, 400)
    texts = [base, base, base.replace("amber", "AMBER"), base + " end", prose(2, 300), prose(3, 5), "", " ", None, "a b c", "A b\tc"]
    texts += [base.replace(".", ",", k) for k in range(1, 8)]
    rows = list(enumerate(texts, 10))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = plain_groups(prints, near)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(documents(spark, rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_are_all_pairs_within_the_distance(spark, max_bits):
    seeds = [xxhash.xxh64_intdigest(str(i)) for i in range(6)]
    values = {s ^ (1 << a) ^ (1 << b) for s in seeds for a, b in [(0, 0), (1, 40), (1, 2), (40, 41), (63, 5), (31, 32)]}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    got = {frozenset(r) for r in links.collect()}
    assert got == {frozenset(p) for p in combinations(signed, 2) if ((p[0] ^ p[1]) % (1 << 64)).bit_count() <= max_bits}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 4)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_odd_rows(spark):
    docs = documents(spark, ODD, extra="fingerprint")
    assert near_duplicate_groups(docs).count() == len(ODD)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "5", "6", "None"]
    assert near_duplicate_groups(docs.limit(0)).count() == 0 == one_per_group(docs.limit(0)).count()


def test_one_document_of_each_group_stays(spark):
    rows = [(i, prose(i % 3, 200)) for i in range(9)]
    assert sorted(r["doc_id"] for r in one_per_group(documents(spark, rows)).collect()) == [0, 1, 2]
    assert one_per_group(documents(spark, rows)).where(F.col("source") == "web").count() == 3


def test_one_document_of_a_group_without_ids_stays(spark):
    rows = [(None, prose(1, 90))] * 3 + [(None, prose(2, 90)), (5, prose(3, 90)), (None, prose(3, 90))]
    got = one_per_group(documents(spark, rows)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted([("5", prose(3, 90)), ("None", prose(1, 90)), ("None", prose(2, 90))])


def test_unrelated_texts_that_share_an_id_all_stay(spark):
    a, b = prose(1, 90), prose(2, 90)
    got = one_per_group(documents(spark, [(5, a), (5, b), (7, a), (5, b)])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == sorted([(5, a), (5, b)])
