import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablero.llm import chat, token_counts
from tablero.llm.sharding import shard_documents
from tablero.llm.url_filter import judge_urls
from tests.llm.rows import ODD, documents, prose

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def plain_verdict(url):
    rest = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fits = []
    for verdict, rule in RULES:
        rule_host, _, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fits.append((len(rule), rule, verdict))
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = [
        None, "", "example.com/en/", "http://", "http://a.com", "HTTP://WWW.Example.COM/en/x?y=/en/", "http://example.com/EN/",
        "http://xexample.com/en/1", "https://m.example.com/en/#top", "http://m.example.net/es/1", "http://net/fr/", "http://a.net?/fr/",
        "http://a.net/fr", "ftp://com/x://net/es/", "http://ñ.net/es/é", "http://example.com/en/" + "a" * 10_000,
    ]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)] + [(0, None, "")], "page_id long, url string, host string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(urls) + 1
    assert {r["page_id"]: tuple(r)[1:] for r in got} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_conversations_come_back_from_their_format(spark):
    # Invented turns; some hold the template's own control strings.
    hard = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<", "|im_end|>", "\n", "", None, "é😀"]
    turns = [(1, n, ["user", "assistant"][n % 2], t) for n, t in enumerate(hard)]
    turns += [(2, 0, "assistant\nx\\n<|", "a"), (2, 0, None, "b"), (3, None, "assistant", "late"), (3, 1, "assistant", "late"), (None, 0, "user", "?")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(frame).collect()}
    order = sorted(turns, key=lambda t: (t[1] if t[1] is not None else -1, t[2] or "", t[3] or ""))
    for conv in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in order if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        r = got[conv]
        assert chat.read_turns(r["formatted"]) == own
        assert (r["n_turns"], r["loss_chars"], r["formatted_chars"]) == (len(own), len(loss), len(r["formatted"]))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_parts_leave_placeholders_and_attachments(spark):
    # An invented message with one part of each type.
    parts = [("text", "see <|im", None, None, None, None, None), ("text", "age|>", None, None, None, None, None),
             ("image", None, "s3://b/1.png", 56, 29, None, None), ("audio", None, "a.wav", None, None, 2.0, None),
             ("document", None, "d.pdf", None, None, None, 3), ("text", " end", None, None, None, None, None)]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, content array<{chat.PART}>")
    row = chat.format_conversations(frame).first()
    assert row["formatted"] == "<|im_start|>user\nsee <\\|image|><|image|><|audio|><|document|> end<|im_end|>\n"
    assert [(a["type"], a["ref"], a["n_tokens"]) for a in row["attachments"]] == [("image", "s3://b/1.png", 4), ("audio", "a.wav", 50), ("document", "d.pdf", 3072)]
    assert all(row["formatted"][a["position"] :].startswith(f"<|{a['type']}|>") for a in row["attachments"])


def test_shards_fit_and_hold_every_row(spark):
    rows = [(i, "x" * (i % 97)) for i in range(800)] + [(7, "same")] * 500 + [(900, "y" * 5000), (None, None)]
    got = shard_documents(documents(spark, rows, extra="shard"), 2000).collect()
    assert len(got) == len(rows)
    shards = {}
    for r in got:
        shards.setdefault((r["shard"], r["shard_bits"]), []).append(r["n_bytes"])
    assert all(sum(sizes) <= 2000 or len(sizes) == 1 for sizes in shards.values())
    bits = sorted(b for _, b in shards)
    assert not any(b.startswith(a) for a, b in zip(bits, bits[1:], strict=False))
    # Only a full bucket is split, so two halves never fit one shard together.
    sizes = {b: sum(s) for (_, b), s in shards.items()}
    assert all(sizes[b] + sizes[t] > 2000 for b in sizes if b and (t := b[:-1] + "10"[int(b[-1])]) in sizes)
    assert shard_documents(documents(spark, ODD).limit(0), 2000).count() == 0


def test_shards_hold_the_texts(spark):
    rows = [(i, prose(i, 9)) for i in range(60)] + [(7, "same")] * 300 + [(7, "size")] * 300 + [(None, "null"), (None, "none"), (None, None), (None, "")]
    got = shard_documents(documents(spark, rows), 500)
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter(rows)
    # Every file belongs to one shard.
    files = got.select("shard", F.input_file_name().alias("file")).distinct().collect()
    assert len({r["shard"] for r in files}) > 1
    assert all(f"/shard={r['shard']}/" in r["file"] for r in files)


@pytest.fixture(scope="module")
def ranks():
    return token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_sections_share_out_all_tokens(spark, ranks):
    rows = [(i, t) for i, t in enumerate([prose(3, 200), "a\n\n\nb  \n", "\n", "<|endoftext|>\n漢字\n😀", *(t for _, t in ODD)])]
    got = token_counts.count_section_tokens(documents(spark, rows, extra="section"), ranks).collect()
    encoding = tiktoken.Encoding("plain", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, text in rows:
        counts = [0] * max(1, len((text or "").removesuffix("\n").split("\n")))
        at = 0
        for token in encoding.encode_ordinary(text or ""):
            counts[(text or "").encode()[:at].count(b"\n")] += 1
            at += len(encoding.decode_single_token_bytes(token))
        assert [r["n_tokens"] for r in sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["section"])] == counts
    assert token_counts.count_section_tokens(documents(spark, rows).limit(0), ranks).count() == 0


def test_a_token_belongs_to_the_section_of_its_first_byte():
    assert token_counts.attribute(np.array([3, 4, 2]), np.array([0, 4, 5, 8])).tolist() == [2, 0, 1, 0]
