import re

from tablero.llm import jobs, line_dedup
from tablero.llm.line_dedup import remove_repeated_lines
from tests.llm.rows import ODD, documents, prose


def plain_removal(rows):
    """The texts after comparing each line with all earlier ones."""
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            if not line.strip(" \t\x0b\x0c\r"):
                kept.append(line)
                continue
            own = set(re.findall(r"[^\x20\t\x0b-\r]+", line))
            if not any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                kept.append(line)
            seen.append(own)
        out[doc_id] = "\n".join(kept) if any(k.strip() for k in kept) else ""
    return out


def test_equals_a_comparison_of_all_lines(spark):
    base = prose(1, 240)
    rows = [(i, prose(i, 120)) for i in range(2, 8)] + [(1, base), (20, base), (21, base.replace("amber", "umber"))]
    rows += [(22, "short line\nshort line\nline short"), (23, "a b c d e f g h\n\nh g f e d c b a\na b c d e f g h"), (24, "short  line\r\nnew")]
    rows += [(30 + k, base.replace("river", "brook", k)) for k in range(6)]
    long = prose(40, 150).replace("\n", " ")
    rows += [(40 + k, " ".join(w for i, w in enumerate(long.split(" ")) if i % 40 >= k)) for k in (0, 2, 6, 12)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == plain_removal(rows)
    assert got[20] == ""


def test_one_changed_word_does_not_save_a_line(spark):
    words = prose(9, 20).replace("\n", " ").split(" ")
    changed = " ".join([*words[:10], "changed", *words[11:]])
    got = remove_repeated_lines(documents(spark, [(1, " ".join(words)), (2, f"{changed}\nanother line")])).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: " ".join(words), 2: "another line"}


def test_job_returns_all_documents_with_their_texts(spark, scratch):
    rows = [(1, "one line\nand another"), (2, "one line\nnew words"), (3, "nothing repeated"), (4, None)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in jobs.repeated_lines(spark, scratch).collect()}
    assert got == {1: (rows[0][1], 20), 2: ("new words", 9), 3: (rows[2][1], 16), 4: (None, None)}


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, ODD, extra="repeated")
    got = remove_repeated_lines(docs)
    assert got.columns == docs.columns
    texts = sorted((str(r["doc_id"]), r["text"] or "") for r in got.collect())
    assert texts == sorted((str(i), t or "") for i, t in ODD)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_near_copies_are_paired_with_their_earliest_line_only(spark, monkeypatch):
    """Sixty made-up copies of a line, each with a word of its own, and some that only start like it."""
    words = prose(3, 40).replace("\n", " ").split(" ")
    copies = [" ".join([*words[:at], f"new{at}", *words[at + 1 :]]) for at in range(8, 38)] * 2
    rows = [(i, copy.replace("new", f"new{i}x")) for i, copy in enumerate(copies)]
    rows += [(100 + i, " ".join([*words[:8], *prose(50 + i // 2, 30).split()])) for i in range(6)]
    compared, later_lines = [], line_dedup.later_lines

    def counted(pairs, sets):
        compared.append(pairs.count())
        return later_lines(pairs, sets)

    monkeypatch.setattr(line_dedup, "later_lines", counted)
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == plain_removal(rows)
    assert sum(compared) < 4 * len(rows)
