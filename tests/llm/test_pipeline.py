"""All stages of the corpus pipeline, one after the other."""

import os

import corpus_pipeline
from tablero.llm import jobs
from tablero.llm.pieces import PieceTable, decode
from tablero.llm.storage import stored
from tests.llm.rows import ODD, documents, prose

NOTICE = "\nVisitors of these pages agree to all terms and conditions below."


def save(spark, root, docs, labels, bench):
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_each_stage_does_its_part(spark, scratch, monkeypatch):
    clean = {i: prose(i, 60) + NOTICE * (i in (10, 20)) for i in range(60)}
    item = prose(500, 30)
    planted = {
        100: prose(100, 60).replace(" ", " ### "),  # noise
        203: clean[3],  # copies, of which line dedup leaves nothing
        204: clean[4],
        300: f"{prose(300, 40)}\n{item}",
    }
    rows = [*clean.items(), *planted.items(), *((i and i + 1000, t) for i, t in ODD)]
    labels = [(i, int(i != 100), 0) for i in [*clean, *planted]] + [(None, None, None)]
    save(spark, scratch, documents(spark, rows, extra="threshold"), labels, [(1, item), (2, None)])
    columns = []
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df: columns.append(df.columns) or stored(df))
    tokens = corpus_pipeline.run(spark, scratch)
    assert columns[:-1] == [["doc_id", "text", "lang", "source", "n_chars", "threshold"]] * 4

    table = PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    texts = tokens.where("doc_id < 1000").select("doc_id", decode("piece_ids", table).alias("text")).collect()
    assert sorted(map(tuple, texts)) == sorted((clean | {20: prose(20, 60), 203: ""}).items())
    assert tokens.where("not restored").count() == 0


def test_empty_tables(spark, scratch):
    save(spark, scratch, documents(spark, ODD).limit(0), [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
