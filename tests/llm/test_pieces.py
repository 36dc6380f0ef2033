import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tablero.llm.pieces import Encoder, PieceTable, decode, encode_documents
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = [
    prose(1, 300), "  two  spaces\n\n and\ttabs ", "internationalization, e.g. https://example.com/a_b?c=d&e=1000",
    "aaaaaaaaaaaaaaaaaaaaaaa", "naïve café Łódź ñandú", "漢字かな交じり文", "😀😀", "def f(x):\n    return x**2  # ok", "'quoted' \"text\"...",
]


def test_ids_equal_the_library_and_decode_to_the_text(spark, model_path):
    rows = list(enumerate(TEXTS)) + [(len(TEXTS) + i, t) for i, (_, t) in enumerate(ODD)]
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    got = {r["doc_id"]: r for r in encode_documents(documents(spark, rows, extra="piece_ids"), model_path).collect()}
    for i, text in rows:
        assert got[i]["restored"]
        assert got[i]["piece_ids"] == (None if text is None else library.encode(text))
        assert got[i]["n_pieces"] == len(got[i]["piece_ids"] or [])


def test_decode_gives_the_texts(spark, model_path):
    docs = documents(spark, list(enumerate(TEXTS)))
    ids = encode_documents(docs, model_path)
    back = ids.select("doc_id", decode("piece_ids", PieceTable(model_path)).alias("text"))
    assert {r["doc_id"]: r["text"] for r in back.collect()} == dict(enumerate(TEXTS))
    assert encode_documents(docs.where(F.lit(False)), model_path).count() == 0


def test_wrongly_joined_ids_do_not_count_as_restored(model_path):
    encoder = Encoder(PieceTable(model_path))
    assert encoder.encode(["one two three", None, ""])[1].to_pylist() == [True] * 3
    encoder.ids = encoder.ids[::-1].copy()
    assert encoder.encode(["one two three", None, ""])[1].to_pylist() == [False, True, True]
