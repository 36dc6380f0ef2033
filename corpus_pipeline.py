"""Turns raw documents into token ids of clean, different texts, stage by stage.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")

reads ``documents``, ``labels`` and ``benchmark`` of the folder.  Every stage but the last
returns the columns of ``documents``.  Its result is written to the shared folder before
the next one starts, so a lost executor never sets the pipeline back by a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import jobs
from tablero.llm.decontamination import split_items, without_test_items
from tablero.llm.line_dedup import remove_repeated_lines
from tablero.llm.pieces import encode_documents
from tablero.llm.quality_model import keep_good_documents
from tablero.llm.simhash import one_per_group
from tablero.llm.storage import stored


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like the trusted ones of their language."""
    return keep_good_documents(docs, jobs.table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier line resembles out of the texts."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_test_items(docs, split_items(jobs.table(spark, sf_dir, "benchmark")))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return encode_documents(docs, jobs.tokenizer_file(jobs.PIECE_MODEL))


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", simhash_dedup),
    ("benchmark decontamination", decontamination),
    ("SentencePiece encoding", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
