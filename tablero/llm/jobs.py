"""The corpus operators bound to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import collocations, decontamination, lexical_search, line_dedup, pieces, quality_model, quality_rules, sharding, simhash, token_counts, url_filter

SHARD_BYTES = 32 * 2**20

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents, written in shards of at most 32 MiB of text."""
    return sharding.shard_documents(table(spark, root, "documents"), SHARD_BYTES)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl rules allow each page's URL, and by which rule."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return pieces.encode_documents(table(spark, root, "documents"), tokenizer_file(PIECE_MODEL))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens in every line of every document."""
    ranks = token_counts.read_ranks(tokenizer_file(TOKEN_RANKS))
    return token_counts.count_section_tokens(table(spark, root, "documents"), ranks)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality_rules.judge_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def benchmark_items_found(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document holds."""
    items = decontamination.split_items(table(spark, root, "benchmark"))
    return decontamination.find_test_items(table(spark, root, "documents"), items)


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted ones, and whether it is kept."""
    return quality_model.classify_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that resemble an earlier one."""
    return line_dedup.remove_repeated_lines(table(spark, root, "documents")).withColumn("n_chars", F.length("text").cast("long"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best."""
    return lexical_search.search_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def telling_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_phrases(table(spark, root, "documents")).withColumn("rank", F.col("rank").cast("long"))
