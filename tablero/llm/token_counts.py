"""Token counts of document sections, from one encoding of the whole document."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.batches import text_slices

#: How byte-pair rank files split a text before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE_FEED = 10


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a byte-pair rank file (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def line_starts(text: np.ndarray) -> np.ndarray:
    """Where the lines of a text start; a line feed ends its own line."""
    starts = np.concatenate([[0], np.flatnonzero(text == LINE_FEED) + 1])
    return starts[starts < max(1, len(text))]


def attribute(token_sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of tokens of each section.

    A token that crosses a boundary counts for the section that holds its first byte.  A
    section that begins and ends inside one token therefore has none.
    """
    token_starts = np.cumsum(token_sizes) - token_sizes
    return np.diff(np.searchsorted(token_starts, starts), append=len(token_starts))


def count_section_tokens(
    docs: DataFrame, ranks: dict[bytes, int], section_starts: Callable[[np.ndarray], np.ndarray] = line_starts
) -> DataFrame:
    """``doc_id, section, n_bytes, n_tokens``: a row for every section of every document.

    ``docs`` has ``doc_id, text``.  ``section_starts`` gets a text's UTF-8 bytes and returns
    where its sections start, the first at 0; they are numbered from 0.  The document is
    encoded once as a whole, so that the counts of its sections add up to its tokens, and
    each token goes to a section by its place in the text (see ``attribute``).

    A null or empty text has one section without bytes and tokens.  Repeated rows stay,
    and other columns aren't read.  Strings that stand for control tokens are plain text.
    """
    names = ["section", "n_bytes", "n_tokens"]

    @F.arrow_udf("array<struct<section:int,n_bytes:long,n_tokens:long>>")
    def sections(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        size_of = np.zeros(max(ranks.values()) + 1, np.int64)
        size_of[list(ranks.values())] = [len(token) for token in ranks]
        for texts in batches:
            counts, columns = [0], ([], [], [])
            for text in (text or "" for part in text_slices(texts) for text in part):
                data = np.frombuffer(text.encode(), np.uint8)
                starts = section_starts(data)
                counts.append(len(starts))
                columns[0].append(np.arange(len(starts), dtype=np.int32))
                columns[1].append(np.diff(starts, append=len(data)))
                columns[2].append(attribute(size_of[encoding.encode_to_numpy(text, disallowed_special=())], starts))
            kinds = (pa.int32(), pa.int64(), pa.int64())
            fields = [pa.array(np.concatenate(c) if c else [], kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), pa.StructArray.from_arrays(fields, names))

    return docs.select("doc_id", F.explode(sections("text")).alias("s")).select("doc_id", "s.*")
