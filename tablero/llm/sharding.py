"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.storage import stored

#: Hash bits by which one pass over the sizes looks ahead.
STEP = 4
#: Copies of one row that a single array lists while they are numbered.
BLOCK = 65_536


@dataclass
class Directory:
    """The buckets: hash prefixes that together cover all hashes, in order.

    A bucket is the first hash of its range, the number of leading bits that its hashes
    share, and whether it is still to be looked at.  Only buckets over the limit were
    split, so there are about two for each ``limit`` bytes of documents, 17 bytes each.
    """

    starts: np.ndarray
    bits: np.ndarray
    pending: np.ndarray

    @classmethod
    def of(cls, buckets: list[tuple[int, int, bool]]) -> Directory:
        starts, bits, pending = zip(*buckets, strict=True)
        return cls(np.array(starts, np.uint64), np.array(bits, np.uint64), np.array(pending))

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, hashes, side="right") - 1

    def prefix(self, k: int) -> str:
        return f"{int(self.starts[k]):064b}"[: int(self.bits[k])]


def build_directory(sizes: DataFrame, limit: int) -> Directory:
    """Split buckets until each fits ``limit`` bytes or holds a single document.

    ``sizes`` has a ``hash`` and ``n_bytes`` per document, with distinct hashes.  A bucket
    over the limit splits on its next hash bit, and no other does.  Each pass sums up the
    documents of such buckets alone, by the next ``STEP`` bits; only the sums come back.
    """
    directory = Directory.of([(0, 0, True)])
    while directory.pending.any():
        sums = {
            (r["part"]["bucket"], r["part"]["next"]): (r["n_bytes"], r["n"])
            for r in sizes.select(_next_bits(directory)("hash").alias("part"), "n_bytes")
            .where("part is not null")
            .groupBy("part")
            .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
            .collect()
        }
        buckets = []
        for k, (start, bits, pending) in enumerate(
            zip(directory.starts.tolist(), directory.bits.tolist(), directory.pending.tolist(), strict=True)
        ):
            if pending:
                buckets += _split(start, bits, [sums.get((k, i), (0, 0)) for i in range(1 << STEP)], limit)
            else:
                buckets.append((start, bits, False))
        directory = Directory.of(buckets)
    return directory


def _split(start: int, bits: int, parts: list[tuple[int, int]], limit: int) -> list[tuple[int, int, bool]]:
    """The buckets that one becomes, given bytes and documents of its equal parts."""
    if sum(b for b, _ in parts) <= limit or sum(n for _, n in parts) <= 1 or bits == 64:
        return [(start, bits, False)]
    if len(parts) == 1:
        return [(start, bits, True)]
    half = len(parts) // 2
    upper = start | 1 << (63 - bits)
    return _split(start, bits + 1, parts[:half], limit) + _split(upper, bits + 1, parts[half:], limit)


def _next_bits(directory: Directory):
    """For hashes of pending buckets, the bucket and the next bits; null for others."""

    @F.arrow_udf("bucket long, next long")
    def part(hashes: pa.Array) -> pa.Array:
        values = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
        bucket = directory.bucket_of(values)
        following = (values << directory.bits[bucket]) >> np.uint64(64 - STEP)
        columns = [pa.array(bucket), pa.array(following.astype(np.int64))]
        return pa.StructArray.from_arrays(columns, ["bucket", "next"], mask=pa.array(~directory.pending[bucket]))

    return part


def shard_documents(docs: DataFrame, limit: int) -> DataFrame:
    """Write the rows of ``docs`` (``doc_id, text``) in shards of at most ``limit`` text bytes.

    Returns ``doc_id, text, n_bytes, copy, shard, shard_bits`` with one row per document,
    read from the written shards, each of which has a folder ``shard=<number>`` of its own.
    ``shard`` numbers them from 0 and ``shard_bits`` is the hash prefix they stand for.  A
    document above the limit has a shard of its own.  A null text has no bytes.

    The hash is of the id, the size and the text, so a source or a text that many documents
    share is spread like any other.  Rows that repeat id and text are told apart by
    ``copy``, from 1 on, and so are spread too.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "text", n_bytes.alias("n_bytes"), F.xxhash64(F.isnull("text"), "text").alias("text_hash"))
    counts = stored(rows.groupBy("doc_id", "n_bytes", "text_hash").agg(F.count("*").alias("n")))
    place_hash = F.xxhash64(F.isnull("doc_id"), "doc_id", "n_bytes", "text_hash", "copy")
    directory = build_directory(stored(_numbered(counts).select("n_bytes", place_hash.alias("hash"))), limit)

    @F.arrow_udf("shard long, shard_bits string")
    def place(hashes: pa.Array) -> pa.Array:
        shard = directory.bucket_of(hashes.to_numpy(zero_copy_only=False).view(np.uint64))
        known, at = np.unique(shard, return_inverse=True)
        bits = pa.array([directory.prefix(k) for k in known], pa.string()).take(pa.array(at))
        return pa.StructArray.from_arrays([pa.array(shard), bits], ["shard", "shard_bits"])

    columns = ["doc_id", "text", "n_bytes", "copy"]
    placed = _with_copies(rows, counts).select(*columns, place(place_hash).alias("p")).select(*columns, "p.*")
    return stored(placed.repartition("shard"), "shard").select(placed.columns)


def _numbered(counts: DataFrame) -> DataFrame:
    """A row for each of the ``n`` copies that a row of ``counts`` stands for, numbered by ``copy``."""
    blocks = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(BLOCK)))
    copies = F.explode(F.sequence(F.col("before") + 1, F.least(F.col("before") + BLOCK, "n")))
    return counts.withColumn("before", blocks).withColumn("copy", copies).drop("before", "n")


def _with_copies(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with their ``copy``.

    Only rows that are repeated have to meet.  One text stands for all of them, however
    many there are, and is then given to each copy.
    """
    keys = ["doc_id", "n_bytes", "text_hash"]
    repeated = stored(counts.where("n > 1"))
    known = repeated.toDF(*(f"known_{k}" for k in keys), "n")
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys))
    single = rows.join(known, same, "left_anti").withColumn("copy", F.lit(1).cast("long"))
    texts = rows.join(known, same, "left_semi").groupBy(*keys).agg(F.first("text").alias("text"), F.count("*").alias("n"))
    return single.unionByName(_numbered(texts))
