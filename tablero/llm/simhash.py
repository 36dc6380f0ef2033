"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.graph import connected_components
from tablero.llm.storage import stored

HASH_SEED = 42


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64 bits; each is set where it is set in over half of the text's shingle hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a long.

    Words are runs of anything but ASCII white space, A-Z count as a-z, and a shingle is
    ``shingle_words`` words joined by a space.  A shorter text is one shingle; a null
    text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        rows = texts.cast(pa.large_binary())
        return pa.array((text_fingerprint(x.as_py(), shingle_words) for x in rows), pa.int64(), size=len(rows))

    return of(text)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a, b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one row per value, in column ``fingerprint``.  The fingerprint
    is cut into two segments of 32 bits.  If two values differ in ``r`` bits at most,
    either the high segments differ in ``r // 2`` at most or the low ones in
    ``r - r // 2 - 1`` at most.  So each value looks up all keys that close to its own
    segments in a table of all segments, and the whole distance is then verified.
    """
    high, low = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    near_high, near_low = max_bits // 2, max_bits - max_bits // 2 - 1

    def keys(radii: tuple[int, int]) -> DataFrame:
        """Segment number and value, for every value within the radius of the segment."""
        balls = [_ball(n, s, r) for n, (s, r) in enumerate(zip((high, low), radii, strict=True)) if r >= 0]
        return fingerprints.select("fingerprint", F.explode(F.concat(*balls)).alias("k")).select("fingerprint", "k.*")

    table = keys((0, 0)).withColumnRenamed("fingerprint", "b")
    probes = keys((near_high, near_low)).withColumnRenamed("fingerprint", "a")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, ["seg", "key"]).where((F.col("a") != F.col("b")) & close).select("a", "b")


def _ball(number: int, segment: Column, radius: int) -> Column:
    """The numbered keys within ``radius`` bits of a segment."""
    masks = F.array(*(F.lit(m).cast("long") for m in _masks(radius)))
    return F.transform(masks, lambda m: F.struct(F.lit(number).alias("seg"), segment.bitwiseXOR(m).alias("key")))


def _masks(radius: int) -> list[int]:
    """The differences of 32 bits with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(32), n)]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked, and so
    is whatever a chain of links joins.  ``component_id`` is the least ``doc_id`` of the
    group, the document's own included; ``fingerprint`` has 16 hexadecimal digits.

    Texts without words share fingerprint 0 and are linked like any other.  Repeated rows
    stay.  A row without an id belongs to its group but never names it; a group without
    any id has a null ``component_id``.  Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")))
    return _grouped(rows, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """``rows`` (``doc_id, fingerprint``) with ``root``, a fingerprint that names the group, and ``component_id``."""
    values = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(values.select("fingerprint"), max_bits))
    named = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(groups, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least id.

    All columns stay.  Of several texts with that id in one group, the one with the least hash
    stays; unrelated texts that share an id are in different groups, and each stays.  A group
    without any id keeps the text with the least hash.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = stored(docs.select("doc_id", text_hash, fingerprint("text", shingle_words).alias("fingerprint")))
    groups = _grouped(rows, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = stored(groups.groupBy("root").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text_hash"))
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_hash") == F.col("text_hash"))
    found = packed.join(kept, same, "left_semi")
    # Copies of the kept row collapse in the tasks that read them.
    return found.groupBy("row_id", "row_hash").agg(F.first("row").alias("row")).select("row.*")
