"""Document fingerprints: a text's least common byte windows, kept in a chain of Bloom filters.

Every window of 32 bytes has an entropy, and an entropy is the rarer the fewer windows of
the corpus have it.  A window that is rarer than all others near it is a feature of the
text.  So features depend on their surroundings only: an edit changes those close to it and
leaves all others, wherever the text has moved to.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.batches import text_slices

#: Bytes of a window.  One may begin before its text, so that short texts have features too.
WIDTH = 32
#: Windows on each side that a feature is rarer than.
REACH = 15
LEVELS = 1000
#: Windows with less than half of the greatest entropy say little; they rank behind all others.
WEAK = LEVELS // 2
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
#: Windows looked at together.
BLOCK = 1 << 16
#: What a byte's ``c``-th occurrence in a window adds to the sum of ``c * log2(c)`` over its bytes.
STEPS = np.diff(np.round([c * np.log2(max(c, 1)) * 1000 for c in range(WIDTH + 2)]).astype(np.int64), prepend=0)
MOST = int(STEPS[: WIDTH + 1].sum())


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of ``data``, from 0 for a repeated byte to ``LEVELS`` for all different."""
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, WIDTH):
        same = (data[step:] == data[:-step]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    first = int(sum(STEPS[: c + 1].sum() for c in np.bincount(data[:WIDTH])))
    changes = STEPS[behind[WIDTH:] + 1] - STEPS[ahead[:-WIDTH] + 1]
    return LEVELS - (first + np.concatenate([[0], np.cumsum(changes)])) * LEVELS // MOST


def laid_out(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after another, each behind an empty stretch, and where the windows of each begin.

    A text has as many windows as bytes; ``WIDTH - 1`` more follow that reach into the next one.
    """
    gap = bytes(WIDTH - 1)
    starts = np.cumsum([0, *(len(t) + WIDTH - 1 for t in texts)])
    return np.frombuffer(b"".join(x for t in texts for x in (gap, t)) + gap, np.uint8), starts


def blocks(texts: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of windows: its first one, bytes, entropy levels, and which windows lie in one text.

    Neighbouring blocks overlap by ``REACH`` windows on each side.
    """
    data, starts = laid_out(texts)
    n = int(starts[-1])
    alone = np.ones(n, bool)
    alone[(starts[1:, None] - np.arange(1, WIDTH)).ravel()] = False
    for begin in range(0, n, BLOCK):
        low, high = max(0, begin - REACH), min(n, begin + BLOCK + REACH)
        part = data[low : high + WIDTH - 1]
        yield low, part, entropy_levels(part), alone[low:high]


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """A rank for each entropy level, the lower the fewer windows of all texts of ``docs`` (``text``) have it.

    Fingerprints made with the same ranks can be compared.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for low, _, levels, inside in blocks([(t or "").encode() for t in texts]):
                    own = slice(REACH if low else 0, (REACH if low else 0) + BLOCK)
                    total += np.bincount(levels[own][inside[own]], minlength=LEVELS + 1)
        yield pa.record_batch([pa.array(np.arange(LEVELS + 1)), pa.array(total)], ["level", "n"])

    rows = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS + 1, np.int64)
    for row in rows.collect():
        counts[row["level"]] = row["n"]
    levels = np.arange(LEVELS + 1)
    weak = levels < WEAK
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.lexsort((-levels, np.where(weak, 0, counts), weak))] = levels
    return ranks


def features(texts: Sequence[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Hashes of each text's features, in order of their places."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for low, data, levels, inside in blocks(texts):
        order = np.where(inside, ranks[levels], LEVELS + 1) << 32 | np.arange(len(levels))
        least = np.concatenate([order, np.full(2 * REACH, np.iinfo(np.int64).max)])
        least[REACH:] = least[:-REACH].copy()
        least[:REACH] = np.iinfo(np.int64).max
        reached = 1
        while reached < 2 * REACH + 1:
            step = min(reached, 2 * REACH + 1 - reached)
            least = np.minimum(least[:-step], least[step:])
            reached += step
        first = REACH if low else 0
        found = np.flatnonzero((least[: len(order)] == order) & inside)
        found = found[(found >= first) & (found < first + BLOCK)]
        places.append(found + low)
        hashes.append(hashed(np.lib.stride_tricks.sliding_window_view(data, WIDTH)[found]))
    _, starts = laid_out(texts)
    at, every = np.concatenate(places), np.concatenate(hashes)
    return np.split(every, np.searchsorted(at, starts[1:-1])) if len(texts) else []


def hashed(windows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    out = np.zeros(len(windows), np.uint64)
    for part in np.ascontiguousarray(windows).view("<u8").T:
        out = (out ^ part) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out * np.uint64(0xD6E8FEB86659FD93)


def filled_filters(found: np.ndarray) -> np.ndarray:
    """The chain of filters with a text's features, each once; a new one begins when the last is full."""
    different = found[np.sort(np.unique(found, return_index=True)[1])]
    bits = np.zeros((-(-len(different) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    at = np.arange(len(different)) // FILTER_FEATURES
    for k in range(FEATURE_BITS):
        bits[at, (different >> np.uint64(64 - 11 * (k + 1))).astype(np.int64) % FILTER_BITS] = 1
    return bits


def written(bits: np.ndarray) -> str:
    return b64encode(np.packbits(bits, axis=1).tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b64decode(fingerprint), np.uint8)).reshape(-1, FILTER_BITS)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much two chains of filters have in common, from 0 to 1.

    Each filter is held against the one of the other chain that it shares most bits with,
    beyond what chance would give filters so full.  Filters count by their bits.  Two empty
    chains are equal; an empty one is like no other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    full_a, full_b = a.sum(1, dtype=np.float32), b.sum(1, dtype=np.float32)
    best_a, best_b, columns = [], np.zeros(len(b), np.float32), b.astype(np.float32).T
    for start in range(0, len(a), 256):
        rows, full = a[start : start + 256].astype(np.float32), full_a[start : start + 256, None]
        chance = full * full_b / FILTER_BITS
        shared = np.maximum(0, (rows @ columns - chance) / (np.maximum(full, full_b) - chance))
        best_a.append(shared.max(1))
        best_b = np.maximum(best_b, shared.max(0))
    both = np.concatenate([*best_a, best_b]), np.concatenate([full_a, full_b])
    return min(1.0, float(np.average(both[0], weights=both[1])))


def fingerprint_texts(rows: DataFrame, ranks: np.ndarray, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the fingerprint of each text in place of the text.

    ``others`` names more text columns to compare with ``text``.  Each of them, too, gives
    way to its fingerprint, and ``near_<name>`` has its likeness to that of ``text``.

    Equal texts have equal fingerprints.  A null text counts as empty; an empty one has an
    empty fingerprint, which is like other empty ones only.  Repeated rows stay.
    """
    columns = [text, *others]
    schema = rows.schema
    rest = [f for f in schema.fields if f.name not in columns]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    made = ", ".join([*(f"`{c}` string" for c in columns), *(f"`near_{c}` double" for c in others)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_slices(batch.column(text)):
                own = batch.slice(start, len(part))
                start += len(part)
                chains = []
                for name in columns:
                    found = (features([(t or "").encode() for t in x], ranks) for x in text_slices(own.column(name)))
                    chains.append([filled_filters(f) for slice_ in found for f in slice_])
                near = [[likeness(a, b) for a, b in zip(chains[0], other, strict=True)] for other in chains[1:]]
                arrays = [own.column(f.name) for f in rest] + [pa.array(map(written, c), pa.string()) for c in chains]
                names = [*(f.name for f in rest), *columns, *(f"near_{c}" for c in others)]
                yield pa.record_batch([*arrays, *(pa.array(n, pa.float64()) for n in near)], names)

    return rows.select(*(f.name for f in rest), *columns).mapInArrow(compare, ", ".join(x for x in (kept, made) if x))
