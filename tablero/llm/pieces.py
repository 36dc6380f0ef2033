"""SentencePiece encoding and decoding in numpy, for models of merged pieces (BPE).

Such a model joins, again and again, the two neighbours whose union is its best piece.
The result is also the only way to cut a text into pieces of which no two neighbours
would have joined differently.  So one pass from left to right finds it, as Viterbi's
algorithm does: for each end position it keeps the one last piece that agrees with the
best cut of what comes before.  All different words of a length advance together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.batches import text_slices

SPACE = "▁"
#: Stretches of a text whose ends no piece crosses: words of Latin letters, else what lies between spaces.
LETTERS, MARKS = r"A-Za-z\u00C0-\u024F", r".,;:!?"
WORD = re.compile(rf"\n| *[{LETTERS}]+(?=[ \n{MARKS}]|\Z)| *[^ \n]+| +")
CROSSING = re.compile(rf"\n|[^{SPACE}]{SPACE}|[{LETTERS}][{MARKS}]")
#: Different words whose pieces a task remembers at a time.
REMEMBERED = 700_000
#: Text that is encoded at a time; numpy's cost per call spreads over more words in a larger slice.
SLICE_CHARS = 3_000_000
#: Leading hash bits by which absent pieces are told apart, and by which known pairs of pieces are stored.
FILTER_BITS = PAIR_BITS = 20
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1 << 40)
NONE = np.int64(-1)


def leading_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class PieceTable:
    """The pieces of a model, ready to be looked up by the hash of any substring."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        byte = [model.is_byte(i) for i in ids]
        self.byte_ids = np.array([i for i in ids if byte[i]])
        if len(self.byte_ids) != 256:
            raise ValueError("the model needs a piece for every byte")
        plain = [i for i in ids if not special[i] and not byte[i]]
        if any(CROSSING.search(self.texts[i]) for i in plain):
            raise ValueError("the model has pieces that cross the end of a word")
        #: What each piece stands for in a text.
        self.values = [b"" if special[i] else bytes([int(t[3:5], 16)]) if byte[i] else t.replace(SPACE, " ").encode() for i, t in zip(ids, self.texts, strict=True)]

        n = len(self.texts)
        self.size = np.ones(n, np.int64)
        self.code = np.zeros(n, np.uint64)
        self.size[plain] = [len(self.texts[i]) for i in plain]
        self.longest = int(self.size.max())
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest, BASE)]), dtype=np.uint64)
        self.code[plain] = [self._hash(self.texts[i]) for i in plain]
        order = np.array(sorted(plain, key=lambda i: int(self.code[i])))
        self.keys, self.key_ids = self.code[order], order
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[leading_bits(self.keys, FILTER_BITS)] = True
        self.known_pairs = np.full(1 << PAIR_BITS, NONE)
        self.known_answers = np.zeros(1 << PAIR_BITS, bool)
        self._build_merges(plain, {i: model.get_score(i) for i in plain})

    def _hash(self, text: str) -> np.uint64:
        total = 0
        for c in text:
            total = (total * int(BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return np.uint64(total)

    def _build_merges(self, plain: list[int], score: dict[int, float]) -> None:
        """For each piece, its rank, the two parts it is last joined from, and the worst rank on the way."""
        ids = {self.texts[i]: i for i in plain}
        by_score = sorted(plain, key=lambda i: -score[i])
        n = len(self.texts)
        self.rank = np.full(n, NEVER)
        self.rank[by_score] = np.arange(1, len(by_score) + 1)
        self.left, self.right = np.full(n, NONE), np.full(n, NONE)
        self.since = np.zeros(n, np.int64)
        self.reachable = np.zeros(n, bool)
        for i in sorted(plain, key=lambda i: len(self.texts[i])):
            parts = [ids.get(c, -1) for c in self.texts[i]]
            while len(parts) > 1:
                joins = [(self.rank[j], k, j) for k in range(len(parts) - 1) if (j := ids.get(self._text(parts[k : k + 2]), -1)) >= 0]
                if not joins:
                    break
                _, k, j = min(joins)
                if len(parts) == 2:
                    self.left[i], self.right[i] = parts
                    self.since[i] = max(self.rank[i], self.since[parts[0]], self.since[parts[1]])
                parts[k : k + 2] = [j]
            self.reachable[i] = parts == [i]

    def _text(self, parts: list[int]) -> str:
        return "".join(self.texts[p] if p >= 0 else "\n" for p in parts)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The pieces that have these substring hashes, or -1."""
        found = np.full(len(codes), NONE)
        rows = np.flatnonzero(self.present[leading_bits(codes, FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, codes[rows]), len(self.keys) - 1)
        found[rows] = np.where(self.keys[at] == codes[rows], self.key_ids[at], NONE)
        return found

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces ``a`` and ``b`` stay as they are side by side."""
        pairs = a * len(self.texts) + b
        slots = leading_bits(pairs.astype(np.uint64) * BASE, PAIR_BITS)
        good = self.known_answers[slots]
        unknown = np.flatnonzero(self.known_pairs[slots] != pairs)
        if len(unknown):
            new, where = np.unique(pairs[unknown], return_inverse=True)
            answers = self._agree(new)
            good[unknown] = answers[where]
            slots = leading_bits(new.astype(np.uint64) * BASE, PAIR_BITS)
            slots, first = np.unique(slots, return_index=True)
            self.known_pairs[slots], self.known_answers[slots] = new[first], answers[first]
        return good

    def _agree(self, pairs: np.ndarray) -> np.ndarray:
        """Goes back in time through the parts at the seam of each pair.

        The pieces disagree if two such parts would have joined before each went into a
        larger part of its own piece.
        """
        x, y = np.divmod(pairs, len(self.texts))
        good = np.ones(len(pairs), bool)
        rows = np.arange(len(pairs))
        #: When, and by which rank, each part went into a larger one.
        x_end, x_rank, y_end, y_rank = (np.full(len(pairs), NEVER) for _ in range(4))
        while len(rows):
            fits = self.size[x] + self.size[y] <= self.longest
            joined = self.find(self.code[x] * self.power[np.minimum(self.size[y], self.longest)] + self.code[y])
            joined = np.where(fits, joined, NONE)
            rank = np.where(joined >= 0, self.rank[joined], NEVER)
            start = np.maximum(np.maximum(self.since[x], self.since[y]), rank)
            before_x = (start < x_end) | (start == x_end) & (rank < x_rank)
            before_y = (start < y_end) | (start == y_end) & (rank <= y_rank)
            clash = (joined >= 0) & before_x & before_y
            good[rows[clash]] = False
            go = ~clash & ((self.left[x] >= 0) | (self.left[y] >= 0))
            back_x = (self.since[x] > self.since[y]) | (self.since[x] == self.since[y]) & (self.rank[x] >= self.rank[y]) & (self.left[x] >= 0)
            x_end, x_rank = np.where(back_x, self.since[x], x_end)[go], np.where(back_x, self.rank[x], x_rank)[go]
            y_end, y_rank = np.where(back_x, y_end, self.since[y])[go], np.where(back_x, y_rank, self.rank[y])[go]
            x, y = np.where(back_x, self.right[x], x)[go], np.where(back_x, y, self.left[y])[go]
            rows = rows[go]
        return good

    def encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words by length, the number of pieces of each, and all piece ids in that order.

        A word's spaces are part of it.
        """
        words = sorted(words, key=len)
        ends = np.flatnonzero(np.diff([len(w) for w in words], append=-1)) + 1
        sizes, ids = [], []
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            text = "".join(words[start:end]).replace(" ", SPACE)
            chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(end - start, -1)
            cut = self._encode_equal(chars)
            used = cut != NEVER
            sizes.append(used.sum(axis=1))
            ids.append(cut[used])
            if (ids[-1] < 0).any():
                sizes[-1], ids[-1] = self._with_bytes(sizes[-1], ids[-1])
        return words, np.concatenate(sizes), np.concatenate(ids)

    def _encode_equal(self, chars: np.ndarray) -> np.ndarray:
        """For each row of characters its pieces, with ``NEVER`` as filling.

        A character without a piece is given as its negative code point less one.
        """
        n, length = chars.shape
        hashes = np.zeros((length + 1, n), np.uint64)
        for i in range(length):
            hashes[i + 1] = hashes[i] * BASE + chars[:, i].astype(np.uint64) + np.uint64(1)
        #: For each end position, the last piece (-1: a character without one) and its length.
        last, step = np.full((length + 1, n), NONE), np.ones((length + 1, n), np.int64)
        for end in range(1, length + 1):
            todo = np.arange(n)
            for size in range(min(self.longest, end), 0, -1):
                start = end - size
                piece = self.find(hashes[end, todo] - hashes[start, todo] * self.power[size])
                rows = np.flatnonzero((piece >= 0) & self.reachable[piece])
                before = last[start, todo[rows]]
                checked = np.flatnonzero(before >= 0) if start else []
                if len(checked):
                    fine = np.ones(len(rows), bool)
                    fine[checked] = self.agree(before[checked], piece[rows[checked]])
                    rows = rows[fine]
                if len(rows):
                    last[end, todo[rows]], step[end, todo[rows]] = piece[rows], size
                    todo = np.delete(todo, rows)
                    if not len(todo):
                        break
        at, cut = np.full(n, length), []
        every = np.arange(n)
        while at.any():
            cut.append(np.where(at > 0, np.where(last[at, every] >= 0, last[at, every], -1 - chars[every, at - 1].astype(np.int64)), NEVER))
            at = np.where(at > 0, at - step[at, every], 0)
        return np.array(cut[::-1]).T

    def _with_bytes(self, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the pieces of their bytes."""
        parts = [[i] if i >= 0 else self.byte_ids[list(chr(-1 - i).encode())] for i in ids.tolist()]
        ends = np.cumsum([0, *map(len, parts)])[np.cumsum([0, *sizes])]
        return np.diff(ends), np.concatenate(parts)


def restore(ids: list[int], values: list[bytes]) -> str:
    """What piece ids stand for, given each piece's bytes; a text has one space before it."""
    return b"".join(map(values.__getitem__, ids)).decode(errors="replace")


class Encoder:
    """Encodes many texts, each different word only once while it is remembered."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Iterable[str | None]) -> tuple[pa.ListArray, pa.BooleanArray]:
        """The piece ids of each text, null for null, and whether they decode to it."""
        texts = list(texts)
        words, counts, missing = [], [0], []
        for text in texts:
            found = WORD.findall(" " + text) if text else []
            words += found
            counts.append(len(found))
            missing.append(text is None)
        if len(self.numbers) > REMEMBERED:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.numbers]
        if new:
            new, sizes, ids = self.table.encode_words(new)
            self.numbers |= zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        word = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        sizes = self.ends[word + 1] - self.ends[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[word] - ends[:-1], sizes)]
        ends = ends[np.cumsum(counts)]
        offsets = pa.array(ends.astype(np.int32), mask=np.array([*missing, False]))
        decoded = (restore(ids[a:b].tolist(), self.table.values) for a, b in zip(ends[:-1], ends[1:], strict=True))
        same = [d == (" " + text if text else "") for d, text in zip(decoded, texts, strict=True)]
        return pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(same, pa.bool_())


def encode(text: Column | str, table: PieceTable) -> Column:
    """``piece_ids`` and ``restored`` of a text column.

    ``restored`` says whether decoding the ids gives the text.  An empty text has no ids; a
    null text has null ids and counts as restored.
    """

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(table)
        for texts in batches:
            none = (pa.array([], pa.list_(pa.int32())), pa.array([], pa.bool_()))
            parts = [none, *map(encoder.encode, text_slices(texts, SLICE_CHARS))]
            columns = [pa.concat_arrays(c) for c in zip(*parts, strict=True)]
            yield pa.StructArray.from_arrays(columns, ["piece_ids", "restored"])

    return ids(text)


def decode(ids: Column | str, table: PieceTable) -> Column:
    """The texts of an array column of piece ids; null for null."""
    values = table.values

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return pa.array((restore(r.as_py(), values).removeprefix(" ") if r.is_valid else None for r in rows), pa.string())

    return text(ids)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, restored`` for every row of ``docs`` (``doc_id, text``).

    The ids equal those that the SentencePiece library gives for the model.  ``restored``
    says whether decoding them gives the exact text; it is false only for texts that hold
    the mark which stands for a space in pieces.  A null text has null ids, no pieces and
    counts as restored.  Repeated rows stay and other columns aren't read.
    """
    coded = docs.select("doc_id", encode("text", PieceTable(model_path)).alias("coded"))
    return coded.select(
        "doc_id", "coded.piece_ids", F.coalesce(F.size("coded.piece_ids"), F.lit(0)).alias("n_pieces"), "coded.restored"
    )
