"""Chat formatting: conversations as training texts with a loss mask and attachments.

A message's content is a list of typed parts.  Each conversation becomes one text::

    <|im_start|>ROLE
    CONTENT<|im_end|>

per turn, where an image, audio or document part leaves a placeholder in its place.
Control strings inside roles and texts are escaped so that they can't end a turn or pass
for a placeholder, and ``read_turns`` gets the exact roles and texts back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = (
    "conv_id long, formatted string, n_turns long, loss_spans array<struct<start:long,end:long>>, "
    "attachments array<struct<position:long,type:string,ref:string,n_tokens:long>>"
)

#: What one attachment expands to when a model reads it.
IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024


def escape(text: str) -> str:
    """Put a backslash into every ``<|``; one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class PartVisitor:
    """Flattens the parts of one conversation, in order, into text with placeholders."""

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0
    pending: str = ""

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        getattr(self, f"visit_{kind}", self.visit_other)(part)

    def flush(self) -> None:
        """Adjacent texts are escaped as one, so no control string can arise between them."""
        self.write(escape(self.pending))
        self.pending = ""

    def visit_text(self, part: dict) -> None:
        self.pending += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        sides = [math.ceil((part[side] or 0) / IMAGE_PATCH_PIXELS) for side in ("width", "height")]
        self.attach(part, max(1, sides[0] * sides[1]))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, max(1, part["pages"] or 0) * DOCUMENT_TOKENS_PER_PAGE)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown content part type {part['type']!r}")

    def attach(self, part: dict, n_tokens: int) -> None:
        self.flush()
        self.attachments.append({"position": self.length, "type": part["type"], "ref": part["ref"], "n_tokens": n_tokens})
        self.write(f"<|{part['type']}|>")


@dataclass
class Conversation:
    """One conversation being written, turn by turn."""

    conv_id: int | None
    visitor: PartVisitor = field(default_factory=PartVisitor)
    spans: list[dict] = field(default_factory=list)
    turns: int = 0

    def add(self, role: str | None, parts: list[dict]) -> None:
        out = self.visitor
        out.write(f"{START}{escape_role(role or '')}\n")
        start = out.length
        for part in parts:
            out.visit(part)
        out.flush()
        if role == "assistant":
            self.spans.append({"start": start, "end": out.length})
        out.write(f"{END}\n")
        self.turns += 1

    def row(self) -> dict:
        v = self.visitor
        return {"conv_id": self.conv_id, "formatted": "".join(v.pieces), "n_turns": self.turns, "loss_spans": self.spans, "attachments": v.attachments}


def format_conversations(messages: DataFrame) -> DataFrame:
    """One formatted text per conversation of ``messages`` (``conv_id, turn, role, content``).

    ``content`` is an array of parts (see ``PART``); ``text_messages`` makes it from plain
    texts.  Turns are in order of ``turn``, ties by role and then content, repeated rows
    included; a null sorts first, and a null role, content or text counts as empty.

    Returns ``conv_id, formatted, n_turns``, the character spans that training loss covers
    (the contents of assistant turns), and every attachment's position in the text, type,
    reference and number of tokens after expansion.

    Spark brings a conversation's rows together in order, and a task holds the text of
    one conversation at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("conv_id", pa.int64()),
                ("formatted", pa.string()),
                ("n_turns", pa.int64()),
                ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                (
                    "attachments",
                    pa.list_(pa.struct([("position", pa.int64()), ("type", pa.string()), ("ref", pa.string()), ("n_tokens", pa.int64())])),
                ),
            ]
        )
        now, done, size = None, [], 0
        for batch in batches:
            for row in rows_of(batch):
                if now is None or now.conv_id != row["conv_id"]:
                    if now is not None:
                        done.append(now.row())
                        size += now.visitor.length
                    now = Conversation(row["conv_id"])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, size = [], 0
                now.add(row["role"], row["content"] or [])
        if now is not None:
            done.append(now.row())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    rows = messages.select("conv_id", "turn", "role", "content")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "content")
    return ordered.select("conv_id", "role", "content").mapInArrow(write, FORMATTED)


def rows_of(batch: pa.RecordBatch, at_once: int = 500) -> Iterator[dict]:
    """The rows of a batch as dictionaries, a few at a time."""
    for i in range(0, batch.num_rows, at_once):
        yield from batch.slice(i, at_once).to_pylist()


def text_messages(conversations: DataFrame) -> DataFrame:
    """Messages with one text part each, from plain ``conv_id, turn, role, text`` rows."""
    kinds = dict(f.split(":") for f in PART[7:-1].split(","))
    values = {"type": F.lit("text"), "text": F.col("text")}
    part = F.struct(*(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("content"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, placeholders left in the texts."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain ``conv_id, turn, role, text`` rows and report what the texts hold.

    Everything is read back from the formatted text: the number of turns, a SHA-256 digest
    of all roles and texts (each followed by a line feed), the length in characters and
    digest of what the loss mask covers, and the length of the formatted text, which
    follows in column ``formatted``.
    """

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, covered in zip(formatted, spans, strict=True):
            text = text.as_py()
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in covered.as_py())
            rows.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha256(loss), len(text)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    formatted = format_conversations(text_messages(conversations))
    return formatted.select("conv_id", digests("formatted", "loss_spans").alias("d"), "formatted").select(
        "conv_id", "d.*", "formatted"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
