"""Arrow batches of texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_slices(texts: pa.Array, n_chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``n_chars`` characters; a longer text comes alone."""
    part, size = [], 0
    for text in texts:
        text = text.as_py()
        if part and size + len(text or "") > n_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part
