"""Spreadsheet (xlsx) deliveries.

Spark has no spreadsheet source, so decoding the first sheet of each file is the
one per-file Python step: ``mapInArrow`` turns every file into cell rows
``(file_id, row, col, text, number)``, or into sheet rows with lists of cells, on the
executors, and everything after that (header mapping, reshaping, choosing files) is
ordinary DataFrame work.

The helper reads the zip container with ``zipfile`` and the sheet XML with
``xml.etree``: shared and inline strings, sparse cells and numeric (including
date-styled) cells.  Unreadable content (truncated zip, an HTML page) yields no
cells; a status row per file says why (see :func:`decode_workbooks`).
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The decoder runs in Python workers; ship this module by value so executors
# need only the standard library and pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d+)$")


Cell = tuple[int, int, str | None, float | None]
# Cells that leave the decoder at a time.
BATCH_CELLS = 50_000
# Cells of one sheet that are kept in memory.
HELD_CELLS = 200_000


class WorkbookError(Exception):
    """The content is not a readable workbook with a first sheet."""


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    """Concatenated text runs of a string item, without phonetic hints."""
    parts = []
    for child in node.iter():
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}rPh":
            # Phonetic runs are rendered by their own ``t`` children; skip them.
            for t in child.iter(f"{_MAIN}t"):
                t.text = ""
    return "".join(parts)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
    except KeyError as e:
        raise WorkbookError("no workbook part") from e
    sheets = wb.find(f"{_MAIN}sheets")
    first = None if sheets is None else sheets.find(f"{_MAIN}sheet")
    if first is None:
        raise WorkbookError("no sheet")
    rid = first.get(f"{_REL}id")
    try:
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(
            r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rid
        )
    except (KeyError, StopIteration):
        target = "worksheets/sheet1.xml"
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def read_first_sheet(content: bytes) -> Iterator[Cell]:
    """Non-empty cells of the first sheet as ``(row, col, text, number)``.

    Raises :class:`WorkbookError` for content that can't be read to its end, whatever is
    wrong with it and before the first cell, so that one damaged file never stops the files
    beside it or leaves half a sheet.  No more than ``HELD_CELLS`` cells are kept in memory:
    a larger sheet is read to its end once to see that it can be, and then again.
    """
    try:
        cells = _read_cells(content)
        held = list(islice(cells, HELD_CELLS))
        complete = len(held) < HELD_CELLS or sum(1 for _ in cells) == 0
    except WorkbookError:
        raise
    except Exception as e:
        raise WorkbookError(type(e).__name__) from e
    return iter(held) if complete else _read_cells(content)


def _read_cells(content: bytes) -> Iterator[Cell]:
    z = zipfile.ZipFile(io.BytesIO(content))
    sheet_path = _first_sheet_path(z)
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
    with z.open(sheet_path) as sheet:
        rows = (node for _, node in ET.iterparse(sheet) if node.tag == f"{_MAIN}row")
        yield from _row_cells(rows, shared)


def _row_cells(rows: Iterator[ET.Element], shared: list[str]) -> Iterator[Cell]:
    """The cells of each row; a row's XML is dropped once they are read."""
    row_no = 0
    for row in rows:
        r_attr = row.get("r")
        row_no = int(r_attr) if r_attr else row_no + 1
        col_no = 0
        for c in row.iter(f"{_MAIN}c"):
            ref = c.get("r")
            m = _REF.match(ref) if ref else None
            col_no = _col_number(m.group(1)) if m else col_no + 1
            kind = c.get("t", "n")
            v = c.find(f"{_MAIN}v")
            text = number = None
            if kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                text = _text_of(node) if node is not None else None
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                idx = int(v.text)
                text = shared[idx] if 0 <= idx < len(shared) else None
            elif kind in ("str", "e", "d"):
                text = v.text
            elif kind == "b":
                number = float(v.text)
            else:
                try:
                    number = float(v.text)
                except ValueError:
                    text = v.text
            if number is None and (text is None or text == ""):
                continue
            yield row_no, col_no, text, number
        row.clear()


def _decode_batches(carry: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                (file,) = batch.slice(i, 1).to_pylist()
                try:
                    cells = chain([(0, 0, None, 1.0)], read_first_sheet(file["content"]))
                except WorkbookError as e:
                    cells = iter([(0, 0, f"unreadable workbook: {e}", 0.0)])
                head = (file["file_id"], *(file[k] for k in carry))
                while part := [head + cell for cell in islice(cells, BATCH_CELLS)]:
                    rows += part
                    if len(rows) >= BATCH_CELLS:
                        yield _cell_batch(rows, carry)
                        rows = []
        if rows:
            yield _cell_batch(rows, carry)

    return run


def _cell_batch(rows: list[tuple], carry: tuple[str, ...]) -> pa.RecordBatch:
    kinds = {"file_id": pa.int64(), **dict.fromkeys(carry, pa.string())}
    kinds |= {"row": pa.int32(), "col": pa.int32(), "text": pa.string(), "number": pa.float64()}
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_pydict({k: pa.array(c, kind) for c, (k, kind) in zip(columns, kinds.items(), strict=True)})


def decode_workbooks(files: DataFrame, carry: tuple[str, ...] = ("panel_id", "feed")) -> DataFrame:
    """Decode each file's first sheet in one pass.

    Returns ``file_id, carry..., row, col, text, number``.  Row 0 is a status
    marker per file: ``number`` 1 when readable, else 0 with the reason in
    ``text``.  Rows from 1 are the non-empty cells (1-based row and col);
    numeric cells (dates included, as serial days) fill ``number`` and text
    cells fill ``text``.  Carried columns must be strings.
    """
    schema = "file_id bigint, " + "".join(f"{k} string, " for k in carry) + "row int, col int, text string, number double"
    # Spread files over tasks by id (a fixed count, so adaptive execution keeps
    # the decode parallel); the cells come out clustered by file.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("file_id", *carry, "content").repartition(tasks, "file_id")
    return spread.mapInArrow(_decode_batches(tuple(carry)), schema)


def _decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            (file,) = batch.slice(i, 1).to_pylist()
            try:
                cells = read_first_sheet(file["content"])
            except WorkbookError:
                continue
            rows: list[list[Cell]] = []
            size = 0
            for _, row in groupby(cells, itemgetter(0)):
                rows.append(list(row))
                size += len(rows[-1])
                if size >= BATCH_CELLS:
                    yield _row_batch(file, rows)
                    rows, size = [], 0
            if rows:
                yield _row_batch(file, rows)


def _row_batch(file: dict, rows: list[list[Cell]]) -> pa.RecordBatch:
    _, col, text, number = zip(*chain.from_iterable(rows), strict=True)
    parts = [pa.array(col, pa.int32()), pa.array(text, pa.string()), pa.array(number, pa.float64())]
    ends = pa.array(accumulate(map(len, rows), initial=0), pa.int32())
    columns = {
        "file_id": pa.array([file["file_id"]] * len(rows), pa.int64()),
        "panel_id": pa.array([file["panel_id"]] * len(rows), pa.string()),
        "row": pa.array([row[0][0] for row in rows], pa.int32()),
        "cells": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(parts, ["col", "text", "number"])),
    }
    return pa.RecordBatch.from_pydict(columns)


def decode_rows(files: DataFrame) -> DataFrame:
    """``file_id, panel_id, row, cells``: the rows of each readable file's first sheet.

    ``cells`` lists ``col, text, number`` of the non-empty cells, as :func:`decode_workbooks`
    has them.  A table with a row per date has far fewer rows than cells to sort and shuffle.
    """
    schema = "file_id bigint, panel_id string, row int, cells array<struct<col:int,text:string,number:double>>"
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file_id", "panel_id", "content").repartition(tasks, "file_id").mapInArrow(_decode_rows, schema)


def cells_of(decoded: DataFrame) -> DataFrame:
    """The cell rows of :func:`decode_workbooks` output."""
    return decoded.where(F.col("row") > 0)


def status_of(decoded: DataFrame) -> DataFrame:
    """``file_id, carry..., readable, reason`` from :func:`decode_workbooks` output."""
    carry = [c for c in decoded.columns if c not in ("file_id", "row", "col", "text", "number")]
    return decoded.where(F.col("row") == 0).select(
        "file_id", *carry, (F.col("number") == 1).alias("readable"), F.col("text").alias("reason")
    )


def cell_label_text(text: F.Column, number: F.Column) -> F.Column:
    """A cell as header text: the text, or the number as written."""
    as_written = F.when(
        number == F.floor(number), number.cast("long").cast("string")
    ).otherwise(number.cast("string"))
    return F.coalesce(text, as_written)
