"""Uploaded CSV sheets held as bytes in a table: parsed into header and records.

The dialect is the one the sheets are written in: UTF-8 (a leading byte-order mark dropped,
invalid bytes read as U+FFFD), comma separated, and a field that starts with a double quote is
quoted: it runs to a lone quote, two quotes stand for one, and commas and line breaks inside are
data (CRLF or CR inside becomes LF). Records end at CRLF, LF or CR outside quotes; the last one
needs none. Blank lines are skipped.

Each sheet is one value, so it is parsed inside one task; sheets are spread over tasks by
``mapInArrow`` and the records come out as rows, a few thousand at a time. What else is known of a
sheet, such as its name, goes through the parser with it. The tokenizer is a single regular
expression applied field by field.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RECORD_FIELDS = [
    T.StructField("record_no", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
]
# Records of a sheet that are handed back to Spark at a time.
RECORDS_PER_BATCH = 4096

FACTS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.IntegerType()),
    T.StructField("short_records", T.IntegerType()),
    T.StructField("bom", T.BooleanType()),
    T.StructField("line_ending", T.StringType()),
])


def _sheet_parser(unify_breaks: bool = True):
    """Build the parser as a closure so that it travels to the workers by value. ``unify_breaks`` makes
    every line break inside a quoted cell an LF."""
    import re

    # A quoted field (with any text up to the delimiter after its closing quote), a quoted field
    # that never closes (it runs to the end of the data), or a bare field; then its delimiter.
    field_rx = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"(?!")([^,\r\n]*)|"([^"]*(?:""[^"]*)*)\Z|([^,\r\n]*))(,|\r\n|\n|\r|\Z)')

    def parse(content: bytes) -> tuple[list[list[str]], set[str], bool]:
        """(records, record terminators seen outside quotes, starts with a byte-order mark)."""
        bom = content.startswith(b"\xef\xbb\xbf")
        text = content.decode("utf-8", errors="replace")
        if bom:
            text = text[1:]
        records: list[list[str]] = []
        endings: set[str] = set()
        record: list[str] = []
        blank = True
        pos, n = 0, len(text)
        while pos < n:
            m = field_rx.match(text, pos)
            quoted, tail, open_quoted, bare, delim = m.groups()
            if quoted is not None or open_quoted is not None:
                inner = quoted if quoted is not None else open_quoted
                value = inner.replace('""', '"')
                if unify_breaks:
                    value = value.replace("\r\n", "\n").replace("\r", "\n")
                value += tail or ""
                blank = False
            else:
                value = bare
                if bare:
                    blank = False
            record.append(value)
            pos = m.end()
            if delim == ",":
                blank = False
                if pos == n:
                    record.append("")
                    records.append(record)
                continue
            if delim:
                endings.add(delim)
            if not blank:
                records.append(record)
            record, blank = [], True
        return records, endings, bom

    return parse


def _records_fn(known: list[str], unify_breaks: bool):
    parse = _sheet_parser(unify_breaks)
    texts = pa.list_(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content in enumerate(batch["content"]):
                records = parse(content.as_py())[0] if content.is_valid else []
                for at in range(0, len(records), RECORDS_PER_BATCH):
                    cells = records[at: at + RECORDS_PER_BATCH]
                    same = pa.array([row] * len(cells))
                    yield pa.RecordBatch.from_arrays(
                        [*[batch[name].take(same) for name in known], pa.array(range(at, at + len(cells)), pa.int32()),
                         pa.array([records[0]] * len(cells), texts), pa.array(cells, texts)], [*known, "record_no", "header", "cells"])

    return run


def _facts_fn():
    parse = _sheet_parser()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_id, content in zip(batch["file_id"], batch["content"]):
                data = bytes(content) if content is not None else b""
                records, endings, bom = parse(data)
                header = records[0] if records else []
                body = records[1:]
                if not endings:
                    ending = "none"
                elif endings == {"\r\n"}:
                    ending = "CRLF"
                elif endings == {"\n"}:
                    ending = "LF"
                else:
                    ending = "mixed"
                rows.append((int(file_id), header, len(body), sum(len(r) < len(header) for r in body), bom, ending))
            yield pd.DataFrame(rows, columns=[f.name for f in FACTS_SCHEMA.fields])

    return run


def sheet_records(sheets: DataFrame, unify_breaks: bool = True) -> DataFrame:
    """Every record of every sheet: the columns of ``sheets`` other than its ``content``, then
    ``record_no``, ``header`` and ``cells``. Record 0 is the header itself, data records are numbered
    from 1. Zero-byte sheets give no rows. ``unify_breaks`` makes every line break in a cell an LF."""
    known = [f for f in sheets.schema.fields if f.name != "content"]
    return sheets.mapInArrow(_records_fn([f.name for f in known], unify_breaks), T.StructType([*known, *RECORD_FIELDS]))


def sheet_facts(sheets: DataFrame) -> DataFrame:
    """One row per sheet: header (empty for a zero-byte file), data records, records shorter than
    the header, byte-order mark, and the line ending used outside quotes."""
    return sheets.select("file_id", "content").mapInPandas(_facts_fn(), FACTS_SCHEMA)
