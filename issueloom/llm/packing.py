"""Pack documents into training sequences so that neighbours in a sequence are alike.

Each document is a hashed vector of its byte pairs, projected to three dimensions. Its place on a
Hilbert curve through that space orders the table: a range sort puts similar documents next to each
other, and each task packs its stretch of the curve into sequences. Documents that have a position in training
are ordered so only within coarse stages of it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .textbatch import text_slices
from .tokens import CachedTokenizer

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
DIMENSIONS = 3
#: Cells along each dimension: 2**CELL_BITS.
CELL_BITS = 10
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
#: Stages of training. Repeats of a document lie more than a fifth of training apart, so in different ones.
STAGES = 16
#: Texts tokenized at a time.
ENCODED_ROWS = 256

_DIRECTIONS = np.random.RandomState(7).normal(size=(DIMENSIONS, 1 << 16)).astype(np.float32)


def hilbert_keys(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """Place on the Hilbert curve of each column of ``cells`` (one row per dimension), by
    Skilling's transform: undo the rotation of each level, then Gray-decode."""
    x = cells.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turns = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turns ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turns
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def curve_place(text: Column) -> Column:
    """Where each text lies on the curve. Null and empty texts lie at the centre of the space."""

    def place(texts: pa.Array) -> pa.Array:
        keys = [np.empty(0, np.int64)]
        for _, data, offsets in text_slices(texts):
            bins = data.astype(np.uint16)
            bins[:-1] = bins[:-1] << np.uint16(8) | bins[1:]
            # the last byte of a text forms no pair
            counts = np.maximum(np.diff(offsets) - 1, 0)
            filled = np.flatnonzero(counts)
            bounds = np.stack([offsets[:-1][filled], offsets[1:][filled] - 1], 1).ravel()
            spread = np.zeros((DIMENSIONS, len(counts)))
            for total, row in zip(spread, _DIRECTIONS, strict=True):
                if len(filled):
                    total[filled] = np.add.reduceat(row[bins], bounds)[::2] / counts[filled]
            cells = np.clip((spread * 2 + 0.5) * (1 << CELL_BITS), 0, (1 << CELL_BITS) - 1)
            keys.append(hilbert_keys(cells))
        return pa.array(np.concatenate(keys), pa.int64())

    return F.arrow_udf(place, "long")(text)


class Packer:
    """Lays documents end to end and cuts them into sequences.

    The pieces of the open sequence are held back until it is full. The last tokens of a task don't
    fill one; they are cut into sequences of powers of two, which need no padding."""

    def __init__(self, first_id: int, tokens: int = SEQUENCE_TOKENS):
        self.next_id, self.tokens = first_id, tokens
        self.open: list[tuple[int, int, bytes, int]] = []
        self.room = tokens
        self.rows: list[tuple[int, ...]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        """``ids`` holds 4 bytes for each token."""
        total, start = len(ids) // 4, 0
        while start < total:
            end = min(total, start + self.room)
            self.open.append((doc_id, start, ids[4 * start: 4 * end], total))
            self.room -= end - start
            start = end
            if not self.room:
                self._close()

    def _close(self) -> None:
        offset = 0
        for doc_id, start, ids, total in self.open:
            self.rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1
        self.open, self.room = [], self.tokens

    def finish(self) -> None:
        left, rest = self.open, self.tokens - self.room
        while rest:
            size = 1 << (rest.bit_length() - 1)
            rest -= size
            self.open = []
            while size:
                doc_id, start, ids, total = left[0]
                part = ids[: 4 * size]
                self.open.append((doc_id, start, part, total))
                size -= len(part) // 4
                left[0] = (doc_id, start + len(part) // 4, ids[len(part):], total)
                if len(part) == len(ids):
                    left = left[1:]
            self._close()


def pack_documents(documents: DataFrame, tokenizer_path: str, position: str | None = None) -> DataFrame:
    """Pack all ``documents`` (doc_id, text) into sequences of ``SEQUENCE_TOKENS`` tokens.

    Returns one row per piece of a document: where it starts in the document's ids and how long it
    is, a checksum of its ids, the document's tokens in all, its sequence and its offset there. A
    document is its ids and ``SEPARATOR_ID``; a null text counts as empty. Repeated rows are packed
    as often as they come. Each task leaves at most one sequence's tokens in shorter sequences.

    ``position`` names a column with each row's place in training, between 0 and 1. Sequences are then
    numbered by stage of training, and similar documents are neighbours within a stage."""
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stage = {"_stage": F.floor(F.col(position) * STAGES)} if position else {}
    order = [*stage, "_place", "doc_id"]
    ordered = (documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *[x.alias(c) for c, x in stage.items()])
               .withColumn("_place", curve_place(F.col("text")))
               .repartitionByRange(n, *order).sortWithinPartitions(*order)
               .select("doc_id", "text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId() << 40)
        separator = SEPARATOR_ID.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_ROWS):
                part = batch.slice(at, ENCODED_ROWS)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"].to_pylist()), strict=True):
                    packer.add(doc_id, ids + separator)
            yield _rows(packer)
        packer.finish()
        yield _rows(packer)

    return ordered.mapInArrow(pack, PIECES)


def _rows(packer: Packer) -> pa.RecordBatch:
    names = [x.split()[0] for x in PIECES.split(", ")]
    columns = list(zip(*packer.rows, strict=True)) or [[]] * len(names)
    packer.rows = []
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)


_tokenizers: dict[str, CachedTokenizer] = {}


def _tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for each Python worker, which runs many tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = CachedTokenizer(path)
    return _tokenizers[path]


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All landed documents in training sequences. ``tokenizer_dir`` holds byte_bpe_50k.tiktoken and
    defaults to the environment's TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), path)
