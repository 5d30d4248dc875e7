"""Remove passages that an earlier document already has, byte by byte.

A byte goes if it lies in a 50-byte string that also starts in a document with a smaller doc_id. The
table is too large for one suffix array, so it is cut into shards that need nothing from each other.
Every 50-byte string is named by the smallest hash of its 20-byte grams. Equal strings have equal
names, and neighbouring strings mostly share one, so a shard gets short stretches of text that hold
all strings of its names. Only names that several documents have are sent at all. Each shard sorts
its suffixes by prefix doubling, and common prefixes show which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import step_settings, written
from .suffixarray import permuted_common_prefixes, suffix_array
from .textbatch import EXACT, IN_LINE, STEP, mixed, text_parts, text_slices

WINDOW = 50
GRAM = 20
#: The names that several documents have are sent to every task as a filter of at most this many bits
#: (32 MB), or so many that one in ``BITS_PER_NAME`` is set. Names that only seem to be among them cost
#: time, never a result.
FILTER_BITS = 28
BITS_PER_NAME = 32
#: Bytes of text in one suffix array, which then stays in the processor's cache.
SHARD_BYTES = 256 << 10
#: UTF-8 never has these bytes; they stand for 0 and for the end of a stretch.
ZERO, STRETCH_END = 0xC0, 0xC1
BYTE_VALUES = np.where(EXACT > 0, EXACT, IN_LINE)
BYTE_VALUES[10] = np.uint64(0x5851F42D4C957F2D)


def named_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, end, name) of the stretches of a slice: runs of neighbouring ``WINDOW``-byte
    strings with one name. A stretch ends with its last string, so stretches overlap."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return tuple(np.empty(0, x) for x in (np.int64, np.int64, np.int64, np.uint64))
    hashes, lengths = {1: BYTE_VALUES[data]}, 1
    while lengths * 2 <= GRAM:  # a gram's hash from those of its halves
        half = hashes[lengths]
        hashes[lengths * 2] = half[:-lengths] * _power(lengths) + half[lengths:]
        lengths *= 2
    grams = hashes[lengths]
    rest = GRAM - lengths  # 4, which is a power of two as well
    grams = mixed(grams[: len(data) - GRAM + 1] * _power(rest) + hashes[rest][lengths: lengths + len(data) - GRAM + 1])
    count, width = WINDOW - GRAM + 1, 1
    least = grams
    while width * 2 <= count:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    names = np.minimum(least[:n], least[count - width: count - width + n])
    cut = np.ones(n, bool)
    np.not_equal(names[1:], names[:-1], out=cut[1:])
    # strings that begin near the end of a text run into the next one, and are left out
    edges = np.concatenate([offsets[:-1], np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1])])
    cut[edges[edges < n]] = True
    first = np.flatnonzero(cut)
    end = np.append(first[1:], n) + WINDOW - 1
    text = np.searchsorted(offsets, first, side="right") - 1
    inside = first + WINDOW <= offsets[text + 1]
    return text[inside], first[inside], end[inside], names[first[inside]]


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(STEP), n, 1 << 64))


def shared_names(documents: DataFrame) -> np.ndarray:
    """A filter, one bit for each hash value, of the names that more than one document has.

    The value is a name's last bits. The first ones are mostly 0, as a name is the smallest of many hashes."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            found = [(names, text + at) for at, data, offsets in text_slices(batch["text"])
                     for text, _, _, names in [named_stretches(data, offsets)]]
            if not found:
                continue
            names, text = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(names)
            names, text = names[order], text[order]
            first = np.flatnonzero(np.diff(names, prepend=~names[:1]))
            several = np.minimum.reduceat(text, first) != np.maximum.reduceat(text, first) if len(first) else first > 0
            yield pa.RecordBatch.from_arrays([pa.array(names[first].view(np.int64)), pa.array(several)], ["name", "several"])

    # Spark puts value v at bit (v - 1) % 32768 of bucket 1 + (v - 1) / 32768
    bits = F.col("name").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    found = (documents.select("text").mapInArrow(name, "name long, several boolean")
             .groupBy("name").agg(F.count("*").alias("parts"), F.max("several").alias("several")).where("several OR parts > 1")
             .groupBy(F.bitmap_bucket_number(bits).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bits)).alias("bits")))
    with step_settings(documents.sparkSession):
        found = found.toPandas()
    whole = np.zeros(((1 << FILTER_BITS) // 32768, 4096), np.uint8)
    for bucket, part in zip(found["bucket"], found["bits"], strict=True):
        whole[bucket - 1] = np.frombuffer(part, np.uint8)
    whole = whole.reshape(-1)
    while len(whole) > 1 and int(np.bitwise_count(whole).sum(dtype=np.int64)) * BITS_PER_NAME < 8 * len(whole):
        whole = whole[: len(whole) // 2] | whole[len(whole) // 2:]
    return whole


def _is_shared(names: np.ndarray, shared: np.ndarray) -> np.ndarray:
    bits = (names & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64) % (8 * len(shared))
    return (shared[bits // 8] >> (bits % 8).astype(np.uint8)) & 1 == 1


def shared_runs(stretches: list[bytes], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """(stretch, at, strings, owner) of the runs of neighbouring ``WINDOW``-byte strings of a stretch that
    have the same smallest owner, where a document below the stretch's largest one (``high``) is that
    owner. ``low`` has the smallest owner of each whole stretch."""
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    text = np.frombuffer(bytes([STRETCH_END]).join(stretches) + b"\0", np.uint8).copy()
    text[:-1][text[:-1] == 0] = ZERO
    suffixes = suffix_array(text)
    first = permuted_common_prefixes(text, suffixes)[suffixes] < WINDOW
    first[0] = True
    first = np.flatnonzero(first)
    least = np.minimum.reduceat(np.repeat(low, sizes + 1)[suffixes], first)
    by_start = np.empty(len(text), np.int64)
    by_start[suffixes] = np.repeat(least, np.diff(first, append=len(text)))
    # the strings of all stretches, one after another
    strings = sizes - WINDOW + 1
    begins = np.cumsum(strings) - strings
    stretch = np.repeat(np.arange(len(sizes)), strings)
    owners = by_start[np.arange(len(stretch)) + stretch * WINDOW]
    cut = np.ones(len(owners), bool)
    cut[1:] = owners[1:] != owners[:-1]
    cut[begins] = True
    runs = np.flatnonzero(cut)
    lengths = np.diff(runs, append=len(owners))
    below = owners[runs] < high[stretch[runs]]
    runs, lengths = runs[below], lengths[below]
    return stretch[runs], runs - begins[stretch[runs]], lengths, owners[runs]


def find_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, version, repeats) for the rows of ``documents`` (doc_id, version, text) that have
    bytes to remove. ``repeats`` lists byte ranges, which may overlap."""
    shared = shared_names(documents)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def stretches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """(row, begin, name, bytes) of the stretches with shared names, for one slice of texts after another."""
        for at, data, offsets in text_slices(batch["text"]):
            found = named_stretches(data, offsets)
            chosen = np.flatnonzero(_is_shared(found[3], shared))
            text, start, end, names = (x[chosen] for x in found)
            whole = data.tobytes()
            yield text + at, start - offsets[text], names.view(np.int64), [whole[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each different stretch of a part once, with the smallest and largest doc_id."""
        for batch in text_parts(batches):
            ids, found = batch["doc_id"].to_numpy(), {}
            parts = [(np.array([found.setdefault(text, len(found)) for text in texts], np.int64), ids[row], names)
                     for row, _, names, texts in stretches(batch)]
            which, owners, names = (np.concatenate(x) for x in zip(*parts, strict=True))
            low, high, name = np.full(len(found), 2**63 - 1), np.full(len(found), -2**63), np.empty(len(found), np.int64)
            np.minimum.at(low, which, owners)
            np.maximum.at(high, which, owners)
            name[which] = names
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(name), pa.array(list(found), pa.binary())],
                                             ["low", "high", "name", "stretch"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where each stretch stands."""
        for batch in text_parts(batches):
            parts = [(row, begin, _digests(texts)) for row, begin, _, texts in stretches(batch)]
            row, begin, digest = (np.concatenate(x) for x in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), batch["version"].take(pa.array(row)),
                                              pa.array(begin), pa.array(digest)], ["doc_id", "version", "begin", "digest"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per stretch, the runs of strings that a document below its largest doc_id has."""
        held: dict[bytes, tuple[int, int]] = {}
        size, last = 0, None
        for batch in batches:
            for low, high, name, text in zip(*(batch[x].to_pylist() for x in ("low", "high", "name", "stretch")), strict=True):
                if size >= SHARD_BYTES and name != last:
                    yield _owned_runs(held)
                    held, size = {}, 0
                a, b = held.get(text, (low, high))
                size += 0 if text in held else len(text) + 1
                held[text], last = (min(a, low), max(b, high)), name
        if held:
            yield _owned_runs(held)

    sent = (documents.select("doc_id", "text").mapInArrow(send, "low long, high long, name long, stretch binary")
            .repartition(parts, "name").sortWithinPartitions("name"))
    # the stretches are the largest shuffle, which is gone before the next begins
    owned = written(sent.mapInArrow(compare, "digest long, at int, strings int, owner long"))
    placed = documents.mapInArrow(place, "doc_id long, version long, begin long, digest long")
    begin = (F.col("begin") + F.col("at")).cast("int")
    return written(placed.join(owned, "digest").where("owner < doc_id")
                   .groupBy("doc_id", "version")
                   .agg(F.collect_list(F.struct(begin.alias("a"), (begin + F.col("strings") + (WINDOW - 1)).alias("b"))).alias("repeats")))


def _digests(texts: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(x) for x in texts], np.uint64).view(np.int64)


def _owned_runs(held: dict[bytes, tuple[int, int]]) -> pa.RecordBatch:
    texts = list(held)
    low, high = np.array(list(held.values()), np.int64).T
    stretch, *runs = shared_runs(texts, low, high)
    digests = _digests([texts[i] for i in stretch.tolist()])
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip((digests, *runs), (pa.int64(), pa.int32(), pa.int32(), pa.int64()), strict=True)],
                                      ["digest", "at", "strings", "owner"])


def cut_repeats(text: str | None, repeats: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes that remain of ``text``, how many went, and in how many runs."""
    data, kept, at, spans = (text or "").encode(), [], 0, 0
    for a, b in sorted((x["a"], x["b"]) for x in repeats) if repeats is not None else []:
        if a > at or not spans:
            kept.append(data[at:a])
            spans += 1
        at = max(at, b)
    rest = b"".join([*kept, data[at:]])
    return rest, len(data) - len(rest), spans


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut out of every row of ``documents`` (doc_id, text) the bytes that a smaller doc_id has.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes; characters may be cut).
    Strings are judged on the texts as given. A null text counts as empty. Rows with the same doc_id
    don't remove each other's text; rows without one come after all others."""
    last = F.lit(2**63 - 1)
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"),
                            F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeats in columns:
            rows = [(len(t.encode()), *cut_repeats(t, r)) for t, r in zip(texts, repeats, strict=True)]
            yield pd.DataFrame(rows, columns=["n_bytes", "kept", "n_removed", "n_spans"])

    kind = "n_bytes long, kept binary, n_removed long, n_spans long"
    return (rows.join(find_repeats(rows), ["doc_id", "version"], "left")
            .select(F.when(F.col("doc_id") != last, F.col("doc_id")).alias("doc_id"), F.pandas_udf(cut, kind)("text", "repeats").alias("cut"))
            .select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landed document adds to those before it, by byte counts and a digest of the rest."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
