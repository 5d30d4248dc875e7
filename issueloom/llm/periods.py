"""Find stretches of a text that repeat with a fixed period, and take the repetitions out.

Periods are handled by octave: all periods from one power of two up to the next. Every text is cut
into overlapping tiles whose length fits the octave, and each tile is solved on its own. At regular
boundaries inside a tile, the Z-function tells for every period of the octave how far the words from
there on equal the words one period later, and the same backwards. What a tile finds is an interval
of one period; intervals of one text and period are shuffled together and stitched where they touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .textbatch import EXACT, STEP, Words, mixed, text_slices

#: Fewest words of a run.
MIN_WORDS = 12
#: Words of a text that make one tile for all short periods; longer periods get tiles of
#: ``TILE_PERIODS`` periods.
TILE_WORDS = 4096
TILE_PERIODS = 8
#: Words that are solved together, in tiles of one or more texts.
SOLVED_WORDS = 1 << 16

TILES = "doc_id long, text_key long, low int, high int, first long, total long, words binary"
INTERVALS = "doc_id long, text_key long, period long, start long, stop long"
RUNS = "doc_id long, runs array<struct<start:long,period:long,length:long>>, text string"


def tile_plan(words: int, min_words: int = MIN_WORDS, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """(lowest octave, highest octave, first word, end) of the tiles of a text with ``words`` words."""
    octave = 0
    while 2 << octave <= words:
        top = octave
        while 2 << top <= words and (words <= tile_words or TILE_PERIODS << top <= tile_words):
            top += 1
        top = max(top, octave + 1)
        size = max(tile_words, TILE_PERIODS << (top - 1))
        # a tile starts early enough to hold what the one before it may miss at its end
        before, after = max(2 << (top - 1), min_words), 2 << (top - 1)
        for at in range(0, words, size):
            yield octave, top - 1, max(0, at - before), min(words, at + size + after)
            if at + size + after >= words:
                break
        octave = top


def _block_names(names: np.ndarray, octave: int) -> np.ndarray:
    """Names of blocks of ``2 << octave`` words from those of half the length."""
    later = np.zeros_like(names)
    later[:-1 << octave] = names[1 << octave:]
    return mixed(names * STEP + later)


@lru_cache(maxsize=8)
def _smallest_factor(limit: int) -> np.ndarray:
    factor = np.arange(limit)
    for n in range(int(limit**0.5) + 1, 1, -1):
        factor[n * n:: n] = np.minimum(factor[n * n:: n], n)
    return factor


class Tiles:
    """Tiles laid end to end, with names of all their blocks of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        self.start, self.end = np.repeat(bounds[:-1], lengths), np.repeat(bounds[1:], lengths)
        self.names = [words]

    def blocks(self, octave: int) -> np.ndarray:
        while len(self.names) <= octave:
            self.names.append(_block_names(self.names[-1], len(self.names) - 1))
        return self.names[octave]

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` on equal those from ``b`` on."""
        same, octaves = np.ones(len(a), bool), np.frexp(length)[1] - 1
        for octave in np.unique(octaves):
            i = np.flatnonzero(octaves == octave)
            names, rest = self.blocks(octave), length[i] - (1 << octave)
            same[i] = (names[a[i]] == names[b[i]]) & (names[a[i] + rest] == names[b[i] + rest])
        return same

    def boundary_matches(self, octave: int, active: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(period, start, stop) of the intervals whose words equal those one period later, for all
        periods of ``octave`` that are no multiple of a shorter one. ``active`` marks words of the tiles
        to look at. Each interval that is long enough for a run holds a boundary and the block after it."""
        low = 1 << octave
        period = min(max((min_words + 1) // 2, low), 2 * low - 1)
        shortest = max(min_words - period, period)
        level = ((shortest + 1) // 2).bit_length() - 1
        block = step = 1 << level
        names = self.blocks(level)
        at = np.arange(0, len(names), step)
        at = at[active[at]]
        if not len(at):
            return at, at, at
        padded = np.append(names, np.zeros(2 * low, np.uint64))
        following = np.lib.stride_tricks.sliding_window_view(padded, low)[at + low]
        row, period = np.nonzero(following == names[at][:, None])
        at, period = at[row], period + low
        inside = at + period + block <= self.end[at]
        at, period = at[inside], period[inside]

        # neighbouring boundaries that match with one period belong to one interval
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (np.diff(period) != 0) | (np.diff(at) != step) | (self.end[at[1:]] != self.end[at[:-1]])
        start, stop, period = at[new[:-1]], at[new[1:]] + block, period[new[:-1]]

        factor, rest, primitive = _smallest_factor(2 * low), period.copy(), np.ones(len(period), bool)
        while (rest > 1).any():
            i = np.flatnonzero(rest > 1)
            prime = factor[rest[i]]
            shift = period[i] // prime
            primitive[i] &= ~self.equal(start[i], start[i] + shift, period[i] - shift)
            rest[i] //= prime
        start, stop, period = start[primitive], stop[primitive], period[primitive]

        for k in range(level, -1, -1):
            names, size = self.blocks(k), 1 << k
            ahead = np.flatnonzero(stop + period + size <= self.end[start])
            ahead = ahead[names[stop[ahead]] == names[stop[ahead] + period[ahead]]]
            stop[ahead] += size
            back = np.flatnonzero(start - size >= self.start[start])
            back = back[names[start[back] - size] == names[start[back] - size + period[back]]]
            start[back] -= size
        return period, start, stop


def _make_tiles(min_words: int, tile_words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x.split()[0], {"int": pa.int32(), "binary": pa.binary()}.get(x.split()[1], pa.int64())) for x in TILES.split(", ")])
        for batch in batches:
            ids, keys = batch["doc_id"].to_pylist(), batch["text_key"].to_pylist()
            for at, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets)
                hashes, rows = words.hashes(EXACT), []
                for i in np.flatnonzero(words.counts >= min_words):
                    n, base = int(words.counts[i]), words.bounds[i]
                    rows += [(ids[at + i], keys[at + i], low, high, first, n, hashes[base + first: base + end].tobytes())
                             for low, high, first, end in tile_plan(n, min_words, tile_words)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return make


def _solve_tiles(min_words: int):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch[name].to_numpy(zero_copy_only=False) for name in ("low", "high", "first", "total")}
            tiles = batch["words"]
            ends = np.append(0, np.cumsum(pc.binary_length(tiles).to_numpy().astype(np.int64) // 8))
            at = 0
            while at < len(tiles):
                last = max(at + 1, int(np.searchsorted(ends, ends[at] + SOLVED_WORDS, side="right")) - 1)
                words = np.frombuffer(b"".join(tiles.slice(at, last - at).to_pylist()), np.uint64)
                bounds = ends[at: last + 1] - ends[at]
                part = {name: x[at: last] for name, x in column.items()}
                tile, found = _intervals(words, bounds, part, min_words)
                if len(tile):
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(tile + at)), batch["text_key"].take(pa.array(tile + at)), *[pa.array(x) for x in found]],
                        [x.split()[0] for x in INTERVALS.split(", ")])
                at = last

    return solve


def _intervals(words: np.ndarray, bounds: np.ndarray, tiles: dict[str, np.ndarray], min_words: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Tile, and period, start and stop within the text, of all intervals that are or may become runs."""
    solver, lengths, found = Tiles(words, bounds), np.diff(bounds), []
    number = np.repeat(np.arange(len(lengths)), lengths)
    for octave in range(int(tiles["high"].max()) + 1):
        active = (tiles["low"] <= octave) & (tiles["high"] >= octave) & (lengths >= 2 << octave)
        if active.any():
            found.append(solver.boundary_matches(octave, active[number], min_words))
    if not found:
        return np.empty(0, np.int64), [np.empty(0, np.int64)] * 3
    period, start, stop = (np.concatenate(x) for x in zip(*found, strict=True))
    tile = number[start]
    first = tiles["first"][tile]
    # an interval that a tile cuts off goes on in the next one
    cut = ((start == bounds[tile]) & (first > 0)) | ((stop + period == bounds[tile + 1]) & (first + lengths[tile] < tiles["total"][tile]))
    keep = cut | (stop - start >= np.maximum(min_words - period, period))
    shift = (first - bounds[tile])[keep]
    return tile[keep], [period[keep], start[keep] + shift, stop[keep] + shift]


def find_runs(documents: DataFrame, min_words: int = MIN_WORDS, tile_words: int = TILE_WORDS) -> DataFrame:
    """(doc_id, text_key, runs) for every text of ``documents`` (doc_id, text_key, text) with a run.

    A run is a longest stretch of at least ``min_words`` words in which every word equals the one
    ``period`` words later, for the smallest such period, and which holds at least two periods."""
    intervals = documents.mapInArrow(_make_tiles(min_words, tile_words), TILES).mapInArrow(_solve_tiles(min_words), INTERVALS)
    ordered = Window.partitionBy("doc_id", "text_key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (intervals.withColumn("_new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
                .withColumn("_part", F.sum("_new").over(ordered))
                .groupBy("doc_id", "text_key", "period", "_part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    length = F.col("stop") - F.col("start") + F.col("period")
    return (stitched.withColumn("length", length).where(F.col("length") >= F.greatest(F.lit(min_words), 2 * F.col("period")))
            .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            words = (text.as_py() or "").encode().split()
            if runs.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                start, period, length = (runs.values.field(x).to_numpy() for x in ("start", "period", "length"))
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["runs"], pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS, tile_words: int = TILE_WORDS) -> DataFrame:
    """Every text of ``documents`` (doc_id, text) with its runs, by start and period, and without their
    repetitions: of each run only the first period stays, unless another run's repetitions cover it.

    Words are split at white space and joined by one space. A null text has no words, and a text
    without runs has an empty list. Rows are told apart by doc_id and text, so repeated and null ids
    are allowed; other columns are ignored."""
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    runs = find_runs(keyed, min_words, tile_words).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "runs")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    found = keyed.join(runs, same, "left").select("doc_id", "text", "runs").mapInArrow(_collapse, RUNS)
    return found.withColumn("runs", F.coalesce("runs", F.array().cast("array<struct<start:long,period:long,length:long>>")))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row per text with its number of runs, its longest run and digests of all runs and of the
    collapsed text. Of equally long runs the first counts, then the one with the smaller period."""
    listed = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    ranked = F.transform("runs", lambda x: F.struct((-x["length"]).alias("less"), x["start"].alias("start"), x["period"].alias("period")))
    return (collapsed.withColumn("longest", F.array_min(ranked))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
                    F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
