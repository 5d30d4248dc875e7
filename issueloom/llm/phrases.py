"""Find phrases whose words occur together more often than apart.

Each word starts one window: the word and the up to three that follow it in the same piece of text,
padded with nulls. Only these longest windows are counted. A phrase of fewer words is the beginning of
some of them, so a ROLLUP over the window's columns sums the counts of all shorter phrases.

Most windows are rare. Two passes first count runs of two and of three words by hashes, and windows
end where such a run is too rare to be part of a phrase. The frequent runs travel to the tasks as bit
filters of fixed size; a run that they let through by mistake costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved
from .textbatch import GRAM_WEIGHTS, Words, mixed, text_slices

LONGEST = 4
MIN_COUNT = 30
#: A phrase is dropped if a longer one accounts for this percentage of it.
COVERED_PERCENT = 80
PHRASES_PER_LANG = 2000
RANKED_PARTS = 64
#: Lengths of the runs that are counted first.
FILTERED = (2, 3)
#: Bits of each filter of frequent runs, which is sent to all tasks (16 MB).
FILTER_BITS = 1 << 27
#: Bytes of text whose windows are counted together before they go to Spark.
COUNTED_BYTES = 1 << 20

#: Characters that end a piece of text; no phrase crosses them.
PIECE_ENDS = ".,;:!?\n\x0b\f\r"
_ENDS_PIECE = np.isin(np.arange(256), [ord(x) for x in PIECE_ENDS])
_AS_SPACE = np.where(_ENDS_PIECE, 32, np.arange(256)).astype(np.uint8)
_AS_SPACE[65:91] += 32  # A-Z as a-z

WINDOW_COLUMNS = [f"w{i + 1}" for i in range(LONGEST)]


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places later, 0 at the end."""
    return np.append(values[by:], np.zeros(by, values.dtype))[: len(values)]


class PieceWords:
    """The words of a slice of texts, in lower case, and how many follow each in its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        words = Words(_AS_SPACE[data], offsets)
        self.data, self.starts, self.ends = words.data, words.starts, words.ends
        self.hashes, self.lang = words.hashes(), langs[words.text]
        ended = np.cumsum(_ENDS_PIECE[data])[words.starts] if len(data) else words.starts
        piece = np.cumsum(np.append(False, (np.diff(ended) > 0) | (np.diff(words.text) > 0)))[: len(self.starts)]
        last = np.searchsorted(piece, piece, side="right") - 1
        self.following = last - np.arange(len(piece))

    def runs(self, length: int, langs: np.ndarray) -> np.ndarray:
        """A hash of the ``length`` words from every word on and of their language; of no use where fewer
        follow in the piece."""
        total = langs[self.lang] * GRAM_WEIGHTS[0]
        for i in range(length):
            total += _shifted(self.hashes, i) * GRAM_WEIGHTS[i + 1]
        return mixed(total)

    def longest_windows(self, langs: np.ndarray, filters: dict[int, np.ndarray]) -> np.ndarray:
        """How many words the window from each word on has: up to ``LONGEST``, and no run that a filter,
        by the length of its runs, knows to be rare."""
        longest = np.minimum(self.following + 1, LONGEST)
        for length, bits in filters.items():
            place = self.runs(length, langs) % np.uint64(FILTER_BITS)
            frequent = (bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 > 0
            unbroken, runs = np.ones(len(place), bool), np.zeros(len(place), np.int64)
            for i in range(LONGEST - length + 1):
                unbroken &= _shifted(frequent, i)
                runs += unbroken
            longest = np.minimum(longest, length - 1 + runs)
        return longest

    def text(self, words: np.ndarray, present: np.ndarray) -> pa.Array:
        """The given words as strings; null where not ``present``."""
        starts = self.starts[words]
        lengths = np.where(present, self.ends[words] - starts, 0)
        offsets = np.append(0, np.cumsum(lengths))
        places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        valid = np.packbits(present, bitorder="little").tobytes()
        return pa.Array.from_buffers(pa.string(), len(words), [pa.py_buffer(valid), pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                                                pa.py_buffer(self.data[places].tobytes())])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, PieceWords]]:
    """Words of large slices of text, with the names of the languages that they number."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        numbers = langs.indices.to_numpy()
        for at, data, offsets in text_slices(batch["text"], COUNTED_BYTES):
            yield langs.dictionary, PieceWords(data, offsets, numbers[at: at + len(offsets) - 1])


def _lang_hashes(names: pa.Array) -> np.ndarray:
    """A number for each language, the same in all tasks. Two may share one: only the filter uses it."""
    return np.array([int.from_bytes(x.encode()[:8], "little") + len(x) for x in names.to_pylist()] or [0], np.uint64)


def frequent_runs(texts: DataFrame, length: int, filters: Broadcast[dict[int, np.ndarray]], min_count: int) -> np.ndarray:
    """The bit filter of all runs of ``length`` words that occur ``min_count`` times in a language.
    ``filters`` are those of shorter runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words in _pieces(batches):
            langs = _lang_hashes(names)
            runs, counts = np.unique(words.runs(length, langs)[words.longest_windows(langs, filters.value) >= length], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], ["run", "n"])

    bit = F.pmod("run", F.lit(FILTER_BITS))
    frequent = texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    words = (frequent.groupBy(F.shiftright(bit, 5).alias("place"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(run & 31 AS INT))")).alias("bits")).toArrow())  # at most FILTER_BITS / 32 rows
    found = np.zeros(FILTER_BITS // 32, np.uint32)
    found[words["place"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return found


def count_phrases(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, words, phrase, f) for all phrases of up to ``LONGEST`` words that occur ``min_count`` times
    in ``texts`` (lang, text), and one row with 0 words for each language, which counts all its words."""
    context = texts.sparkSession.sparkContext
    filters = context.broadcast({})
    for length in FILTERED:
        filters = context.broadcast(filters.value | {length: frequent_runs(texts, length, filters, min_count)})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words in _pieces(batches):
            longest, n = words.longest_windows(_lang_hashes(names), filters.value), len(words.hashes)
            name = mixed(words.hashes + words.lang.astype(np.uint64))
            for i in range(1, LONGEST):
                name = np.where(longest > i, mixed(name * GRAM_WEIGHTS[0] + _shifted(words.hashes, i)), name)
            _, first, counts = np.unique(name, return_index=True, return_counts=True)
            columns = [words.text(np.minimum(first + i, n - 1), longest[first] > i) for i in range(LONGEST)]
            yield pa.RecordBatch.from_arrays([names.take(pa.array(words.lang[first])), *columns, pa.array(counts)], ["lang", *WINDOW_COLUMNS, "n"])

    words_kept = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    counted = (texts.mapInArrow(windows, f"lang string, {', '.join(f'{x} string' for x in WINDOW_COLUMNS)}, n long")
               .groupBy("lang", *WINDOW_COLUMNS).agg(F.sum("n").alias("n"))
               .rollup("lang", *WINDOW_COLUMNS).agg(F.sum("n").alias("f"), words_kept.alias("words")))
    # a window with fewer words than a level keeps is counted by the levels above
    whole = F.size(F.array_compact(F.array(*WINDOW_COLUMNS))) == F.col("words")
    return (counted.where(whole & ((F.col("words") == 0) | (F.col("f") >= min_count)))
            .select("lang", "words", F.concat_ws(" ", *WINDOW_COLUMNS).alias("phrase"), "f"))


def find_collocations(documents: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """All phrases of two words and more in ``documents`` (lang, text) that hold together, with their scores.

    Words are compared with A-Z in lower case. A phrase occurs ``a`` times; cut in two, its parts occur
    ``l`` and ``r`` times, and the score is 2,000,000 a / (l + r), rounded down, for the cut where that is
    lowest. Phrases inside a longer one that accounts for ``covered_percent`` of them are left out. ``n``
    counts the words of the language. Documents without a language count as ``und``; null and empty
    texts have no words, repeated rows count repeatedly, and other columns are ignored."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = saved(count_phrases(texts, min_count))
    phrases = counted.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def part(first, length):
        return F.array_join(F.slice("parts", first, length), " ")

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "words", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    known = counted.where("words > 0")
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = (phrases.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
             .groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("f").alias("longer")))
    covered = F.expr(f"CAST(longer AS DECIMAL(19, 0)) * 100 >= CAST(a AS DECIMAL(19, 0)) * {covered_percent}")
    totals = counted.where("words = 0").select("lang", F.col("f").alias("n"))
    return (weakest.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).join(totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def strongest_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language among all landed documents."""
    found = find_collocations(read_table(spark, tables_dir, "documents", ["lang", "text"]))
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    # a language's phrases are ranked in parts first, so that no task gets all of them
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= PHRASES_PER_LANG)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= PHRASES_PER_LANG)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
