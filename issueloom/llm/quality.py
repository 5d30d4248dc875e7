"""Keep documents whose text reads like the ones that people rated well.

Two kinds of rules decide. Fixed ones refuse very short texts and texts that repeat themselves. A
logistic regression over hashed word and character n-grams, fitted on rated documents, gives every
other text a calibrated probability of being good, which is held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .textbatch import EXACT, IN_LINE, Words, span_hashes, sums_between, text_slices

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: A text stays from this calibrated probability of being good.
MIN_GOOD = 0.1
#: Most rated documents that the regression is fitted on, spread evenly over all of them.
FIT_ROWS = 4096
BINS = 1 << 16
FIT_ROUNDS = 80
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Features are shares of a text's n-grams, far below 1; this brings their sums near 1.
GAIN = 20.0

SCORED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, good double, kept boolean")


def repeated_words(words: Words, hashes: np.ndarray, n: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words that lie in an ``n``-word run occurring twice or more in that text."""
    first, grams = words.grams(hashes, n)
    # a run's name also holds its text's number, so equal runs of two texts differ
    names = grams ^ (words.text[first].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    ordered = np.sort(names)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hit = first[np.isin(names, twice)] if len(twice) else first[:0]
    edge = np.zeros(len(hashes) + 1, np.int64)
    edge[hit] += 1
    edge[hit + n] -= 1
    return sums_between(np.cumsum(edge[:-1]) > 0, words.bounds)


def duplicate_lines(words: Words) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line of that text."""
    data, offsets = words.data, words.offsets
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets[:-1]] = True
    begins[np.flatnonzero(data == 10) + 1] = True
    starts = np.flatnonzero(begins[:-1])
    hashes = span_hashes(data, starts, IN_LINE)
    worded = np.diff(np.searchsorted(words.starts, np.append(starts, len(data)))) > 0
    text = np.searchsorted(offsets, starts, side="right") - 1
    names = (hashes ^ (text.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)))[worded]
    _, earliest = np.unique(names, return_index=True)
    later = np.ones(len(names), bool)
    later[earliest] = False
    return np.bincount(text[worded][later], minlength=len(offsets) - 1)


def feature_bins(words: Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For single words, word pairs and byte triples: the feature number of every n-gram, and
    where each text's n-grams begin and end."""
    mask = np.uint64(BINS - 1)
    first, pairs = words.grams(hashes, 2)
    data = words.data.astype(np.uint32)
    triples = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    triples = (triples * np.uint32(2654435761)) >> np.uint32(16)
    starts, ends = words.offsets[:-1], np.maximum(words.offsets[1:] - 2, words.offsets[:-1])
    bounds = np.searchsorted(first, words.bounds)
    return [
        ((hashes & mask).astype(np.int64), words.bounds[:-1], words.bounds[1:]),
        ((pairs & mask).astype(np.int64) + BINS, bounds[:-1], bounds[1:]),
        (triples.astype(np.int64) + 2 * BINS, np.minimum(starts, len(triples)), np.minimum(ends, len(triples))),
    ]


def _logits(words: Words, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum over kinds of n-gram of the mean weight of a text's n-grams."""
    out = np.zeros(len(words.counts))
    for bins, starts, ends in feature_bins(words, hashes):
        total = np.concatenate([[0.0], np.cumsum(weights[bins], dtype=np.float64)])
        out += GAIN * (total[ends] - total[starts]) / np.maximum(ends - starts, 1)
    return out


def fit_regression(texts: pa.Array, good: np.ndarray, held_out: np.ndarray) -> np.ndarray:
    """Weights of all features, then slope and offset of the calibration (Platt scaling), which is
    fitted on the ``held_out`` texts."""
    rows, columns, shares = [], [], []
    for at, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        for bins, starts, ends in feature_bins(words, words.hashes(EXACT)):
            sizes = ends - starts
            text = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            keys, counts = np.unique(text * (3 * BINS) + bins[inside], return_counts=True)
            text = keys // (3 * BINS)
            rows.append((text + at).astype(np.int32))
            columns.append((keys % (3 * BINS)).astype(np.int32))
            shares.append((GAIN * counts / sizes[text]).astype(np.float32))
    row, column, share = (np.concatenate(x) for x in (rows, columns, shares))
    fitted = ~held_out
    # both ratings weigh the same, however rare one is
    weight = np.where(good, 0.5 / max(1, (good & fitted).sum()), 0.5 / max(1, (~good & fitted).sum())) * fitted
    weights, slope, speed = np.zeros(3 * BINS), np.zeros(3 * BINS), np.zeros(3 * BINS)
    offset = 0.0
    for n in range(1, FIT_ROUNDS + 1):  # Adam over all rows
        z = np.bincount(row, weights[column] * share, minlength=len(good)) + offset
        miss = (1 / (1 + np.exp(-z)) - good) * weight
        gradient = np.bincount(column, miss[row] * share, minlength=3 * BINS) + 1e-6 * weights
        slope = 0.9 * slope + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        weights -= 0.1 * (slope / (1 - 0.9**n)) / (np.sqrt(speed / (1 - 0.99**n)) + 1e-8)
        offset -= miss.sum()
    z = np.bincount(row, weights[column] * share, minlength=len(good))[held_out]
    a, b, seen = 1.0, offset, good[held_out].astype(float)
    seen = (seen * seen.sum() + 1) / (np.where(seen > 0, seen.sum(), (1 - seen).sum()) + 2)
    for _ in range(50):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        v, miss = p * (1 - p), p - seen
        step = np.linalg.solve([[(v * z * z).sum() + 1e-3, (v * z).sum()], [(v * z).sum(), v.sum() + 1e-3]],
                               [(miss * z).sum() + 1e-3 * (a - 1), miss.sum()])
        a, b = a - float(np.clip(step[0], -1, 1)), b - float(np.clip(step[1], -2, 2))
    return np.concatenate([weights, [a, b]])


def fit_quality(documents: DataFrame, ratings: DataFrame, rows: int = FIT_ROWS) -> np.ndarray | None:
    """Fit the regression on at most ``rows`` rated documents; None if either rating is missing.

    ``ratings`` has doc_id and quality (1 good, 0 bad). The documents are chosen by a hash of their
    id, so all parts of the table are represented and a rerun chooses the same ones."""
    chosen = (ratings.where("quality IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    rated = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        good = rows["quality"].to_numpy() == 1
        held_out = np.arange(len(rows)) % 4 == 3
        if len(set(good[~held_out])) < 2 or len(set(good[held_out])) < 2:
            return pd.DataFrame({"weights": []})
        weights = fit_regression(pa.array(rows["text"], pa.string()), good, held_out)
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    found = rated.groupBy().applyInPandas(fit, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else None


def score_texts(weights: np.ndarray | None) -> Callable[[pa.Array], pa.Array]:
    """The function from a batch of texts to their measures and verdicts."""

    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in text_slices(texts):
            words = Words(data, offsets)
            hashes = words.hashes(EXACT)
            solid = words.solid & ((data & 0xC0) != 0x80)
            repeated = repeated_words(words, hashes)
            failed = (words.counts < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words.counts)
            good = np.ones(len(failed))
            if weights is not None:
                a, b = weights[-2:]
                good = 1 / (1 + np.exp(-np.clip(a * _logits(words, hashes, weights) + b, -30, 30)))
            parts.append([words.counts, sums_between(solid, offsets), sums_between(IS_SYMBOL[data], offsets),
                          duplicate_lines(words), repeated, failed, good, ~failed & (good >= MIN_GOOD)])
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [[]] * 8
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)],
                                          [x.split()[0] for x in SCORED.split(", ")])

    return score


def quality_of(text: Column, weights: np.ndarray | None) -> Column:
    """Measures and verdict of each text as a struct with the fields of ``SCORED``.

    A null or empty text has no words and fails. Without ``weights`` the fixed rules decide alone."""
    score = score_texts(weights)

    def scored(texts: pa.Array) -> pa.Array:
        return score(texts)

    return F.arrow_udf(scored, SCORED)(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its word, symbol and repetition counts, the probability that it is good, and
    whether it is kept. Every document has a row; null texts count as empty and are refused."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    weights = fit_quality(documents, read_table(spark, tables_dir, "labels"))
    return documents.select("doc_id", quality_of(F.col("text"), weights).alias("q")).select("doc_id", "q.*")


def keep_good(documents: DataFrame, ratings: DataFrame, rated: DataFrame | None = None) -> DataFrame:
    """``documents`` without those that the rules refuse; columns stay as they are. The rated texts
    are looked up in ``rated``, by default in ``documents``."""
    weights = fit_quality(documents if rated is None else rated, ratings)
    return documents.where(quality_of(F.col("text"), weights)["kept"])
