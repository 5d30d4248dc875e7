"""Score texts with a hidden Markov model learnt from the corpus.

A latent state emits a class of words, the class emits one of its words. Words are classed by a hash,
so the model has a fixed size however many words the corpus has. Baum-Welch trains the states: each
task computes expected counts over its documents, Spark adds them up, and the sums give the next
model. Word counts are exact; those of the most frequent words are sent to every task, and the rare
words of each document are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved
from .textbatch import Words, sums_between, text_slices

STATES = 6
CLASS_BITS = 15
CLASSES = 1 << CLASS_BITS
TRAINING_ROUNDS = 6
#: Training cuts documents into sequences of this many tokens. Scoring doesn't.
TRAINING_TOKENS = 256
#: Words whose counts are sent to every task: 4 MB.
FREQUENT_WORDS = 1 << 18
PRIOR_TOKENS = 10
#: The token after the last word of every document.
END = np.uint64(1)
#: Expected counts are added up in this many blocks.
BLOCKS = 32


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z read as a-z, with ``END`` after each text, and each text's bounds."""
    words = Words(data, offsets)
    return np.insert(words.hashes(), words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def count_words(documents: DataFrame) -> DataFrame:
    """word (hash) and count over all ``documents`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [token_hashes(data, offsets)[0] for _, data, offsets in text_slices(batch["text"])]
            if hashes:
                words, counts = np.unique(np.concatenate(hashes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return documents.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class HiddenMarkov:
    """``start``: probability of each state at the first token; ``move``: of the next state, by
    state; ``emit``: of each class, by class and state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, class_share: np.ndarray, states: int = STATES) -> HiddenMarkov:
        """States that last long and differ a little from the corpus at random."""
        tilt = np.exp(np.random.RandomState(11).normal(size=(len(class_share), states)))
        emit = class_share[:, None] * tilt
        move = np.full((states, states), 0.05 / (states - 1))
        np.fill_diagonal(move, 0.95)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, class_share: np.ndarray) -> HiddenMarkov:
        """The most likely model for expected counts. What a class says about the state is smoothed
        by ``PRIOR_TOKENS`` tokens that say nothing, so rare words don't mislead."""
        emit = emit + PRIOR_TOKENS * emit.sum(0) / max(emit.sum(), 1)
        emit = emit * (class_share / emit.sum(1))[:, None]
        return cls((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(1, keepdims=True), emit / emit.sum(0))

    def expected_counts(self, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over texts of at most ``TRAINING_TOKENS`` tokens, by
        the scaled forward and backward recursions, all texts at once."""
        sizes = np.diff(bounds)
        steps, states = int(sizes.max()), len(self.start)
        inside = np.arange(steps)[:, None] < sizes
        places = np.minimum(bounds[:-1] + np.arange(steps)[:, None], len(classes) - 1)
        emitted = np.where(inside[..., None], self.emit.astype(np.float32)[classes[places]], np.float32(1))
        move = self.move.astype(np.float32)
        ahead = np.empty_like(emitted)
        scale = np.empty(emitted.shape[:2], np.float32)
        for t in range(steps):
            now = (self.start.astype(np.float32) if t == 0 else ahead[t - 1] @ move) * emitted[t]
            scale[t] = now.sum(1)
            ahead[t] = now / scale[t][:, None]
        back = np.ones_like(emitted[0])
        moves = np.zeros((states, states))
        for t in range(steps - 1, 0, -1):
            coming = emitted[t] * back / scale[t][:, None]
            moves += ahead[t - 1][inside[t]].T @ coming[inside[t]]
            ahead[t] *= back
            back = coming @ move.T
        ahead[0] *= back
        at = classes[places[inside]]
        weights = ahead[inside]
        emissions = np.stack([np.bincount(at, weights[:, k], minlength=len(self.emit)) for k in range(states)], 1)
        return ahead[0].sum(0), moves * self.move, emissions

    def log10_likelihood(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each text's classes, by the scaled forward recursion."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, longest = bounds[:-1][order], sizes[order]
        left = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), side="left")
        total = np.zeros(len(sizes))
        now = np.tile(self.start, (len(sizes), 1))
        for t, n in enumerate(left):
            now = (now[:n] @ self.move if t else now[:n]) * self.emit[classes[starts[:n] + t]]
            scale = now.sum(1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(sizes))
        out[order] = total
        return out


def train(encoded: DataFrame, class_share: np.ndarray, rounds: int = TRAINING_ROUNDS) -> HiddenMarkov:
    """Baum-Welch over all rows of ``encoded`` (classes)."""
    model = HiddenMarkov.initial(class_share)
    states = len(model.start)

    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states))]
            for batch in batches:
                for classes, bounds in _sequences(batch["classes"]):
                    for a, b in zip(sums, model.expected_counts(classes, bounds), strict=True):
                        a += b
            flat = np.concatenate([x.ravel() for x in sums]).astype(np.float32)
            parts = [x.tobytes() for x in np.array_split(flat, BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

        def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(np.frombuffer(x, np.float32).astype(np.float64) for batch in batches for x in batch["counts"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                             ["block", "counts"])

        # one batch at a time in both steps: a task's memory doesn't grow with its rows
        kind = "block int, counts binary"
        found = encoded.select("classes").mapInArrow(expect, kind).groupBy("block").applyInArrow(add, kind).collect()
        if not found:
            break
        flat = np.concatenate([np.frombuffer(x["counts"]) for x in sorted(found, key=lambda x: x["block"])])
        start, move, emit = np.split(flat, [states, states + states * states])
        model = HiddenMarkov.from_counts(start, move.reshape(states, states), emit.reshape(CLASSES, states), class_share)
    return model


def _sequences(column: pa.Array, texts: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The classes of all texts, cut every ``TRAINING_TOKENS`` tokens, ``texts`` pieces at a time
    and pieces of like length together."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64) // 2
    classes = np.frombuffer(data, np.uint16)
    sizes = np.diff(offsets)
    pieces = -(-sizes // TRAINING_TOKENS)
    starts = np.repeat(offsets[:-1] - TRAINING_TOKENS * (np.cumsum(pieces) - pieces), pieces) + TRAINING_TOKENS * np.arange(pieces.sum())
    ends = np.minimum(starts + TRAINING_TOKENS, np.repeat(offsets[1:], pieces))
    order = np.argsort(ends - starts, kind="stable")
    for at in range(0, len(order), texts):
        chosen = order[at: at + texts]
        length = (ends - starts)[chosen]
        bounds = np.concatenate([[0], np.cumsum(length)])
        inside = np.arange(bounds[-1]) + np.repeat(starts[chosen] - bounds[:-1], length)
        yield classes[inside], bounds


def score_documents(documents: DataFrame, held_out: str) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text), learning from those where the SQL condition
    ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word frequencies) and score (under the
    hidden Markov model). A null text counts as empty and has one token. Repeated rows are scored
    each. Without training documents nothing is known and both models are uniform."""
    documents = documents.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    counts = saved(count_words(documents.where("NOT held_out")))
    sums = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    by_class = F.col("word").bitwiseAND(CLASSES - 1)
    mass = np.zeros(CLASSES)
    seen = counts.groupBy(by_class.alias("class")).agg(F.sum(F.col("count") + 0.5).alias("mass")).toPandas()
    mass[seen["class"]] = seen["mass"]
    mass += 0.5  # for the words of each class that training hasn't seen
    top = counts.where(F.col("count") >= _least_frequent(counts)).toPandas().sort_values("word")
    frequent, frequent_log = top["word"].to_numpy(np.int64), np.log10(top["count"].to_numpy(np.float64) + 0.5)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch["text"]):
                hashes, bounds = token_hashes(data, offsets)
                words = hashes.view(np.int64)
                place = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
                known = frequent[place] == words if len(frequent) else np.zeros(len(words), bool)
                logs = sums_between(np.where(known, frequent_log[place], 0.0) if len(frequent) else np.zeros(len(words)), bounds)
                rare_bounds = np.concatenate([[0], np.cumsum(sums_between(~known, bounds))])
                part = batch.slice(at, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(np.diff(bounds)), pa.array(sums_between(known, bounds)), pa.array(logs),
                     pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((2 * bounds).astype(np.int32)),
                                                                    pa.py_buffer((hashes & np.uint64(CLASSES - 1)).astype(np.uint16))]),
                     pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()), pa.array(words[~known]))],
                    ["doc_id", "held_out", "n_tokens", "known", "logs", "classes", "rare"])

    kind = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, known long, logs double"
    encoded = saved(documents.select("doc_id", "held_out", "text").mapInArrow(encode, f"{kind}, classes binary, rare array<long>")
                    .withColumn("_row", F.monotonically_increasing_id()))
    model = train(encoded.where("NOT held_out"), mass / mass.sum())
    # a word's probability within its class is (count + 0.5) / mass; the mass is counted here
    scorer = HiddenMarkov(model.start, model.move, model.emit / mass[:, None])

    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            bounds = np.concatenate([[0], np.cumsum([len(x) // 2 for x in texts])]).astype(np.int64)
            yield pd.Series(scorer.log10_likelihood(np.frombuffer(b"".join(texts), np.uint16), bounds))

    log_count = F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    rare = (encoded.select("_row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("_row").agg(F.sum(log_count).alias("rare_logs"), F.count("count").alias("rare_known")))
    scored = encoded.select("_row", "doc_id", "held_out", "n_tokens", "known", "logs",
                            F.pandas_udf(score, "double")("classes").alias("forward"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(sums["n"])).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(sums["n"] + 0.5 * (sums["v"] + 1)))).alias("base_score"),
        (logs + F.col("forward")).alias("score"))


def _least_frequent(counts: DataFrame) -> int:
    """The smallest count that at most ``FREQUENT_WORDS`` words reach."""
    sizes = counts.groupBy(F.least("count", F.lit(100_000)).alias("count")).agg(F.count("*").alias("words")).toPandas()
    sizes = sizes.sort_values("count", ascending=False)
    reached = sizes["count"][sizes["words"].cumsum() <= FREQUENT_WORDS]
    return int(reached.min()) if len(reached) else 2**62


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all landed documents. A fifth of them, chosen by a checksum of the id, is held out
    of training, to show how well the model does on new text."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return score_documents(documents, "crc32(CAST(doc_id AS STRING)) % 5 = 1")
