"""Find documents that share most of their word n-grams, exactly.

Candidates come from a pigeonhole argument. The hash range is cut into more segments than two linked
sets can differ in n-grams, so at least one segment is equal in both; documents with an equal segment
meet there. Candidates are compared by a prefix tree: the sets that one document is compared with
are in global n-gram order, so sets with the same beginning are neighbours and share its overlap, and
a beginning that misses too much ends the comparison for every set below it.

Equal sets count as one throughout, and each document is first compared with a single centre of its
neighbourhood. Documents that this leaves in different groups meet once more by the rarest of their
n-grams, so thousands of near copies cost little more than one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..sources.tables import read_table
from .components import connected_components
from .saved import without, written
from .textbatch import Words, mixed, text_parts, text_slices

#: Linked sets share a segment for every so many that they may differ in, and ``SPARE_SEGMENTS`` more.
#: That tells them from documents that only have some passages in common.
DIFFER_PER_SPARE = 8
SPARE_SEGMENTS = 3
#: Rounds in which groups grow by one comparison for each set, before all remaining pairs are compared.
JOINING_ROUNDS = 2
#: Sets and n-grams in a block, on average. A task compares two blocks, which it holds in memory.
SETS_PER_BLOCK = 256
GRAMS_PER_BLOCK = 1 << 20
#: Rows that a task hands back to Spark at a time.
ROWS_PER_BATCH = 1 << 16
#: Candidate documents whose numbers are broadcast; more are joined by a shuffle.
BROADCAST_CANDIDATES = 500_000


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word ``n``-grams as sorted hashes. A text with fewer words has one, its
    whole sequence; a text without words has none."""
    for _, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        hashes = words.hashes()
        first, grams = words.grams(hashes, n)
        bounds = np.searchsorted(first, words.bounds)
        for i, count in enumerate(words.counts):
            if count >= n:
                yield np.unique(grams[bounds[i]: bounds[i + 1]])
            else:
                short = hashes[words.bounds[i]: words.bounds[i + 1]]
                total = np.full(min(count, 1), count, np.uint64)
                for x in short:
                    total = mixed(total + x)
                yield total


def set_number(grams: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets have equal names."""
    return int(mixed(np.array([mixed(grams).sum() + np.uint64(len(grams))])).view(np.int64)[0])


def segment_names(grams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Names of a set's segments, and how many of them it must share with any linked set.

    Sets are classed by size. Two linked sets meet in the class of the larger one, so a set is also
    named for the next class if a linked set can be that large. Equal sets need no names."""
    size, names, needed = len(grams), [], len(grams) + 1
    upper = 1
    while True:
        if size <= upper:
            # two sets of this class differ in at most so many n-grams, and so in as many segments
            differ = 2 * upper * (100 - percent) // (100 + percent)
            segments = differ + 1 + differ // DIFFER_PER_SPARE + SPARE_SEGMENTS
            if differ and size:
                place = ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
                filled, starts = np.unique(place, return_index=True)
                sums = np.add.reduceat(mixed(grams), starts)
                shared = len(filled) - differ
                if shared <= 0:  # two linked sets may have only empty segments in common
                    empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), filled)
                    filled, sums = np.append(filled, empty), np.append(sums, np.zeros(len(empty), np.uint64))
                names.append(mixed(sums + mixed(filled + np.uint64(upper << 20))))
                needed = min(needed, max(1, shared))
            if size * 100 <= upper * percent:
                break
        upper = max(upper + 1, upper * 10000 // percent**2)
    return np.concatenate(names) if names else np.empty(0, np.uint64), needed


def name_segments(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """(segment, number, hub) for the segment names of all different sets in ``documents`` (text).

    Within a part of the texts the set with the smallest number is the hub of all that share a segment.
    Only hubs go on to meet the hubs of other parts, so a common segment sends one row from each."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            segments, numbers, seen = [np.empty(0, np.int64)], [np.empty(0, np.int64)], set()
            for grams in ngram_sets(batch["text"], n):
                number = set_number(grams)
                if number not in seen:
                    seen.add(number)
                    segments.append(segment_names(grams, percent)[0].view(np.int64))
                    numbers.append(np.full(len(segments[-1]), number))
            segment, number = np.concatenate(segments), np.concatenate(numbers)
            del segments, numbers
            order = np.lexsort([number, segment])
            segment, number = segment[order], number[order]
            del order
            first = np.diff(segment, prepend=segment[:1] - 1) != 0
            alone = first & np.append(first[1:], True)
            hub = number[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(number) else number
            rows = pa.RecordBatch.from_arrays([pa.array(segment), pa.array(number), pa.array(hub, mask=alone)], SEGMENT_COLUMNS)
            # Spark holds a whole batch in memory outside the heap
            yield from (rows.slice(i, ROWS_PER_BATCH) for i in range(0, len(rows), ROWS_PER_BATCH))

    return documents.select("text").mapInArrow(name, "segment long, number long, hub long")


SEGMENT_COLUMNS = ["segment", "number", "hub"]


def shared_segments(named: DataFrame) -> DataFrame:
    """(segment, number) for the segments that several sets have."""
    # what already has another hub needn't meet anything, and is spread evenly
    meeting = F.when(F.col("hub").isNull() | (F.col("hub") == F.col("number")), F.col("segment")).otherwise(F.col("number"))
    parts = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # segment, hub and first row of the group that the previous batch ended in
        for batch in batches:
            segment, number = (batch[x].to_numpy() for x in SEGMENT_COLUMNS[:2])
            hub, has_hub = batch["hub"].fill_null(0).to_numpy(), batch["hub"].is_valid().to_numpy(zero_copy_only=False)
            if last is not None:
                segment, number = np.append(last[0], segment), np.append(last[1], number)
                hub, has_hub = np.append(last[2], hub), np.append(last[3], has_hub)
            first = np.diff(segment, prepend=segment[:1] - 1) != 0
            starts = np.flatnonzero(first)
            group = np.cumsum(first) - 1
            least = number[starts][group]
            several = (np.maximum.reduceat(number, starts) != number[starts])[group]
            kept = several | has_hub
            hub = np.where(several, least, np.where(has_hub, hub, number))
            # the first row of the last group may still meet others in the next batch
            final = int(starts[-1])
            last = (segment[final:][:1], number[final:][:1], hub[final:][:1], kept[final:][:1].copy())
            kept[final] &= len(segment) - final > 1
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (segment, number, hub)], SEGMENT_COLUMNS)
        if last is not None and last[3][0]:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in last[:3]], SEGMENT_COLUMNS)

    return (named.repartition(parts, meeting).sortWithinPartitions("segment", "number")
            .mapInArrow(meet, "segment long, number long, hub long").select("segment", "number").distinct())


class PrefixTreeWalk:
    """Compares one set with others that come in order, as a walk through their prefix tree.

    The path from the root is the last set seen, with the overlap up to each of its n-grams. The next
    set goes on from where the two part. ``dead`` is the depth from which no set can be linked."""

    def __init__(self, grams: np.ndarray, percent: int):
        self.grams, self.percent = grams, percent
        self.path, self.overlaps, self.dead = grams[:0], np.zeros(1, np.int64), None

    def is_linked(self, other: np.ndarray) -> bool:
        both = min(len(self.path), len(other))
        parts = np.flatnonzero(self.path[:both] != other[:both])
        depth = int(parts[0]) if len(parts) else both
        if self.dead is not None and self.dead <= depth:
            return False
        rest = other[depth:]
        place = np.searchsorted(self.grams, rest)
        found = self.grams[np.minimum(place, len(self.grams) - 1)] == rest
        overlaps = self.overlaps[depth] + np.cumsum(found)
        self.path, self.overlaps = other, np.concatenate([self.overlaps[: depth + 1], overlaps])
        # what the other set has more, and what it has passed over, only grows along a path
        more = np.arange(depth + 1, len(other) + 1) - overlaps
        passed = place + found - overlaps
        size, p = len(self.grams), self.percent
        over = np.flatnonzero((more * p > size * (100 - p)) | (passed * 100 > size * (100 - p)))
        self.dead = depth + int(over[0]) + 1 if len(over) else None
        overlap = int(self.overlaps[-1])
        return self.dead is None and 100 * overlap >= p * (size + len(other) - overlap)


def linked_pairs(pairs: DataFrame, sizes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose sets are linked. ``sizes`` has number and size, ``sets`` has
    number and grams, which are big-endian so that Spark sorts them as the prefix tree does.

    Candidates of one set are mostly candidates of each other. So sets are put in blocks by their
    smallest candidate, a task compares two blocks, and a set is sent once for each such task instead
    of once for each pair."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    homes = written(both.groupBy(F.col("a").alias("number")).agg(F.least(F.min("a"), F.min("b")).alias("home")).join(sizes, "number"))
    needed = F.greatest(F.count("*") / SETS_PER_BLOCK, F.sum("size") / GRAMS_PER_BLOCK)
    split = homes.groupBy("home").agg(F.ceil(needed).alias("blocks"))
    blocks = written(homes.join(split, "home").select(
        "number", F.xxhash64("home", F.pmod(F.xxhash64("number"), "blocks")).alias("block")))
    placed = (pairs.join(blocks.select(F.col("number").alias("a"), F.col("block").alias("a_block")), "a")
              .join(blocks.select(F.col("number").alias("b"), F.col("block").alias("b_block")), "b"))
    placed = written(placed.select(F.least("a_block", "b_block").alias("x"), F.greatest("a_block", "b_block").alias("y"), "a", "b"))
    members = placed.select("x", "y", F.explode(F.array("a", "b")).alias("number")).distinct().join(sets, "number")
    rows = members.select("x", "y", F.col("number").alias("a"), F.lit(None).cast("long").alias("b"), "grams").unionByName(
        placed.withColumn("grams", F.lit(None).cast("binary")))
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sets, first, others = None, {}, None, []

        def linked() -> list[tuple[int, int]]:
            """The pairs of ``first``, compared in the order of the prefix tree."""
            if not others:
                return []
            tree = PrefixTreeWalk(sets[first][1], percent)
            return [(first, b) for _, b in sorted((sets[b][0], b) for b in others) if tree.is_linked(sets[b][1])]

        for batch in batches:
            found = []
            for x, y, a, b, grams in zip(*(batch[c].to_pylist() for c in ("x", "y", "a", "b", "grams")), strict=True):
                if (x, y) != task or a != first:
                    found += linked()
                    first, others = a, []
                if (x, y) != task:
                    task, sets = (x, y), {}
                if b is None:
                    sets[a] = (len(sets), np.frombuffer(grams, ">u8").astype(np.uint64))
                else:
                    others.append(b)
            yield pair_batch(found)
        yield pair_batch(linked())

    # a task's sets come first, in the order of the prefix tree, then its pairs
    return (rows.repartition(parts, "x", "y").sortWithinPartitions("x", "y", F.col("b").isNotNull(), "grams", "a")
            .mapInArrow(walk, "a long, b long"))


def pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def join_similar(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``documents`` (doc_id, text) by links of at least ``percent`` percent.

    Two documents are linked when their sets of distinct ``n``-word runs have that Jaccard similarity.
    A-Z is read as a-z. A text with fewer words has one n-gram, all its words; a null text or one
    without words has none and is linked with nothing.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to. Rows that
    share a doc_id are judged each by its own text."""
    return _grouped(documents, n, percent).select("doc_id", "n_shingles", F.coalesce("_least.doc_id", "doc_id").alias("component_id"))


def _grouped(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, _text (a hash of the text), n_shingles and _least of each row. ``_least`` has the doc_id
    and _text of the group's first row; rows without words have none."""
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    # a doc_id may be null or stand for several texts; null ones come last
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_text")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(set_number(x), len(x), segment_names(x, percent)[1]) for x in ngram_sets(batch["text"], n)]
            columns = [pa.array([x[i] for x in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["_text"], *columns], ["doc_id", "_text", "number", "size", "needed"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    numbered = written(documents.mapInArrow(number, f"doc_id {id_type}, _text long, number long, size long, needed long"))
    chosen = written(numbered.where("size > 0").groupBy("number").agg(
        F.min(row).alias("row"), F.first("needed").alias("needed"), F.first("size").alias("size")))

    shared = written(shared_segments(name_segments(documents, n, percent)))
    # the text that others were copied from has the segments that most of them have
    common = shared.groupBy("segment").agg(F.count("*").alias("sets"))
    enough = (shared.join(common, "segment").groupBy("number").agg(F.count("*").alias("shared"), F.sum("sets").alias("central"))
              .join(chosen, "number").where("shared >= needed").select("number", "needed", "central"))
    shared = written(shared.join(enough, "number"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            sets = [x.astype(">u8").tobytes() for x in ngram_sets(batch["text"], n)]
            yield pa.RecordBatch.from_arrays([batch["number"], pa.array(sets, pa.binary())], ["number", "grams"])

    def each_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            sets = list(ngram_sets(batch["text"], n))
            of = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
            rows = pa.RecordBatch.from_arrays([*(batch[c].take(of) for c in ("number", "group", "size")), pa.array(np.concatenate(sets).view(np.int64))],
                                              ["number", "group", "size", "gram"])
            yield from (rows.slice(i, ROWS_PER_BATCH) for i in range(0, len(rows), ROWS_PER_BATCH))

    def with_texts(sets: DataFrame) -> DataFrame:
        """``sets``, which have the columns of ``chosen``, with a text of each."""
        sets = sets.withColumns({"_id": F.col("row.doc_id"), "_hash": F.col("row._text")}).drop("row")
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
        return documents.join(broadcast_if_small(sets, BROADCAST_CANDIDATES), same)

    def linked(pairs: DataFrame) -> DataFrame:
        compared = pairs.select(F.explode(F.array("a", "b")).alias("number")).distinct()
        compared = written(chosen.join(compared, "number").select("row", "number", "size"))
        sets = with_texts(compared).select("number", "text").mapInArrow(grams, "number long, grams binary")
        return written(linked_pairs(pairs, compared.select("number", "size"), sets, percent))

    # first each set with the most central set of a segment, of those the one that it shares most segments with
    hubs = shared.groupBy("segment").agg(F.max(F.struct("central", "number"))["number"].alias("hub"))
    nearest = (shared.join(hubs, "segment").where("hub != number").groupBy("number", "hub").agg(F.count("*").alias("times"), F.min("needed").alias("needed"))
               .where("times >= needed").groupBy("number").agg(F.max(F.struct("times", "hub"))["hub"].alias("a")))
    links = linked(written(nearest.withColumnRenamed("number", "b")))
    # then with a member of the largest group that it meets, while that joins groups
    for _ in range(JOINING_ROUNDS):
        found = linked(_towards_largest(_undecided(shared, links)))
        if found.isEmpty():
            break
        links = links.unionByName(found)
    # and last with every set that it may be linked with and that is still in another group
    apart = written(chosen.join(_undecided(shared, links).select("number", "group").distinct(), "number").select("row", "number", "group", "size"))
    apart = with_texts(apart).select("number", "group", "size", "text").mapInArrow(each_gram, "number long, group long, size long, gram long")
    links = links.unionByName(linked(_still_apart(written(apart), percent)))
    groups = connected_components(links)

    numbered = numbered.join(groups.withColumnRenamed("node", "number"), "number", "left").select(
        "doc_id", "_text", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("component", "number")).alias("_group"))
    smallest = written(numbered.where("_group IS NOT NULL").groupBy("_group").agg(F.min(row).alias("_least")))
    return numbered.join(smallest, "_group", "left").select("doc_id", "_text", "n_shingles", "_least")


def _undecided(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``shared`` in segments whose sets are in several groups so far, with the ``group``
    of each, the ``largest`` group of the segment and the number of its ``members``."""
    groups = connected_components(links).withColumnRenamed("node", "number")
    rows = written(shared.join(groups, "number", "left").select("segment", "number", "needed", "central", F.coalesce("component", "number").alias("group")))
    largest = (rows.groupBy("segment", "group").agg(F.count("*").alias("sets")).groupBy("segment")
               .agg(F.max(F.struct("sets", "group"))["group"].alias("largest"), F.sum("sets").alias("members"), F.count("*").alias("groups")).where("groups > 1"))
    return written(rows.join(largest.drop("groups"), "segment"))


def _towards_largest(undecided: DataFrame) -> DataFrame:
    """One pair (a, b) for each set outside the largest group of its segments: the member of such a
    group that it shares most segments with, of the most central one for each segment."""
    members = undecided.where("group = largest").groupBy("segment").agg(F.max(F.struct("central", "number"))["number"].alias("a"))
    return written(undecided.where("group != largest").join(members, "segment")
                 .groupBy("number", "a").agg(F.count("*").alias("times"), F.min("needed").alias("needed")).where("times >= needed")
                 .groupBy(F.col("number").alias("b")).agg(F.max(F.struct("times", "a"))["a"].alias("a")))


def _still_apart(grams: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of different groups that may be linked. ``grams`` has a row (number, group, size,
    gram) for each n-gram of the sets.

    Two linked sets share so many n-grams that one of these is among the first few of both, in any order of
    all n-grams. Here those of a single group come first and then the rarest. They can't be shared or seldom
    are, so near copies of one text that have too many edits of their own never meet. How many are the first
    few depends on the other set's size: a set looks for smaller ones in each class of sizes.

    N-grams that most sets of a group have are joined only with the sets outside of that group."""
    meeting = grams.groupBy("gram").agg(F.count("*").alias("sets"), F.min("group").alias("least"), F.max("group").alias("most"))
    own = Window.partitionBy("number")
    # an n-gram's place in the order, after those that only the set's own group has
    places = (grams.join(meeting.where("least != most").select("gram", "sets"), "gram")
              .withColumn("place", F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "gram")))
              .select("number", "group", "size", "gram", "place"))
    size, place = F.col("size"), F.col("place")
    smallest = F.ceil(size * percent / 100)
    sought = F.array_distinct(F.transform(F.sequence(_size_class(smallest), size, _class_width(smallest)), _size_class))
    seeking = (places.where(place <= size - smallest + 1).select("*", F.lit(True).alias("seeks"), F.explode(sought).alias("class"))
               .where(place <= size - _least_overlap(size, F.greatest("class", smallest), percent) + 1))
    found = places.where(place <= size - _least_overlap(size, size, percent) + 1).select(
        "*", F.lit(False).alias("seeks"), _size_class(size).alias("class"))
    rows = written(seeking.unionByName(found))
    largest = (rows.groupBy("gram", "class", "group").agg(F.count("*").alias("sets")).groupBy("gram", "class")
               .agg(F.max(F.struct("sets", "group"))["group"].alias("largest"), F.count("*").alias("groups")).where("groups > 1"))
    rows = written(rows.join(largest.drop("groups"), ["gram", "class"]))
    outside = rows.where("group != largest").select(
        "gram", "class", (~F.col("seeks")).alias("seeks"), *[F.col(c).alias(f"x_{c}") for c in ("number", "group", "size", "place")])
    overlap = _least_overlap(F.col("x_size"), size, percent)
    # two sets outside the largest group are paired once, by the one that seeks
    return written(outside.join(rows, ["gram", "class", "seeks"])
                   .where("x_group != group AND (group = largest OR seeks) AND seeks = (struct(size, number) > struct(x_size, x_number))")
                   .where((F.col("x_place") <= F.col("x_size") - overlap + 1) & (place <= size - overlap + 1))
                   .select(F.least("x_number", "number").alias("a"), F.greatest("x_number", "number").alias("b")).distinct())


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """How many n-grams linked sets of these sizes share at least."""
    return F.ceil((a + b) * percent / (100 + percent))


def _class_width(size: Column) -> Column:
    """How many sizes are in one class with ``size``: one up to 127, and about a hundredth of larger ones."""
    return F.pow(F.lit(2), F.greatest(F.length(F.bin(size)) - 7, F.lit(0))).cast("long")


def _size_class(size: Column) -> Column:
    """The smallest size in the class of ``size``."""
    return size - size % _class_width(size)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed documents, grouped where 85 percent of their four-word runs agree."""
    return join_similar(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), n=4, percent=85)


def drop_similar(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document, the smallest doc_id, for each group of similar ones; columns
    stay as they are. Only rows with the same doc_id and text aren't told apart."""
    first = F.col("doc_id").eqNullSafe(F.col("_least.doc_id")) & (F.col("_text") == F.col("_least._text"))
    dropped = _grouped(documents, n, percent).where(F.col("_least").isNotNull() & ~first)
    return without(documents, dropped.select("doc_id", F.col("_text").alias("digest")), F.xxhash64("text"))
