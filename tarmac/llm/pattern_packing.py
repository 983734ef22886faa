"""Packing whole documents into few sequences, by patterns of lengths.

Documents of equal length can stand in for each other, so a packing is fully described by
patterns (which lengths share a sequence) and how often each is used. The plan is made on
the histogram of lengths, which never has more entries than a sequence has ids, however
many documents there are:

* every pattern of up to three documents that fills a sequence exactly is enumerated;
* non-negative least squares fits the patterns' repeat counts to the histogram, long
  documents weighing more, as they are harder to place later;
* the counts are rounded, and all documents that are left go, longest first, to the
  sequence with the least room that still holds them. Short documents take no part in the
  patterns; they are kept to fill the gaps at the end.

Every document then finds its place from its number among those of its length, so no
document is moved to be packed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.arrow_text import as_text, ranges, sliced
from tarmac.llm.word_tokens import WORD_TOKENIZER, word_tokenizer
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_table

LIMIT = 2048
END = 0
#: Documents shorter than this share of a sequence fill gaps instead of joining patterns.
FILLER_SHARE = 1 / 8
FIT_STEPS = 60


def exact_patterns(histogram: np.ndarray, limit: int) -> np.ndarray:
    """Rows of three lengths, shortest first and 0 for none, that add up to ``limit`` and occur in the histogram."""
    usable = np.append(True, (histogram[1:] > 0) & (np.arange(1, limit + 1) >= FILLER_SHARE * limit))
    short, middle = np.meshgrid(np.flatnonzero(usable[:limit // 3 + 1]), np.flatnonzero(usable[:limit // 2 + 1]))
    rows = np.stack([short, middle, limit - short - middle], -1).reshape(-1, 3)
    return rows[(rows[:, 0] <= rows[:, 1]) & (rows[:, 1] <= rows[:, 2]) & usable[rows[:, 2]]]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradients."""
    size = len(histogram)
    weight = (np.arange(size) / size) ** 2
    holders = np.bincount(patterns.ravel(), minlength=size)
    step = 1 / (weight * holders)[patterns].sum(1)
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        used = sum(np.bincount(column, ahead, minlength=size) for column in patterns.T)
        moved = np.maximum(0, ahead - step * (weight * (used - histogram))[patterns].sum(1))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, repeats, pace = moved + (pace - 1) / faster * (moved - repeats), moved, faster
    return repeats


def best_fit(histogram: np.ndarray, limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and their counts for all lengths left, longest first, each where the least room remains.

    Sequences with equal contents are handled together.
    """
    opened: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(limit + 1)]
    some = np.zeros(limit + 1, bool)

    def put(room: int, pattern: tuple[int, ...], count: int) -> None:
        opened[room].append((pattern, count))
        some[room] = True

    for length in range(limit, 0, -1):
        left = int(histogram[length])
        while left:
            room = length + int(np.argmax(some[length:]))
            if some[room]:
                pattern, count = opened[room].pop()
                some[room] = bool(opened[room])
                used = min(left, count)
                if used < count:
                    put(room, pattern, count - used)
                put(room - length, (*pattern, length), used)
                left -= used
            else:
                together = min(left, limit // length)
                put(limit - together * length, (length,) * together, left // together)
                left %= together
    return [entry for entries in opened for entry in entries]


def plan_patterns(histogram: np.ndarray, limit: int = LIMIT) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their counts that use up the histogram exactly; entry 0 is not used."""
    left, plan = histogram.astype(np.int64), []
    patterns = exact_patterns(left, limit)
    if len(patterns):
        # Rounding the running sum keeps the total for each longest length, however small the single counts are.
        patterns = patterns[np.lexsort((patterns[:, 1], -patterns[:, 2]))]
        counts = np.diff(np.floor(np.cumsum(fit_repeats(patterns, left)) + 0.5).astype(np.int64), prepend=0)
        for pattern, count in zip(patterns[counts > 0].tolist(), counts[counts > 0].tolist()):
            pattern = tuple(length for length in pattern if length)
            count = min(count, *(int(left[length]) // pattern.count(length) for length in pattern))
            if count > 0:
                left[list(set(pattern))] -= [count * pattern.count(length) for length in set(pattern)]
                plan.append((pattern, count))
    left[0] = 0
    return plan + best_fit(left, limit)


class Places(NamedTuple):
    """Where the documents of each length go: runs of places, ordered by length."""

    first: np.ndarray  # number of the run's first document among all, ordered by length
    sequence: np.ndarray  # sequence of that document; the next one's follows
    offset: np.ndarray
    shorter: np.ndarray  # number of documents under each length


def places_of(plan: list[tuple[tuple[int, ...], int]], limit: int = LIMIT) -> Places:
    sizes = np.array([len(pattern) for pattern, _ in plan], np.int64)
    counts = np.array([count for _, count in plan], np.int64)
    lengths = np.array([length for pattern, _ in plan for length in pattern], np.int64)
    ends = np.cumsum(lengths)
    heads = np.cumsum(sizes) - sizes
    offset = ends - lengths - np.repeat((ends - lengths)[heads], sizes)
    sequence, count = np.repeat(np.cumsum(counts) - counts, sizes), np.repeat(counts, sizes)
    order = np.argsort(lengths, kind="stable")
    first = np.cumsum(count[order]) - count[order]
    held = np.bincount(lengths, count, minlength=limit + 1).astype(np.int64)
    return Places(first, sequence[order], offset[order], np.cumsum(held) - held)


def pack_by_patterns(docs: DataFrame, tokenizer_file: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Pack every text, closed by an end id, into as few sequences of at most ``limit`` ids as the plan finds.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Only
    documents of more than ``limit`` ids are cut. A null or empty text is its end id alone;
    rows with a null or repeated doc_id are packed as they come; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
        task, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        for batch in sliced(batches, "text"):
            ids, edges = own.encode(as_text(batch.column("text")), END)
            pieces = -(-np.diff(edges) // limit)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = ranges(np.zeros(len(pieces), np.int64), pieces)
            start = edges[doc] + piece * limit
            length = np.minimum(limit, edges[doc + 1] - start)
            view = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            crc = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(start.tolist(), (start + length).tolist())]
            # The piece's number among those of its length in this task.
            order = np.argsort(length, kind="stable")
            number = np.empty(len(order), np.int64)
            found = np.bincount(length, minlength=limit + 1)
            number[order] = ranges(seen, found)
            seen += found
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * limit),
                 pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(doc), task), pa.int32()), pa.array(number)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    spark = docs.sparkSession
    folder = new_work_dir(spark, "patterns")
    docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    ).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(limit + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``limit`` rows
        histogram[row["length"]] = row["n"]
    places = spark.sparkContext.broadcast(places_of(plan_patterns(histogram, limit), limit))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset, shorter = places.value
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            number = number + shorter[length]
            run = np.searchsorted(first, number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[run] + number - first[run]), pa.array(offset[run])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def few_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents, packed into few sequences of at most 2048 ids."""
    return pack_by_patterns(read_table(spark, root, "documents"))
