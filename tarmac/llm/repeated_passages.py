"""Removes passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a 50-byte string that also starts in a document with a smaller
id. Comparing every 50-byte string of a corpus would multiply its size, so strings are
first grouped by anchors:

1. The anchor of a 50-byte string is its 16-byte substring with the least hash. Equal
   strings have equal anchors, and neighbouring strings mostly share one, so a text has an
   anchor for every 17 bytes or so. The stretch of text around an anchor is hashed as a whole.
2. Stretches meet by anchor. An equal stretch in an earlier document settles all its strings
   at once. An anchor in one document only settles them too.
3. Where an anchor stands in different stretches, equal strings share at least 17 bytes on one
   side of it. A byte of those sides' hashes rules out most stretches that have no more than
   the anchor in common; the strings of the others are compared one by one.

Tasks send each other packed arrays, one row for each bucket of anchors. Of equal
stretches in a batch only the earliest document's leaves the task, so a passage that a
third of all documents share costs one entry for each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrow_text import as_text, buffer_of, owners_of, ranges, rolling_hashes, sliced
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_table

LENGTH, ANCHOR = 50, 16
#: Bytes of text for each bucket of anchors; their number grows with the corpus.
BUCKET_BYTES = 16 << 20
#: A task hashes this much text at a time; it needs some 60 bytes of memory for each byte.
TASK_BYTES = 4 << 20
#: What tasks send for a stretch, and for a single string.
STRETCH = {"content": np.uint64, "doc": np.int64, "start": np.int32, "anchor": np.uint32, "size": np.uint8,
           "inner": np.uint8, "left": np.uint8, "right": np.uint8}
STRING = {"content": np.uint64, "doc": np.int64, "start": np.int32}
#: A string of 50 bytes reaches this far beyond its anchor on one side at least.
SIDE = (LENGTH - ANCHOR) // 2
MARKS = "doc_id long, exact boolean, starts binary, sizes binary"


def stretches(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The text, and what STRETCH lists, of the stretch around each anchor."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), {}
    hashes = rolling_hashes(data, ANCHOR)
    places = np.uint64((1 << int(len(data)).bit_length()) - 1)
    least, span, width = hashes & ~places | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    sizes = np.diff(edges)
    inside = ranges(edges[:-1], np.maximum(sizes - LENGTH + 1, 0))
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - LENGTH + 1, 0))
    anchor = (least[inside] & places).astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0))[:len(anchor)])
    size = np.diff(np.append(first, len(anchor))) + LENGTH - 1
    text, start, anchor = text[first], inside[first], anchor[first]
    content, top = rolling_hashes(data, size, start), np.uint64(56)
    left, right = content >> top, content >> top  # a side that the text cuts short matches none on purpose
    whole = np.flatnonzero(anchor - SIDE >= edges[text])
    left[whole] = rolling_hashes(data, np.full(len(whole), SIDE), anchor[whole] - SIDE) >> top
    whole = np.flatnonzero(anchor + ANCHOR + SIDE <= edges[text + 1])
    right[whole] = rolling_hashes(data, np.full(len(whole), SIDE), anchor[whole] + ANCHOR) >> top
    return text, {"content": content, "start": start - edges[text], "anchor": hashes[anchor], "size": size,
                  "inner": anchor - start, "left": left, "right": right}


def strings_of(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which stretch each 50-byte string is from, its hash, and its place in the stretch."""
    count = size - LENGTH + 1
    at = ranges(start, count)
    owner = np.repeat(np.arange(len(start)), count)
    return owner, rolling_hashes(data, np.full(len(at), LENGTH), at), at - start[owner]


def _packed(buckets: int, kinds: dict, meet: np.ndarray, values: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each bucket of the keys ``meet``.

    Entries that an earlier document of the batch settles need to meet nobody: they get the
    content 0 and are spread by document.
    """
    settled = _least(values["content"], values["doc"]) < values["doc"]
    bucket = np.where(settled, values["doc"] % buckets, (meet % np.uint64(buckets)).astype(np.int64))
    values["content"] = np.where(settled, np.uint64(0), values["content"] | np.uint64(1))
    order = np.lexsort((values["doc"], bucket))
    numbers, first = np.unique(bucket[order], return_index=True)
    cuts = np.append(first, len(order))
    arrays = [pa.array(numbers, pa.int64())]
    for name, kind in kinds.items():
        raw = values[name][order].astype(kind)
        offsets = pa.py_buffer((cuts * raw.itemsize).astype(np.int32))
        arrays.append(pa.Array.from_buffers(pa.binary(), len(numbers), [None, offsets, pa.py_buffer(raw)]))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *kinds])


def _schema(kinds: dict) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in kinds)])


def _marks(doc: np.ndarray, start: np.ndarray, size: np.ndarray, exact: bool) -> pa.Table:
    order = np.argsort(doc, kind="stable")
    numbers, first = np.unique(doc[order], return_index=True)
    cuts = np.append(first, len(order))
    arrays = [pa.array(numbers, pa.int64()), pa.array(np.full(len(numbers), exact))]
    for values in (start, size):
        raw = values[order].astype(np.int32)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(numbers), [
            None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(raw)]))
    return pa.table(arrays, names=["doc_id", "exact", "starts", "sizes"])


def _least(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each entry the least document among those with its key."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(keys)])
    least = np.zeros(len(keys), np.int64)
    if len(first):
        least[order] = np.repeat(np.minimum.reduceat(doc[order], first), np.diff(np.append(first, len(keys))))
    return least


def _unpacked(table: pa.Table, kinds: dict) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()]


def _settled(content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    settled = content == 0
    at = np.flatnonzero(~settled)
    settled[at] = _least(content[at], doc[at]) < doc[at]
    return settled


def _meet_stretches(table: pa.Table) -> pa.Table:
    """Marks of one bucket: settled stretches, and (not exact) those whose strings must be compared."""
    content, doc, start, anchor, size, inner, left, right = _unpacked(table, STRETCH)
    settled = _settled(content, doc)
    at = np.flatnonzero(~settled)

    def shared(side: np.ndarray) -> np.ndarray:
        """Open entries whose anchor and side another document has in a different stretch."""
        keys, found = anchor[at].astype(np.uint64) << np.uint64(8) | side[at], np.zeros(len(doc), bool)
        found[at] = _least(keys, doc[at]) < -_least(keys, -doc[at])
        return found

    start, size, inner = start.astype(np.int64), size.astype(np.int64), inner.astype(np.int64)
    by_left, by_right = shared(left), shared(right)
    # Strings that reach far enough to the left start early, those that reach far enough to the right start late.
    low = np.where(by_left, 0, np.maximum(inner + ANCHOR + SIDE - LENGTH, 0))
    high = np.where(by_right, size, np.minimum(inner - SIDE + LENGTH, size))
    opened = (by_left | by_right) & (high - low >= LENGTH)
    return pa.concat_tables([_marks(doc[settled], start[settled], size[settled], True),
                             _marks(doc[opened], (start + low)[opened], (high - low)[opened], False)])


def _meet_strings(table: pa.Table) -> pa.Table:
    content, doc, start = _unpacked(table, STRING)
    settled = _settled(content, doc)
    return _marks(doc[settled], start[settled], np.full(int(settled.sum()), LENGTH), True)


def _buckets(texts: DataFrame) -> int:
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(32, total // BUCKET_BYTES)


def _joined(texts: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Texts with all their marks in one row."""
    one = marks.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("starts").alias("starts"), F.collect_list("sizes").alias("sizes"))
    return texts.join(one, texts["doc_id"].eqNullSafe(F.col("_doc")), how).drop("_doc")


def _spans(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(parts or ()), np.int32).astype(np.int64) for parts in column.to_pylist()]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Packed places of all stretches and strings that an earlier document holds, by document."""
    texts = docs.select("doc_id", "text")
    buckets, folder = _buckets(texts), new_work_dir(docs.sparkSession, "passages")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", TASK_BYTES):
            text, found = stretches(*buffer_of(as_text(batch.column("text"))))
            if len(text):
                found["doc"] = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
                # The bucket takes the low bits of an anchor's hash, so the entry keeps the high ones.
                meet, found["anchor"] = found["anchor"], found["anchor"] >> np.uint64(32)
                yield _packed(buckets, STRETCH, meet, found)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", TASK_BYTES):
            data, edges = buffer_of(as_text(batch.column("text")))
            starts, sizes = _spans(batch.column("starts")), _spans(batch.column("sizes"))
            doc = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            start = np.concatenate(starts)
            owner, content, inner = strings_of(data, start + edges[doc], np.concatenate(sizes))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[doc]
            yield _packed(buckets, STRING, content >> np.uint64(8), {
                "content": content, "doc": ids[owner], "start": start[owner] + inner})

    (texts.mapInArrow(anchors, _schema(STRETCH)).groupBy("bucket").applyInArrow(_meet_stretches, MARKS)
     .write.parquet(f"{folder}/stretches"))
    first = docs.sparkSession.read.parquet(f"{folder}/stretches")
    second = (_joined(texts, first.where("not exact"), "inner").mapInArrow(strings, _schema(STRING))
              .groupBy("bucket").applyInArrow(_meet_strings, MARKS))
    return first.where("exact").union(second)


def remove_repeated_passages(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document.

    ``n_spans`` counts the maximal runs removed; the digest is that of the remaining bytes,
    which ``with_text`` returns as ``kept`` as well (binary: a cut may split a character).
    Null and short texts lose nothing.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", TASK_BYTES):
            data, edges = buffer_of(as_text(batch.column("text")))
            starts, sizes = _spans(batch.column("starts")), _spans(batch.column("sizes"))
            doc = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            at = np.concatenate(starts) + edges[doc]
            change = np.bincount(at, minlength=len(data) + 1) - np.bincount(
                at + np.concatenate(sizes), minlength=len(data) + 1)
            gone = np.cumsum(change)[:len(data)] > 0
            begins = gone & ~np.append(False, gone[:-1])
            begins[edges[:-1][np.diff(edges) > 0]] = gone[edges[:-1][np.diff(edges) > 0]]
            owner = owners_of(edges)
            removed, runs = (np.bincount(owner[m], minlength=len(starts)) for m in (gone, begins))
            left, cuts = data[~gone], np.append(0, np.cumsum(np.diff(edges) - removed)).tolist()
            texts = [left[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            columns = {"doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(edges)), "n_removed": pa.array(removed),
                       "n_spans": pa.array(runs), "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts])}
            if with_text:
                columns["kept"] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return _joined(docs.select("doc_id", "text"), repeated_spans(docs), "left").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when passages of earlier documents are removed."""
    return remove_repeated_passages(read_table(spark, root, "documents"))
