"""Packing by lexical retrieval: related documents share a training sequence.

BM25 weighs terms by the document frequencies and the mean length of all documents. The
documents are put in the order of their most telling terms and cut into shards of bounded
size, so related documents meet wherever they lie in the input; the documents of a term
that has too many for one shard are told apart by their next terms. Each shard has an
inverted index over its documents' tokens. A window starts with a seed
document and is filled with the seed's nearest unused neighbours; a document that
does not fit is cut, and its rest starts the next window. Every window but a shard's
last is full. The last one is dealt out over sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrow_text import IS_SPACE, as_text, binary_pieces, buffer_of, coded, ranges, sliced
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_table

#: Ranks of a byte-level BPE vocabulary, and the pattern that splits texts before merging.
TOKENIZER = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 1024
END = 0
#: A shard closes at this many documents, or at this many tokens.
SHARD_DOCS, SHARD_TOKENS = 2048, 8 << 20
#: A seed looks for documents that share its most telling terms, this many of them.
QUERY_TERMS = 16
#: Documents are ordered by this many of their most telling terms.
ORDER_TERMS = 4
K1, B = 1.2, 0.75
_OTHER_SPACE = "[\x1c-\x1f\x85\xa0  -     　]"


class TextTokenizer:
    """Ids of whole texts; each distinct chunk of a batch is tokenized once.

    The split pattern never joins what stands before white space with the white space,
    so a text may be cut there, and the distinct chunks may be tokenized in a row. Texts
    with white space beyond ASCII are not cut.
    """

    def __init__(self, file: str):
        with open(file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.own = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        self.width[list(ranks.values())] = [len(piece) for piece in ranks]

    def _chunk_ids(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row and the chunks' sizes in ids."""
        data, edges = buffer_of(chunks)
        odd = ~IS_SPACE[data[edges[:-1]]] | IS_SPACE[data[edges[1:] - 1]]
        odd |= pc.match_substring_regex(chunks.cast(pa.string()), _OTHER_SPACE).to_numpy(zero_copy_only=False)
        plain = chunks.filter(pa.array(~odd))
        joined, at = buffer_of(plain) if len(plain) else (data[:0], np.zeros(1, np.int64))
        ids = np.array(self.own.encode_to_numpy(joined.tobytes().decode(), disallowed_special=()), np.uint32)
        sizes = np.zeros(len(chunks), np.int64)
        sizes[~odd] = np.diff(np.searchsorted(np.append(0, np.cumsum(self.width[ids])), at))
        alone = [self.own.encode_ordinary(c.decode()) for c in chunks.filter(pa.array(odd)).to_pylist()]
        sizes[odd] = [len(a) for a in alone]
        out, body = np.empty(int(sizes.sum()), np.uint32), np.repeat(odd, sizes)
        out[~body] = ids
        out[body] = np.array([i for a in alone for i in a], np.uint32)
        return out, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by the end id, and the texts' edges."""
        data, edges = buffer_of(texts)
        space = IS_SPACE[data]
        cut = np.append(space & ~np.append(True, space[:-1]), True)
        whole = pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(whole):
            cut[edges[i]:edges[i + 1]] = False
        cut[edges] = True
        chunk_edges = np.flatnonzero(cut)
        if not len(data):
            return np.full(len(texts), END, np.uint32), np.arange(len(texts) + 1)
        codes, distinct = coded(binary_pieces(data, chunk_edges))
        flat, sizes = self._chunk_ids(distinct)
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ends = np.append(0, np.cumsum(lengths))[np.searchsorted(chunk_edges, edges)]
        out = np.full(int(ends[-1]) + len(texts), END, np.uint32)
        body = np.ones(len(out), bool)
        closed = ends + np.arange(len(ends))
        body[closed[1:] - 1] = False
        out[body] = flat[ranges(starts[codes], lengths)]
        return out, closed


@lru_cache(maxsize=1)
def text_tokenizer(file: str) -> TextTokenizer:
    """One tokenizer per worker process."""
    return TextTokenizer(file)


def terms_of(ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of times of each distinct term of each document."""
    key = np.repeat(np.arange(len(edges) - 1, dtype=np.int64), np.diff(edges)) << 32 | ids
    key, times = np.unique(key, return_counts=True)
    return key >> 32, key & 0xFFFFFFFF, times


class Statistics(NamedTuple):
    """Number and mean length of all documents, and how many of them hold each term."""

    documents: int
    mean: float
    held: np.ndarray

    def weights(self, term: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """BM25 weight of terms that occur so many times in documents of these sizes."""
        held = self.held[term]
        idf = np.log1p((self.documents - held + 0.5) / (held + 0.5))
        return idf * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes / max(1, self.mean)))


class Bm25Index:
    """An inverted index over the token ids of one shard's documents."""

    def __init__(self, ids: np.ndarray, edges: np.ndarray, statistics: Statistics):
        n = len(edges) - 1
        doc, term, times = terms_of(ids, edges)
        held = np.bincount(term)
        weight = statistics.weights(term, times, np.diff(edges)[doc])
        # Terms of one document find no neighbour; of the others, a query takes those with the most weight.
        useful = held[term] > 1
        order = np.lexsort((-weight[useful], doc[useful]))
        self.terms = term[useful][order]
        self.first = np.searchsorted(doc[useful], np.arange(n + 1))
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.postings = np.searchsorted(term[order], np.arange(len(held) + 1))
        self.unused = np.ones(n, bool)

    def neighbours(self, doc: int) -> np.ndarray:
        """Unused documents that share a telling term with ``doc``, best first."""
        score = np.zeros(len(self.unused))
        for term in self.terms[self.first[doc]:min(self.first[doc] + QUERY_TERMS, self.first[doc + 1])].tolist():
            a, b = self.postings[term], self.postings[term + 1]
            score[self.docs[a:b]] += self.weights[a:b]
        found = np.flatnonzero((score > 0) & self.unused)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(ids: np.ndarray, edges: np.ndarray, statistics: Statistics, window: int = WINDOW) -> np.ndarray:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every id once."""
    sizes, index = np.diff(edges), Bm25Index(ids, edges, statistics)
    order: list[int] = []
    seed, room, near, next_free = -1, 0, iter(()), 0
    while len(order) < len(sizes):
        doc = next((int(d) for d in near if index.unused[d]), -1)
        if doc < 0:  # no neighbour is left: the next unused document starts a new group
            while not index.unused[next_free]:
                next_free += 1
            doc, room = next_free, 0
        index.unused[doc] = False
        order.append(doc)
        if sizes[doc] >= room:  # the window is full, and what is left of this document seeds the next one
            room = (room - sizes[doc]) % window or window
            near = iter(index.neighbours(doc))
        else:
            room -= sizes[doc]
    order = np.array(order)
    ends = np.cumsum(sizes[order])
    total = int(ends[-1])
    full = total // window * window
    left, bits = total - full, []
    while left:
        bits.append(1 << (left.bit_length() - 1))
        left -= bits[-1]
    bounds = np.concatenate([np.arange(0, full, window), full + np.cumsum([0, *bits])]).astype(np.int64)
    cuts = np.unique(np.concatenate([bounds, ends]))
    starts, lengths = cuts[:-1], np.diff(cuts)
    place = np.searchsorted(ends, starts, side="right")
    sequence = np.searchsorted(bounds, starts, side="right") - 1
    return np.stack([order[place], starts - (ends - sizes[order])[place], lengths, sequence,
                     starts - bounds[sequence]], 1)


def _id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows in slices of bounded size, with their token ids in a row and the documents' edges."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column("tokens").to_numpy()
        part = np.cumsum(sizes) // (SHARD_TOKENS // 4)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            rows, edges = batch.slice(a, b - a), np.append(0, np.cumsum(sizes[a:b]))
            data, bytes_at = buffer_of(rows.column("ids"))
            yield rows, data.view(f"<u{bytes_at[-1] // edges[-1]}").astype(np.uint32), edges


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for _, flat, edges in _id_slices(batches):
        held = np.bincount(terms_of(flat, edges)[1], minlength=len(total))
        held[:len(total)] += total
        total = held
    full = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], names=["term", "held"])


def _statistics(encoded: DataFrame) -> Statistics:
    """Counted in Spark; what reaches the driver is as large as the vocabulary."""
    n, mean = encoded.agg(F.count("*"), F.avg("tokens")).first()
    terms = encoded.select("tokens", "ids").mapInArrow(_count_terms, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toPandas()
    held = np.zeros(int(terms["term"].max()) + 1 if len(terms) else 1, np.int64)
    held[terms["term"]] = terms["held"]
    return Statistics(n, mean or 0.0, held)


def telling_terms(ids: np.ndarray, edges: np.ndarray, statistics: Statistics) -> np.ndarray:
    """The terms with the most weight of each document, best first; -1 where it has no more.

    Terms that no other document holds are left out.
    """
    doc, term, times = terms_of(ids, edges)
    weight = statistics.weights(term, times, np.diff(edges)[doc])
    shared = statistics.held[term] > 1
    doc, term, weight = doc[shared], term[shared], weight[shared]
    order = np.lexsort((term, -weight, doc))
    doc, term = doc[order], term[order]
    place = np.arange(len(doc)) - np.searchsorted(doc, doc)
    found = np.full((len(edges) - 1, ORDER_TERMS), -1, np.int64)
    top = place < ORDER_TERMS
    found[doc[top], place[top]] = term[top]
    return found


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids and document ids of one shard after another."""
    docs, ids, sizes, held = [], [], [], 0
    for batch, flat, edges in _id_slices(batches):
        own = batch.column("doc_id")
        for a in range(0, len(own), SHARD_DOCS):
            b = min(a + SHARD_DOCS, len(own))
            if docs and (sum(map(len, docs)) + b - a > SHARD_DOCS or held + edges[b] - edges[a] > SHARD_TOKENS):
                yield pa.concat_arrays(docs), np.concatenate(ids), np.concatenate(sizes)
                docs, ids, sizes, held = [], [], [], 0
            docs.append(own[a:b])
            ids.append(flat[edges[a]:edges[b]])
            sizes.append(np.diff(edges[a:b + 1]))
            held += edges[b] - edges[a]
    if docs:
        yield pa.concat_arrays(docs), np.concatenate(ids), np.concatenate(sizes)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW,
                   with_ids: bool = False) -> DataFrame:
    """Pack the tokens of every text into sequences of at most ``window`` (a power of two) ids.

    One row per piece: its document, where it starts in the document's ids, its length and
    CRC-32, the document's number of ids, and its sequence and place there; with
    ``with_ids`` also the ids. A null text is an empty one: only its end id is packed.
    Rows with a null or repeated doc_id are packed as they come.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = text_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        for batch in sliced(batches, "text"):
            flat, edges = own.encode(as_text(batch.column("text")))
            flat = flat.astype("<u2" if len(own.width) <= 1 << 16 else "<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(edges)), binary_pieces(flat.view(np.uint8), edges * flat.itemsize)],
                names=["doc_id", "tokens", "ids"])

    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, tokens long, ids binary").write.parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")
    statistics = spark.sparkContext.broadcast(_statistics(encoded))
    order = [f"term_{k}" for k in range(ORDER_TERMS)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, edges in _id_slices(batches):
            terms = telling_terms(flat, edges, statistics.value)
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, terms.T.copy())], names=["doc_id", "tokens", "ids", *order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for doc_ids, ids, sizes in _shards(batches):
            edges = np.append(0, np.cumsum(sizes))
            doc, start, length, sequence, offset = fill_windows(ids, edges, statistics.value, window).T
            at = edges[doc] + start
            view = memoryview(np.ascontiguousarray(ids).view(np.uint8))
            crc = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = {"doc_id": doc_ids.take(pa.array(doc)), "start": start, "length": length, "ids_crc32": np.array(crc, np.int64),
                       "doc_tokens": sizes[doc], "sequence_id": first + sequence, "offset": offset}
            arrays = [pa.array(c, pa.int64()) for c in columns.values()]
            if with_ids:
                arrays.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32),
                                                       pa.array(ids[ranges(at, length)].astype(np.int32))))
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, *["ids"] * with_ids])
            first += int(sequence.max()) + 1

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids array<int>" * with_ids)
    placed = encoded.mapInArrow(place, "doc_id long, tokens long, ids binary, " + ", ".join(f"{c} long" for c in order))
    # The ids are dealt out straight from their first file: sampling the ranges reads them once more, a copy would double the disk.
    return (placed.repartitionByRange(*order, "doc_id").sortWithinPartitions(*order, "doc_id")
            .select("doc_id", "tokens", "ids").mapInArrow(run, schema))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1024 ids."""
    return pack_documents(read_table(spark, root, "documents"))
