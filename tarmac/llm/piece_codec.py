"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut where no piece of the vocabulary can reach across (before a run of
spaces, around characters that occur in no longer piece), and each distinct chunk of a
batch is encoded once. All chunks are merged together: they lie in one flat array of
symbols, each round finds the best-ranked pair of every chunk, merges it from left to
right and compacts the array, until no pair is left.

Sequential merging may prefer a pair that a merge has just created. A piece for which
that can happen is merged once a round, all others at every place at once, so the
result is the library's own for every text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tarmac.llm.arrow_text import as_text, binary_pieces, buffer_of, coded, ranges, sliced
from tarmac.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = 0x2581
NONE = np.iinfo(np.int32).max


class PairTable:
    """Looks up the piece that two neighbouring symbols form; open addressing in numpy."""

    def __init__(self, pairs: dict[tuple[int, int], int], symbols: int):
        self.symbols = symbols
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        keys = np.array([a * symbols + b for a, b in pairs], np.int64)
        pieces = np.array(list(pairs.values()), np.int32)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.pieces = np.full(1 << self.bits, -1, np.int32)
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] < 0
            _, first = np.unique(slots, return_index=True)
            put = np.zeros(len(keys), bool)
            put[first] = True
            put &= free
            self.keys[slots[put]], self.pieces[slots[put]] = keys[put], pieces[put]
            keys, pieces, slots = keys[~put], pieces[~put], (slots[~put] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.symbols + right
        slots = self._slot(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.pieces[slots], -1)
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.pieces[slots[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return found


class PieceCodec:
    """Encodes and decodes Arrow columns with the vocabulary of a SentencePiece BPE model."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        scores = np.array([model.get_score(i) for i in range(size)])
        known = {name: i for i, name in enumerate(names) if not special[i]}
        self.size = size
        self.byte_id = np.zeros(256, np.int32)
        for i in range(size):
            if model.is_byte(i):
                self.byte_id[int(names[i][1:-1], 16)] = i
        # A single character without a piece is a symbol of its own, past all pieces.
        inner = sorted({c for name in known for c in name if c not in known})
        singles = {c: size + k for k, c in enumerate(inner)}
        self.first_other = size + len(inner)
        self.char_symbol = np.arange(0x110000, dtype=np.int64) + self.first_other
        for name, i in [*known.items(), *singles.items()]:
            if len(name) == 1:
                self.char_symbol[ord(name)] = i
        self.symbol_char = {i: c for c, i in singles.items()}
        # Equal scores get equal ranks; the higher score merges first.
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        symbols = known | singles
        pairs = {(symbols[name[:k]], symbols[name[k:]]): i for name, i in known.items()
                 for k in range(1, len(name)) if name[:k] in symbols and name[k:] in symbols}
        self.pairs = PairTable(pairs, self.first_other + 0x110000)
        self.once = np.zeros(self.first_other, bool)
        for (left, right), piece in pairs.items():
            for part in (left, right):
                if part < size and self.rank[piece] <= self.rank[part]:
                    self.once[part] = True
        joined = {c for name in known if len(name) > 1 for c in name}
        self.alone = np.array([b < 128 and b != 32 and chr(b) not in joined for b in range(256)])
        text = [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                else " ⁇ ".encode() if model.is_unknown(i) else n.replace("▁", " ").encode()
                for i, n in enumerate(names)]
        self.text = pa.array(text, pa.binary())
        self.decimal = pa.array([f"{i}," for i in range(size)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (with the end)."""
        texts = as_text(texts)
        if pc.any(pc.match_substring(texts, "▁")).as_py():
            texts = pc.replace_substring(texts, "▁", " ")
        empty = pc.equal(pc.binary_length(texts), 0)
        texts = pc.if_else(empty, texts, pc.binary_join_element_wise(" ", texts, ""))
        data, edges = buffer_of(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(edges), np.int64)
        space, alone = data == 32, self.alone[data]
        cut = np.append(space & ~np.append(False, space[:-1]) | alone | np.append(False, alone[:-1]), True)
        cut[edges] = True
        chunk_edges = np.flatnonzero(cut)
        codes, distinct = coded(binary_pieces(data, chunk_edges))
        ids, starts = self._encode_chunks(distinct)
        lengths = np.diff(starts)[codes]
        ends = np.append(0, np.cumsum(lengths))
        return ids[ranges(starts[codes], lengths)], ends[np.searchsorted(chunk_edges, edges)]

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, edges = buffer_of(chunks)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        points = np.where(points == 32, SPACE, points)
        counts = np.diff(np.append(0, np.cumsum((data & 0xC0) != 0x80))[edges])
        symbols, owners = self._merge(self.char_symbol[points], np.repeat(np.arange(len(counts)), counts))
        order = np.argsort(owners, kind="stable")
        symbols, owners = symbols[order], owners[order]
        ids, width = symbols.astype(np.int32), np.ones(len(symbols), np.int64)
        other = np.flatnonzero(symbols >= self.size)
        if len(other):  # characters without a piece become the ids of their bytes
            kinds, which = np.unique(symbols[other], return_inverse=True)
            raw = [self.symbol_char.get(int(s), chr(max(0, int(s) - self.first_other))).encode() for s in kinds]
            sizes = np.array([len(r) for r in raw])
            width[other] = sizes[which]
            spread = np.repeat(ids, width)
            at = np.cumsum(width) - width
            flat = self.byte_id[np.frombuffer(b"".join(raw), np.uint8)]
            spread[ranges(at[other], sizes[which])] = flat[ranges((np.cumsum(sizes) - sizes)[which], sizes[which])]
            ids = spread
        per_chunk = np.bincount(owners, weights=width, minlength=len(counts)).astype(np.int64)
        return ids, np.append(0, np.cumsum(per_chunk))

    def _merge(self, symbols: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over all chunks at once; ``owners`` tells whose each symbol is."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        piece = self._pieces(symbols, owners, np.arange(len(symbols)))
        while len(symbols):
            ranks = np.where(piece >= 0, self.rank[piece], NONE)
            first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            best = np.minimum.reduceat(ranks, first)
            sizes = np.diff(np.append(first, len(symbols)))
            ended = np.repeat(best == NONE, sizes)
            if ended.any():
                done.append((symbols[ended], owners[ended]))
                going = ~ended
                symbols, owners, piece, ranks = symbols[going], owners[going], piece[going], ranks[going]
                sizes, best = sizes[best != NONE], best[best != NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            # Of pairs that overlap, every second one from the left is merged.
            begins = np.append(True, (np.diff(at) > 1) | (owners[at[1:]] != owners[at[:-1]]))
            place = np.arange(len(at))
            even = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            lead = np.append(True, owners[at[1:]] != owners[at[:-1]])
            once = np.maximum.accumulate(np.where(lead, place, 0))
            at = at[even & (lead | ~self.once[piece[at[once]]] & ~self.once[piece[at]])]
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, owners, piece = symbols[keep], owners[keep], piece[keep]
            at = moved[at]
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            touched = np.flatnonzero(changed)
            piece[touched] = self._pieces(symbols, owners, touched)
        if not done:
            return symbols, owners
        return np.concatenate([s for s, _ in done]), np.concatenate([o for _, o in done])

    def _pieces(self, symbols: np.ndarray, owners: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The piece that the symbol at each place forms with the next one, or -1."""
        found = np.full(len(at), -1, np.int32)
        inside = np.flatnonzero(at + 1 < len(symbols))
        inside = inside[owners[at[inside]] == owners[at[inside] + 1]]
        found[inside] = self.pairs.find(symbols[at[inside]], symbols[at[inside] + 1])
        return found

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
        """The text of each run of ids between consecutive edges, without the leading space.

        Bytes that form no UTF-8 character become U+FFFD.
        """
        if not len(ids):
            return pa.array([""] * (len(edges) - 1), pa.string())
        data, starts = buffer_of(self.text.take(pa.array(ids)))
        starts = starts[edges]
        drop = starts[:-1][(np.diff(starts) > 0)]
        drop = drop[data[drop] == 32]
        gone = np.zeros(len(data) + 1, np.int64)
        gone[drop + 1] = 1
        keep = np.ones(len(data), bool)
        keep[drop] = False
        texts = binary_pieces(data[keep], starts - np.cumsum(gone)[starts])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """One codec per worker process and model."""
    return PieceCodec(model_file)


def model_path(folder: str | None = None) -> str:
    """The model's file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def _renamed(fields: list[tuple[str, str]], docs: DataFrame) -> str:
    old = [f for f in docs.schema.fields if f.name not in dict(fields)]
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in old), *(f"{n} {t}" for n, t in fields)])


def encode_pieces(docs: DataFrame, model_file: str | None = None, text: str = "text",
                  ids: str = "piece_ids") -> DataFrame:
    """Add the SentencePiece ids of the whole text of every row.

    Null and empty texts get an empty list. Other columns pass through; an
    existing column named ``ids`` is replaced. ``model_file`` is read on the executors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file or model_path())
        for batch in sliced(batches, text):
            flat, edges = own.encode(batch.column(text))
            lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(flat))
            kept = [n for n in batch.schema.names if n != ids]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), lists], names=[*kept, ids])

    return docs.mapInArrow(run, _renamed([(ids, "array<int>")], docs))


def decode_pieces(docs: DataFrame, model_file: str | None = None, ids: str = "piece_ids",
                  text: str = "decoded") -> DataFrame:
    """Add the text that a column of SentencePiece ids stands for; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file or model_path())
        for batch in batches:
            lists = batch.column(ids).fill_null([])
            edges = lists.offsets.to_numpy().astype(np.int64)
            texts = own.decode(lists.flatten().to_numpy(zero_copy_only=False), edges - edges[0])
            kept = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), texts], names=[*kept, text])

    return docs.mapInArrow(run, _renamed([(text, "string")], docs))


def _hashes(data: np.ndarray, edges: np.ndarray, cut: int = 0) -> list[str]:
    """SHA-256 of the bytes between consecutive edges, less ``cut`` bytes at the end."""
    view = memoryview(data)
    return [hashlib.sha256(view[a:max(a, b - cut)]).hexdigest() for a, b in zip(edges.tolist(), edges[1:].tolist())]


def round_trip_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    One row per document: its number of ids, the SHA-256 of the ids written in
    decimal and joined by commas, and that of the decoded text. It equals digests over
    :func:`encode_pieces` and :func:`decode_pieces`, without moving ids out of the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file or model_path())
        for batch in sliced(batches, "text"):
            ids, edges = own.encode(batch.column("text"))
            written, at = buffer_of(own.decimal.take(pa.array(ids)))
            decoded = buffer_of(own.decode(ids, edges))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(edges)), pa.array(_hashes(written, at[edges], 1)),
                 pa.array(_hashes(*decoded))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the ids and the decoded text of every document."""
    return round_trip_digests(read_table(spark, root, "documents"))
