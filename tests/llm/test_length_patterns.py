"""Packing by patterns of lengths: ids as the tokenizer's library gives them, and few sequences.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm.pattern_packing import pack_by_patterns, plan_patterns

ODD = [None, "", " \n", "it's I'LL we'd'd 's''", "Straße ﬁn ÀÉ İstanbul ΟΔΟΣ éa a b ½2²", "\x00a a\x00", "<|endoftext|> x",
       "0" * 3000, "ab" * 4000, "日本語 テスト", "x\x85y\x1cz", "same words", "same words"]


def test_pieces_hold_every_id_once_and_fill_sequences(spark):
    texts = [*ODD, *(" ".join(random.Random(i).choices(["lorem", "ipsum,", "Dolor", "sit!"], k=90 * i)) for i in range(40))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    rows = pack_by_patterns(docs.repartition(5)).collect()
    total = 0
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        total += len(ids)
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in pieces] == [(k, 2048 * k) for k in range(-(-len(ids) // 2048))]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start:r.start + 2048].tobytes()) for r in pieces]
        assert sum(r.length for r in pieces) == len(ids)
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append(row)
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= 2048
    assert len(sequences) <= -(-total // 2048) + 1
    assert pack_by_patterns(docs.limit(0)).count() == 0


@pytest.mark.parametrize("times", [1, 1000])
def test_plan_uses_each_length_as_often_as_it_occurs(times):
    lengths = np.random.default_rng(3).lognormal(6.2, 0.9, 5000).astype(int).clip(1, 2048)
    histogram = np.bincount(lengths, minlength=2049) * times
    used = np.zeros_like(histogram)
    plan = plan_patterns(histogram)
    for pattern, count in plan:
        assert count > 0 and sum(pattern) <= 2048
        for length in pattern:
            used[length] += count
    assert (used == histogram).all()
    assert sum(count for _, count in plan) <= 1.002 * lengths.sum() * times / 2048 + 1
