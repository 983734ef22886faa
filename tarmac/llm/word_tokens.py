"""Token ids of a BPE vocabulary with word ends, for whole Arrow columns.

Such a vocabulary drops white space, so a text's ids are those of its words in a row, and
each distinct word of a batch is tokenized once. Words of ASCII and Latin letters go
through a merge table over bytes, in which a zero byte stands for the word end; all other
words go to the tokenizer's own library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tarmac.llm.arrow_text import buffer_of, coded, ranges, words_of

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END = "</w>"
#: Parts of a lower-case word that are merged each on its own.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+"
#: Words of these letters have one lower-case form and one way to be written.
_PLAIN = "^[\x01-\x7f¡-įı-ɏ]*$"


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of the vocabulary stands for: printable ones are themselves, the rest follow from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordTokenizer:
    """Ids of whole texts, without special tokens; their strings are ordinary text."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.library = Tokenizer.from_file(file)
        self.library.encode_special_tokens = True
        with open(file, encoding="utf-8") as stream:
            model = json.load(stream)["model"]
        letters = _byte_letters()
        as_bytes = lambda token: (bytes(letters[c] for c in token.removesuffix(WORD_END))
                                  + b"\0" * token.endswith(WORD_END))
        single = [letter for letter in letters if letters[letter]]
        # A byte first joins the word end behind it, then the merges follow in their order.
        tokens = [*single, *(letter + WORD_END for letter in single), *("".join(pair) for pair in model["merges"])]
        ranks = {b"\0": 0}
        for token in tokens:
            ranks.setdefault(as_bytes(token), len(ranks))
        names = {as_bytes(token): number for token, number in model["vocab"].items()}
        self.ids = np.array([names.get(piece, 0) for piece in ranks], np.uint32)
        self.width = np.array([len(piece) for piece in ranks], np.int64)
        self.merges = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and the words' sizes in ids."""
        plain = pc.match_substring_regex(words, _PLAIN)
        lower = pc.utf8_lower(words.filter(plain))
        parts, mixed = pc.binary_join_element_wise(lower, "\0", ""), pc.invert(pc.match_substring_regex(lower, r"^\p{L}+$"))
        parts = pc.replace_with_mask(parts, mixed, pc.replace_substring_regex(lower.filter(mixed), f"({PARTS})", "\\1\0"))
        data, edges = buffer_of(parts)
        found = np.array(self.merges.encode_to_numpy(data.tobytes().decode(), disallowed_special=()), np.int64)
        plain = plain.to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(np.searchsorted(np.append(0, np.cumsum(self.width[found])), edges))
        others = self.library.encode_batch(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
        sizes[~plain] = [len(other.ids) for other in others]
        ids, own = np.empty(int(sizes.sum()), np.uint32), np.repeat(plain, sizes)
        ids[own] = self.ids[found]
        ids[~own] = np.array([i for other in others for i in other.ids], np.uint32)
        return ids, sizes

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by the id ``end``, and the texts' edges."""
        words, edges = words_of(texts)
        if not len(words):
            return np.full(len(texts), end, np.uint32), np.arange(len(texts) + 1)
        codes, distinct = coded(words)
        ids, sizes = self._word_ids(distinct.cast(pa.string()))
        lengths = sizes[codes]
        closed = np.append(0, np.cumsum(lengths))[edges] + np.arange(len(edges))
        out = np.full(int(closed[-1]), end, np.uint32)
        body = np.ones(len(out), bool)
        body[closed[1:] - 1] = False
        out[body] = ids[ranges((np.cumsum(sizes) - sizes)[codes], lengths)]
        return out, closed


@lru_cache(maxsize=1)
def word_tokenizer(file: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(file)
