"""Token ids of whole columns of texts, found word by word.

A byte-level BPE tokenizer joins no symbols across the blank before a word, nor
from a letter to a sign after it. Texts are cut there; the ids of the pieces, in
order, are the ids of the text. Arrow compares and joins the pieces, so that Python
and the tokenizers library see each one once per group of texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

GROUP_BYTES = 4 << 20
KEPT_PIECES = 1_000_000
KEPT_LENGTH = 64
BLANK = "\u0120"  # stands for a blank in vocabulary files
# A blank, then a word without further blanks.
WORD = re.compile(r" \w[^ ]*")
# By byte: ASCII letters, other ASCII, and what surely begins no white space.
LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
SIGN = ~LETTER & (np.arange(256) < 0x80)
VISIBLE = np.array([b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


class ColumnEncoder:
    """The tokenizers library with one vocabulary file, without padding and truncation.

    Short pieces are kept, up to a fixed number, after which the cache starts anew.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tool = Tokenizer.from_file(path)
        self._tool.no_padding()
        self._tool.no_truncation()
        (special,) = self._tool.get_added_tokens_decoder().values()
        self._special = special.content
        vocabulary = self._tool.get_vocab()
        self._opens_word = np.zeros(1 + max(vocabulary.values()), dtype=bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True
        self._kept: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not len(texts):
            return
        _, edges, data = texts.buffers()
        edges = np.frombuffer(edges, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        groups = np.flatnonzero(np.diff(edges[:-1] // GROUP_BYTES, prepend=-1, append=-1))
        for first, last in pairwise(groups.tolist()):
            own = edges[first:last + 1]
            if own[0] == own[-1]:
                yield from [b""] * (last - first)
            else:
                yield from self._group(data[int(own[0]):int(own[-1])], own - own[0])

    def _group(self, data: pa.Buffer, edges: np.ndarray) -> Iterator[bytes]:
        """Ids of texts that follow each other in ``data`` and do not all lack content."""
        codes = np.frombuffer(data, dtype=np.uint8)
        cut = np.zeros(len(codes) + 1, dtype=bool)
        cut[:-2] = (codes[:-1] == ord(" ")) & VISIBLE[codes[1:]]
        cut[1:-1] |= LETTER[codes[:-1]] & SIGN[codes[1:]]
        # White space at the end of a text, or before the special token, stays together.
        last = edges[1:] - 1
        cut[last] &= codes[last] != ord(" ")
        for found in re.finditer(re.escape(self._special.encode()), data):
            cut[max(0, found.start() - 1):found.end()] = False
        cut[edges] = True
        places = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), data).dictionary_encode()
        ids = self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, starts, packed = pa.array(ids, pa.large_binary()).take(pieces.indices).buffers()
        starts = np.frombuffer(starts, dtype=np.int64)[np.searchsorted(places, edges)]
        packed = memoryview(packed)
        for start, end in pairwise(starts.tolist()):
            yield packed[start:end].tobytes()

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self._kept.get, pieces))
        missing = [piece for piece, ids in zip(pieces, found) if ids is None]
        if missing:
            new = self._encoded(missing)
            found = [new[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
            if len(self._kept) + len(new) > KEPT_PIECES:
                self._kept.clear()
            if len(new) <= KEPT_PIECES:
                self._kept.update((piece, ids) for piece, ids in new.items() if len(piece) <= KEPT_LENGTH)
        return found

    def _encoded(self, pieces: list[str]) -> dict[str, bytes]:
        words, others = [], []
        for piece in pieces:
            (words if WORD.fullmatch(piece) and self._special not in piece else others).append(piece)
        ids = {piece: np.array(found.ids, dtype="<u4").tobytes() for piece, found in
               zip(others, self._tool.encode_batch_fast(others, add_special_tokens=False))}
        # Words are joined, which is faster; their blanks show where each begins.
        (found,) = self._tool.encode_batch_fast(["".join(words)], add_special_tokens=False)
        numbers = np.array(found.ids, dtype="<u4")
        starts, packed = 4 * np.flatnonzero(self._opens_word[numbers]), numbers.tobytes()
        spans = map(slice, starts.tolist(), [*starts[1:].tolist(), len(packed)])
        return ids | dict(zip(words, map(packed.__getitem__, spans)))


@lru_cache(maxsize=2)
def encoder(path: str) -> ColumnEncoder:
    return ColumnEncoder(path)
