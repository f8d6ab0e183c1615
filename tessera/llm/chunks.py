"""Encoding texts chunk by chunk, so that repeated words are encoded once.

A byte-level BPE tokenizer never joins symbols across the blank that stands
before a word. A text can therefore be cut before every blank that a visible
character follows; the ids of the chunks, in order, are the ids of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

BEFORE_WORD = re.compile(r" (?=\S)")
KEPT_CHUNKS = 1_000_000
KEPT_LENGTH = 64
GROUP_CHARS = 1 << 19


class ChunkCache:
    """Packed little-endian unsigned 32-bit ids of texts, from an encoder of chunks.

    ``encode`` maps a list of chunks to their packed ids: either one chunk, or words
    that each begin with a blank. Short chunks are kept, up to a fixed number, after
    which the cache starts anew. The ``special`` string stands for one id wherever it
    occurs and separates what is around it.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], special: str, special_id: int):
        self._encode, self._special = encode, special
        self._special_ids = special_id.to_bytes(4, "little")
        self._kept: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        return self._group([text])[0]

    def each(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of many texts, in order. What neighbours share is looked up once."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._group(held)
                held, size = [], 0
        yield from self._group(held)

    def _group(self, texts: list[str]) -> list[bytes]:
        # A blank that opens a part belongs to its first word.
        cut = [[BEFORE_WORD.split(part) for part in text.split(self._special)] for text in texts]
        ids = self._ids_of(dict.fromkeys(chain.from_iterable(words[1:] for parts in cut for words in parts)))
        return [self._special_ids.join(
            [(next(iter(self._encode(words[:1]))) if words[0] else b"") + b"".join(map(ids.__getitem__, words[1:]))
             for words in parts]) for parts in cut]

    def _ids_of(self, words: dict[str, bytes | None]) -> dict[str, bytes]:
        """Fill in the ids of words that a blank stands before."""
        kept = self._kept
        found = dict(zip(words, map(kept.get, words)))
        missing = [w for w, ids in found.items() if ids is None]
        if missing:
            new = dict(zip(missing, self._encode([" " + w for w in missing])))
            found.update(new)
            if len(kept) + len(new) > KEPT_CHUNKS:
                kept.clear()
            if len(new) <= KEPT_CHUNKS:
                kept.update((w, ids) for w, ids in new.items() if len(w) <= KEPT_LENGTH)
        return found
