import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import column_ids
from tessera.llm.bpe import vocabulary_path
from tests.llm.test_bpe import TEXTS

# Made up: the special token, white space and signs in unusual places.
PARTS = ["<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85",
         "the", "Ab", "'s", "'", "'ll", ".", "|", "7", "é", "\u0301", "\u0120", "中", "“", "_",
         "\U0001f600", "\0"]


@pytest.mark.parametrize("group, kept", [(1, 5), (50, 1000), (1 << 22, 1000)])
def test_ids_of_a_column_equal_those_of_the_tokenizers_library(monkeypatch, group, kept):
    monkeypatch.setattr(column_ids, "GROUP_BYTES", group)
    monkeypatch.setattr(column_ids, "KEPT_PIECES", kept)
    rng = random.Random(group)
    texts = ["", None, *TEXTS] + ["".join(rng.choices(PARTS, k=rng.randrange(9))) for _ in range(4000)] + [None, ""]
    encode, tool = column_ids.ColumnEncoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path())
    want = [tool.encode(text or "", add_special_tokens=False).ids for text in texts]
    column = pa.array(texts)
    for start in (0, 7):
        got = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encode(column[start:])]
        assert len(got) == len(texts) - start
        assert [(t, g, w) for t, g, w in zip(texts[start:], got, want[start:]) if g != w] == []
    assert list(encode(column[:0])) == [] and list(encode(column[:2])) == [b"", b""]


def test_each_piece_is_encoded_once(monkeypatch):
    encode, seen = column_ids.ColumnEncoder(vocabulary_path()), []
    encoded = encode._encoded
    monkeypatch.setattr(encode, "_encoded", lambda pieces: seen.extend(pieces) or encoded(pieces))
    list(encode(pa.array(["one two, two. one", " two\ntwo one"])))
    list(encode(pa.array([" two, one"])))
    assert sorted(seen) == sorted(["one", " two", ",", ".", " one", "\ntwo"])
