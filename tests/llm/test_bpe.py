import random

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import bpe
from tessera.llm.chunks import ChunkCache

TEXTS = [None, "", " ", "  lead", "trail  ", "a  b\n\n c\t d", "it's we'll DON'T", "café 中文 \U0001f600!",
         "x y  z", "a\x1cb \x1fc \x85d", "12 345,67", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
         "no" * 4000, " " * 500, "word " * 3000, "\u0000nul", "́ combining é"]


def test_ids_and_texts_equal_the_tokenizers_library(spark):
    rng = random.Random(3)
    alphabet = " \n\t'sabcT.,!19éß中\U0001f600  "
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    reference = Tokenizer.from_file(bpe.vocabulary_path())
    got = {r.doc_id: r for r in bpe.encode_and_decode(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(got[i].ids), dtype="<u4").tolist() == want, text
        assert got[i].decoded == reference.decode(want, skip_special_tokens=False)


def test_cache_that_starts_anew_changes_nothing(monkeypatch):
    monkeypatch.setattr("tessera.llm.chunks.KEPT_CHUNKS", 3)
    small, large = bpe.BytePairCodec(bpe.vocabulary_path()), bpe.codec(bpe.vocabulary_path())
    for text in ("a b c d e f a b", "a x a y a z", "q " * 9):
        assert small.encode(text) == large.encode(text)


def test_words_that_texts_share_are_encoded_together(monkeypatch):
    calls = []
    cache = ChunkCache(lambda chunks: calls.append(chunks) or [c.encode() for c in chunks], "|", 7)
    texts = ["a b c", "", " b  d|x c", "a d b"]
    want = [b"\7\0\0\0".join(part.encode() for part in text.split("|")) for text in texts]
    assert list(cache.each(texts)) == want
    assert [c for c in calls if c[0][0] == " " and c[0] != " "] == [[" b", " c", " b ", " d"]]
    monkeypatch.setattr("tessera.llm.chunks.GROUP_CHARS", 1)
    assert list(cache.each(iter(texts))) == list(map(cache, texts)) == want


def test_undecodable_bytes_are_replaced():
    codec = bpe.codec(bpe.vocabulary_path())
    half = codec.encode("龘")[:4]
    assert codec.decode(half) == "�"


def test_empty_table(spark):
    assert bpe.encode_and_decode(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
