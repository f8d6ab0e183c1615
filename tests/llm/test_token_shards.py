import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_shards as shards
from tessera.llm.bpe import vocabulary_path
from tests.llm.test_bpe import TEXTS


@pytest.mark.parametrize("size, most", [(0, 1), (1, 0), (1, 5), (700, 3), (5000, 70_000), (4096, 50_256)])
def test_matrix_answers_as_the_plain_array(size, most):
    rng = random.Random(size)
    ids = np.array([rng.randrange(most + 1) for _ in range(size)], dtype=np.uint32)
    matrix = shards.WaveletMatrix.from_bytes(shards.WaveletMatrix.build(ids).to_bytes())
    assert matrix.tokens().tolist() == ids.tolist()
    for _ in range(40 if size else 0):
        at, token = rng.randrange(size), int(rng.choice(ids))
        low, high = sorted((rng.randrange(size + 1), rng.randrange(size + 1)))
        places = np.flatnonzero(ids == token)
        k = rng.randrange(len(places))
        assert matrix[at] == ids[at]
        assert matrix.count(token, low, high) == (ids[low:high] == token).sum()
        assert matrix.find(token, k) == places[k]
    assert matrix.count(most + 1) == 0
    with pytest.raises(IndexError):
        matrix.find(most + 1, 0)


def test_documents_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(shards, "FILE_TOKENS", 50)
    rng = random.Random(6)
    texts = [None, "", "<|endoftext|> a", "é" * 300, "word ", "Title \n\nbody", *TEXTS] + [" ".join(rng.choices(["ab", "Cd", " ", "7"], k=20))
                                                       for _ in range(40)]
    ids = rng.sample(range(-50, 1000), len(texts))
    places = shards.write_tokens(spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string"))
    tool = Tokenizer.from_file(vocabulary_path())
    got = {r.doc_id: r for r in shards.read_tokens(places).collect()}
    assert len({r.path for r in got.values()}) > 3
    for doc, text in zip(ids, texts):
        want = tool.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(bytes(got[doc].ids), dtype="<u4").tolist() == want
    by_file = {}
    for r in places.orderBy("doc_id").collect():
        assert r.first == by_file.get(r.path, 0)
        by_file[r.path] = r.first + r.n_tokens
    assert places.where("false").count() == shards.read_tokens(places.where("false")).count() == 0


def test_places_and_checksums_of_documents(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(shards, "FILE_TOKENS", 60)
    rng = random.Random(8)
    texts = dict(zip(rng.sample(range(-99, 99), 60), ["word ", "Title \n\nbody", None, *("a b " * n for n in range(57))]))
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tool, start, want = Tokenizer.from_file(vocabulary_path()), 0, {}
    for doc in sorted(texts):
        ids = np.array(tool.encode(texts[doc] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        want[doc] = start, len(ids), crc32(ids.tobytes())
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in shards.token_places(spark, str(tmp_path)).collect()} == want
