"""Vector codes against comparing every part with every entry."""

from hashlib import sha256

import numpy as np
import pytest

from tessera.llm import vector_codes as vc

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int"


def compared(vectors: np.ndarray, entries=16, rounds=6):
    """Codes, errors and codebooks by plain comparison; vectors in the order of their ids."""
    whole = np.floor(vectors.astype(np.float64) * 4096).astype(np.int64)
    books, codes, errors = [], [], 0
    for part in np.split(whole, 8, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distances = ((part[:, None] - book[None]) ** 2).sum(2)
            nearest = distances.argmin(1)
            if turn < rounds:
                for e in range(len(book)):
                    if (nearest == e).any():
                        book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        books.append(book)
        codes.append(nearest)
        errors = errors + distances.min(1)
    return ["".join(f"{c:02x}" for c in code) for code in zip(*codes)], errors, np.stack(books)


@pytest.mark.parametrize("kind", ["even", "clusters", "ties"])
def test_boxes_give_the_nearest_entry(kind):
    rng = np.random.default_rng(4)
    points = {"even": rng.integers(-900, 900, (3000, 4)), "ties": rng.integers(0, 3, (700, 4)),
              "clusters": rng.integers(-9, 9, (3000, 4)) + 500 * rng.integers(0, 5, (3000, 1))}[kind].astype(np.int32)
    for count in (1, 2, 7, 16):
        entries = points[rng.choice(len(points), count)].astype(np.int64)
        tree = vc.PartTree.from_bytes(vc.PartTree.build(points).to_bytes())
        whole, places, nearest = vc.assign(tree, entries)
        got = np.full(len(points), -1)
        got[tree.order[places]] = nearest
        for box, entry in whole:
            assert (got[tree.order[tree.range_of(box)]] == -1).all()
            assert (tree.points[tree.range_of(box)].sum(0) == tree.total[box]).all()
            got[tree.order[tree.range_of(box)]] = entry
        assert (got == ((points[:, None] - entries[None]) ** 2).sum(2).argmin(1)).all()
        assert whole or kind != "clusters"


def test_codes_and_errors(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(0, .1, (500, 16)) + rng.integers(0, 3, (500, 1)) * .4).astype(np.float32)
    vectors[40:60] = vectors[7]
    odd = [None, [None] + [.1] * 15, [float("nan")] * 16, [.1] * 15 + [float("-inf")]]
    rows = [(i, v.tolist(), None if i % 5 == 4 else i % 5, 3) for i, v in enumerate(vectors)]
    rows += [(-1 - i, v, 1, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in vc.embedding_codes(spark, str(tmp_path)).collect()}
    codes, errors, books = compared(vectors)
    assert [got[i].code for i in range(500)] == codes and len(got) == 500
    assert [got[i].error for i in range(500)] == errors.tolist()
    assert [got[i].label_error for i in range(5)] == [errors[i::5].sum() for i in range(5)]
    assert got[0].codebooks_sha256 == sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    rows = [(i, [i / 8] * 8, 0, 0) for i in range(3)]
    coded, books = vc.compress(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (8, 3, 1) and {r.code for r in coded.collect()} == {"00" * 8, "01" * 8, "02" * 8}
    coded, books = vc.compress(spark.createDataFrame(rows, SCHEMA).where("vec_id > 9"))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vc.compress(spark.createDataFrame([(1, [1.0] * 9, 0, 0)], SCHEMA))
