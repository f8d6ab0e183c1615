import random

from pyspark.sql import functions as F

from tessera.llm import sketch


def test_estimates_follow_the_shared_shingles(spark):
    rng = random.Random(8)
    words = lambda n: [rng.choice("abcdefghij") * rng.randrange(1, 9) for _ in range(n)]
    shingles = lambda t: {tuple(t[i:i + 5]) for i in range(len(t) - 4)}
    rows, want = [], []
    for i in range(30):
        a = words(2000)
        b = a[:200 + 60 * i] + words(300)
        x, y = shingles(a), shingles(b)
        rows.append((i, " ".join(a), "\n".join(b)))
        want.append((len(x & y) / len(x | y), len(x & y) / len(y)))
    df = spark.createDataFrame(rows, "id int, a string, b string")
    df = sketch.with_fingerprint(sketch.with_fingerprint(df, "a", "x"), "b", "y")
    assert df.columns == ["id", "a", "b", "x", "y"]
    got = df.select(sketch.likeness(F.col("x"), F.col("y")), sketch.containment(F.col("y"), F.col("x")),
                    F.size("x")).orderBy("id").collect()
    for (like, part, size), (true_like, true_part) in zip(got, want):
        assert abs(like - true_like) < 0.15 and abs(part - true_part) < 0.2
        assert 900 < size < 1100


def test_short_texts_that_are_alike(spark):
    rng = random.Random(5)
    shingles = lambda t: {tuple(t[i:i + 5]) for i in range(len(t) - 4)}
    rows, want = [], {}
    for i in range(1600):
        n = (10, 20, 40, 80)[i % 4]
        a = [str(rng.randrange(10 ** 6)) for _ in range(n)]
        b = a[:n - n // 3] + [str(rng.randrange(10 ** 6)) for _ in range(n // 3)]
        rows.append((i, " ".join(a), " ".join(b)))
        want[i] = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    df = spark.createDataFrame(rows, "id int, a string, b string")
    df = sketch.with_fingerprint(sketch.with_fingerprint(df, "a", "x"), "b", "y")
    got = dict(df.select("id", sketch.likeness(F.col("x"), F.col("y"))).collect())
    for k, (error, missed) in enumerate([(0.2, 0.15), (0.12, 0.01), (0.08, 0), (0.06, 0)]):
        ids = range(k, len(rows), 4)
        assert sum(abs(got[i] - want[i]) for i in ids) < error * len(ids)
        assert sum(got[i] == 0 for i in ids) <= missed * len(ids)


def test_odd_texts_and_merging(spark):
    texts = [None, "", " \n", "one", "a b c d e", "a b c d e f", "a  b\tc d e"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    prints = [r.p for r in sketch.with_fingerprint(df, "text", "p").orderBy("id").collect()]
    assert prints[0] == prints[1] == prints[2] and prints[4] == prints[6]
    assert all(prints) and prints[3] != prints[4]
    pair = spark.createDataFrame([([1, 5], [2, 5])], "a array<bigint>, b array<bigint>")
    assert pair.select(sketch.merged(F.col("a"), F.col("b")), sketch.as_text(F.col("a"))).first()[:] == \
        ([1, 2, 5], "0" * 15 + "1" + "0" * 15 + "5")
    assert sketch.with_fingerprint(df.where("false"), "text", "p").count() == 0
