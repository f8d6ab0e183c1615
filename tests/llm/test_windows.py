import random

import pytest

from tessera.llm import phrases, suffixes, windows

SCHEMA = "doc_id bigint, text string, marks string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in texts], SCHEMA)


def corpus(seed, vocabulary=40):
    """Random texts with copies, edited copies, shared passages and periodic stretches."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(vocabulary)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(60), text(14), text(45)]
    out = [None, "", " ", "a", "x" * 450, "x" * 210, "ab" * 300, "é" * 150]
    for _ in range(12):
        base = text(rng.randrange(5, 160))
        edited = base.split()
        for _ in range(rng.randrange(3)):
            edited[rng.randrange(len(edited))] = "edit"
        out += [base, " ".join(edited), text(20) + "\n" + rng.choice(shared) + "\t" + text(9)]
    out += [out[-1], shared[0] + " " + text(3) + "  " + shared[0]]
    rng.shuffle(out)
    return list(zip(range(5, 5 + 3 * len(out), 3), out))


def bytes_expected(rows):
    seen = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 199):
            seen[data[i:i + 200]] = seen.get(data[i:i + 200], 0) + 1
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not b for g, b in zip(gone, [False] + gone))
        yield doc, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)


def words_expected(rows):
    seen = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 12):
            seen.setdefault(tuple(words[i:i + 13]), doc)
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if seen[tuple(words[i:i + 13])] < doc:
                gone[i:i + 13] = [True] * 13
        yield doc, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()


@pytest.mark.parametrize("together", [1000, 1])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(suffixes.SEARCH, "together", together)
    rows = corpus(1)
    got = sorted((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept))
                 for r in suffixes.without_repeats(table(spark, rows)).collect())
    want = list(bytes_expected(rows))
    assert got == want
    assert sum(spans for _, _, spans, _ in want) > 10


@pytest.mark.parametrize("together", [1000, 1])
def test_known_passages_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(phrases.SEARCH, "together", together)
    rows = corpus(2, vocabulary=12)
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept)
                 for r in phrases.without_known_passages(table(spark, rows)).collect())
    want = list(words_expected(rows))
    assert got == want
    assert sum(removed > 0 for _, _, removed, _ in want) > 10


def test_texts_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(windows, "STARTS_AT_ONCE", 37)
    monkeypatch.setattr("tessera.llm.words.BLOCK", 50)
    rows = corpus(3)
    for search, expected in ((suffixes.SEARCH, bytes_expected), (phrases.SEARCH, words_expected)):
        units = search.read((rows[8][1] or "x" * 500).encode())
        anchor, first, count, _ = search.segments(units)
        assert first.tolist() == [sum(count[:i]) for i in range(len(count))]


def test_missing_ids_repeated_ids_and_empty_table(spark):
    long = " ".join(["word"] * 80)
    for run, text in ((suffixes.without_repeats, "kept"), (phrases.without_known_passages, "kept")):
        assert run(table(spark, [])).count() == 0
        got = run(table(spark, [(None, long), (3, "one two")])).collect()
        assert sorted((r.doc_id or 0, len(r[text])) for r in got) == [(0, 399), (3, 7)]
    same = [(1, " ".join(map(str, range(90))))] * 2
    assert [len(r.kept) for r in suffixes.without_repeats(table(spark, same)).collect()] == [0, 0]
    assert [r.n_removed for r in phrases.without_known_passages(table(spark, same)).collect()] == [0, 0]
