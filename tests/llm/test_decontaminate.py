import random
from itertools import combinations

from tessera.llm import decontaminate


def test_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghi", k=6)) for _ in range(3000)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    items = [some(n) for n in (15, 20, 40, 60, 5, 9)]
    changed = items[2].split()
    changed[3] = changed[11] = changed[20] = "other"
    texts = {1: some(50) + " " + items[0] + "%%% " + some(30), 2: items[1].upper().replace(" ", ",\n"),
             3: some(9) + " " + " ".join(changed), 4: "x " + items[3][60:300] + " y", 5: some(4) + " " + items[4],
             6: items[5] + " end", 10: some(4000), 11: " ".join(items[3].split()[::2]), 12: None, 13: "",
             14: " ".join(items[0].split()[:7]) + " " + some(20), 15: some(3000) + " " + items[0] + " " + items[1]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, items[0], "x")],
                                 "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, " ")], "item_id bigint, text string")
    found = decontaminate.contaminated(docs, benchmark).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == \
        [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (15, 0), (15, 1)]
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 10, 11, 12, 13, 14]
    assert decontaminate.contaminated(docs, benchmark.where("false")).count() == 0
    assert decontaminate.contaminated(docs.where("false"), benchmark).count() == 0


def test_every_allowed_set_of_replaced_words_is_found(spark):
    items, texts, want = [], [], set()
    for count in range(1, 16):
        item = [f"w{count}x{i}" for i in range(count)]
        items.append((count, " ".join(item)))
        span = min(count, decontaminate.WINDOW_WORDS)
        for replaced in range(min(span, 3) + 1):
            for places in combinations(range(span), replaced):
                if span - replaced >= 0.8 * span:
                    want.add((len(texts), count, span - replaced))
                texts.append((len(texts), " ".join(["x", *("other" if i in places else w for i, w in enumerate(item[:span])), "y"])))
    found = decontaminate.contaminated(spark.createDataFrame(texts, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string"))
    assert {tuple(r) for r in found.collect()} == want


def test_pairs_and_words_alike_equal_a_comparison_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PIECE_WORDS", 16)
    rng = random.Random(4)
    some = lambda n: rng.choices("abcdefghijklmnopqrst", k=n)
    items = [(i % 23, some(rng.choice((3, 6, 11, 13, 20, 50)))) for i in range(25)]
    docs = []
    for i in range(150):
        words = some(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            part = list(rng.choice(items)[1])
            for _ in range(rng.randrange(4)):
                part[rng.randrange(len(part))] = "z"
            words += part[rng.randrange(3):] + some(rng.randrange(6))
        docs.append((i % 140, words))
    want = {}
    for doc, words in docs:
        for item, passage in items:
            span = min(13, len(passage))
            best = max((sum(a == b for a, b in zip(words[i:i + span], passage[j:j + span]))
                        for i in range(len(words) - span + 1) for j in range(len(passage) - span + 1)), default=0)
            if best >= 0.8 * span:
                want[doc, item] = max(best, want.get((doc, item), 0))
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{key} bigint, text string")
    found = decontaminate.contaminated(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert len(want) > 100 and len(found) == len(want)
    assert {(r.doc_id, r.item_id): r.words_alike for r in found} == want
