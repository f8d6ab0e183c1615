import random

from pyspark.sql import functions as F

from tessera.llm import toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(10)
    plain = {"en": ["stone", "river", "cloud", "tree"], "de": ["stein", "fluss", "wolke", "baum"]}
    # Stand-ins for insults, made up for the test.
    bad = {"en": ["grumbolt", "snarfle"], "de": ["knurzig"]}
    rows, labels = [], []
    for i in range(1600):
        lang, toxic = rng.choice(["en", "de"]), int(rng.random() < 0.3)
        words = [rng.choice(plain[lang]) + rng.choice("abcdefgh") for _ in range(rng.randrange(5, 120))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(bad[lang]).upper() + "!"
        rows.append((i, " ".join(words), lang, None, None, "other"))
        labels.append((i, toxic))
    rows += [(5000, None, None, None, None, None), (5001, "", "en", None, None, None),
             (5002, "stonea " * 60_000 + "snarfle", "en", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels + [(9999, 1), (None, 1), (3, None)], "doc_id bigint, toxic int")
    known = known.where("doc_id < 1100")
    scores = {r.doc_id: r.score for r in toxicity.rated(docs, known, rows=500).collect()}
    right = sum((scores[i] >= toxicity.REJECT_FROM) == toxic for i, toxic in labels if i >= 1100)
    assert right >= 0.95 * 500
    assert scores[5000] == scores[5001] < toxicity.REJECT_FROM <= scores[5002]
    assert all(0 <= s <= 1 for s in scores.values())
    assert toxicity.rated(docs.where("false"), known).count() == 0
    kept = toxicity.drop_toxic(docs, known)
    assert kept.schema == docs.schema and kept.where("doc_id = 5002").count() == 0 < kept.where("doc_id = 5001").count()


def test_a_rare_language_with_many_labels_gets_its_own_cut(spark, monkeypatch):
    find = toxicity.language_cuts
    rng = random.Random(3)
    plain = {"en": ["stone", "river", "cloud", "tree"], "de": ["stein", "fluss", "wolke", "baum"]}
    rows, labels = [], []
    for i in range(4000):
        lang, toxic = "de" if i % 25 == 0 else "en", int(rng.random() < 0.4)
        words = [rng.choice(plain[lang]) for _ in range(20)]
        # A stand-in for an insult, made up for the test. In German texts it is often harmless.
        if toxic or lang == "de" and rng.random() < 0.5:
            words[rng.randrange(20)] = "grumbolt"
        rows.append((i, " ".join(words), lang, None, None, None))
        labels.append((i, toxic))
    docs, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    cuts = []
    monkeypatch.setattr(toxicity, "language_cuts", lambda *given: cuts.append(find(*given)) or cuts[0])
    toxicity.rated(docs, known, rows=60)
    # Both languages move from the common cut, the rare one less than by its own texts alone.
    assert len(set(cuts[0].tolist())) == 2


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "a", "en", None, None, None), (None, "b", None, None, None, None)], SCHEMA)
    kept = toxicity.drop_toxic(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert kept.columns == docs.columns and kept.count() == 2


def test_texts_are_not_stored_and_rows_with_one_id_are_judged_apart(spark, monkeypatch):
    tables, store = [], toxicity.stored
    monkeypatch.setattr(toxicity, "stored", lambda df, name: tables.append(store(df, name)) or tables[-1])
    # "grumbolt" stands in for an insult, made up for the test.
    rows = [(i, "stone river " + ("grumbolt" if i % 2 else "tree"), "en", None, None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, toxic int")
    twice = [(i, text, "en", "new", None, None) for i in (900, None) for text in ("river grumbolt", "river tree")]
    kept = toxicity.drop_toxic(spark.createDataFrame(rows + twice, SCHEMA), labels)
    assert {(r.doc_id, r.text) for r in kept.where(F.col("source") == "new").collect()} == \
        {(900, "river tree"), (None, "river tree")}
    assert kept.where("source is null").count() == 200
    assert [kind for table in tables for _, kind in table.dtypes if "string" in kind] == []
