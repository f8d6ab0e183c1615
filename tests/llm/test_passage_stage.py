from tessera.llm.phrases import cut_known_passages


def test_texts_are_cut_and_other_columns_stay(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, "a\n" + passage, "en", 7, "m"), (2, passage, "de", 8, "m"), (3, "é  b " + passage, None, None, "m"),
            (4, None, "fr", None, "m"), (5, "", "fr", 0, "m"), (None, passage, "fr", 1, "m")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars bigint, _marks_ string")
    got = cut_known_passages(docs)
    assert got.columns == docs.columns
    want = [r for r in rows if r[0] not in (2, 3)] + [(3, "é b", None, None, "m")]
    fixed = [(*r[:3], 3, r[4]) if r[0] == 3 else r for r in want]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(fixed, key=str)
