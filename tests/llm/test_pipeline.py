import corpus_pipeline


def test_near_duplicates_go_and_texts_with_one_id_stay(spark):
    # texts made up for the test
    texts = [" ".join(f"{c}{k}" for k in range(60)) for c in "abcd"]
    rows = [
        (1, texts[0], "x"),
        (1, texts[1], "x"),
        (2, texts[0] + " more", "y"),
        (3, texts[2], None),
        (3, texts[2], None),
        (4, None, "x"),
        (5, "", "x"),
        (6, texts[3].upper(), "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.doc_id, r.text or "") for r in kept.collect())
    alike = [row for row in got if row[1].startswith("a0")]
    assert alike in ([(1, texts[0])], [(2, texts[0] + " more")])
    assert [row for row in got if row not in alike] == [(1, texts[1]), (3, texts[2]), (4, ""), (5, ""), (6, texts[3].upper())]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
