from eventlens.llm import bag_minhash


def test_joining_classes_takes_one_row_per_text(spark, monkeypatch):
    # Made-up texts: edited copies of one text, which share many buckets.
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join([*words[:i], "edited", *words[i + 1:]]) for i in range(0, 300, 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    joined, written = [], bag_minhash.written

    def counted(df, name):
        table = written(df, name)
        if "new_root" in df._jdf.queryExecution().analyzed().toString():
            joined.append(table.count())
        return table

    monkeypatch.setattr(bag_minhash, "written", counted)
    rows = bag_minhash.near_duplicates(docs).collect()
    assert {(r.class_id, r.class_size) for r in rows} == {(0, len(texts))}
    assert joined and max(joined) == len(texts)
