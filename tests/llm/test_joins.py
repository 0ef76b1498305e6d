from driftwatch.llm.joins import split_by_keys


def test_rows_with_a_key_are_always_possible_and_few_others_are(spark):
    rows = spark.range(20_000).selectExpr("id as word", "if(id % 5 = 0, null, 'x') as possible")
    keys = spark.range(0, 20_000, 10)
    first, second = split_by_keys(rows, "word", keys)
    found, others = [r.word for r in first.collect()], [r.word for r in second.collect()]
    assert first.columns == second.columns == rows.columns
    assert sorted(found + others) == list(range(20_000))
    assert not any(i % 10 == 0 for i in others)
    assert len(found) < 2_100
    assert split_by_keys(rows, "word", keys.limit(0))[1].count() == 20_000
