import pytest

from hoodreach.operators import sieve


@pytest.mark.parametrize(("words", "most_passed"), [(sieve.WORDS, 105), (4, 1000)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most_passed):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(2000).selectExpr("id", "nullif(id, 0) AS key")
    split_dfs = sieve.split_by_bloom_filter(df, df.filter("id % 20 = 0"), ["key"])
    candidate_ids, rejected_ids = (
        [row.id for row in split_df.collect()] for split_df in split_dfs
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(2000))
    assert (
        set(range(0, 2000, 20)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passed
    )
