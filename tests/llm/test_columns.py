from collections import Counter

from tillscope.llm.columns import sample_per_group


def test_sample_is_capped_per_group_and_ignores_duplicates_and_partitioning(spark):
    df = spark.range(5000).selectExpr("id < 3 AS is_rare", "id")
    sample = sample_per_group(df, "is_rare", 42).collect()
    assert Counter(row.is_rare for row in sample) == {True: 3, False: 40}
    assert sorted(
        sample_per_group(df.union(df).repartition(7), "is_rare", 42).collect()
    ) == sorted(sample)
