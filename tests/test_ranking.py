import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.builders import make_df
from tests.comparing import assert_same_rows
from tillscope.operators.ranking import compute_exact_quantiles, rank_rows
from tillscope.schema import COUNT, NUMBER, TEXT, build_schema

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_ranks_are_consecutive_across_partitions(spark):
    ranked_df = rank_rows(spark.range(5000).repartition(7), [desc("id")])
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    assert [tuple(row) for row in ranked_df.collect()] == [
        (5000 - n, n) for n in range(1, 5001)
    ]


def test_limit_returns_global_top_rows(spark):
    top_df = rank_rows(spark.range(5000).repartition(7), [desc("id")], limit=3)
    assert top_df.collect() == [(4999, 1), (4998, 2), (4997, 3)]


def test_quantiles_match_numpy_when_group_spans_partitions(spark):
    rng = random.Random(0)
    group_sizes = {"hot": 3000, "pair": 2, "single": 1, None: 40}
    rows = [
        {
            "group": group,
            "value": round(rng.gauss(0, 50), 1),
            "n": rng.choice([1, 1, 2, 30]),
        }
        for group, size in group_sizes.items()
        for _ in range(size)
    ]
    null_value_rows = [
        {"group": group, "value": None, "n": 99} for group in ("hot", "void")
    ]
    df = make_df(
        spark, rows + null_value_rows, build_schema(group=TEXT, value=NUMBER, n=COUNT)
    )
    probabilities = {"low": 0, "p05": 0.05, "median": 0.5, "p99": 0.99, "high": 1}

    def compute_expected_row(group):
        values = [
            row["value"]
            for row in rows
            if row["group"] == group
            for _ in range(row["n"])
        ]
        return group, *np.quantile(values, list(probabilities.values())).tolist()

    assert_same_rows(
        compute_exact_quantiles(df, ["group"], "value", probabilities, "n"),
        map(compute_expected_row, group_sizes),
    )


def test_median_interpolates_across_partitions(spark):
    df = spark.range(2).select((col("id") * 10.0).alias("value"))
    assert_same_rows(
        compute_exact_quantiles(df, [], "value", {"median": 0.5}), [(5.0,)]
    )
