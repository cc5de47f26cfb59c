import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    read_sample_rows,
    brute_force_components,
    with_extra_columns,
)
from tillscope.llm import queries
from tillscope.llm.embedding_dedup import HashTables, link_vectors

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_link_vectors(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = brute_force_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_sample_embeddings_match_brute_force(spark, small_dir):
    rows = sorted(
        read_sample_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_link_vectors(np.array([row["embedding"] for row in rows]))
    assert_same_rows(queries.near_duplicate_embeddings(spark, small_dir), expected)


def test_clusters_over_task_limit_have_no_missing_or_duplicate_links(spark):
    """A dense cluster sits inside a sparse one whose pairwise similarities straddle the threshold."""
    rng = np.random.default_rng(0)
    centroid = l2_normalize(rng.normal(size=32))
    stddev = np.repeat([0, 0.01, 0.058, 10], [20, 150, 150, 200])
    vectors = rng.permutation(
        centroid + stddev[:, None] * rng.normal(size=(len(stddev), 32))
    )
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    assert_same_rows(
        link_vectors(df, recall=1 - 1e-9, task_vectors=120),
        brute_force_link_vectors(vectors),
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base, other = l2_normalize(rng.normal(size=(2, 2000, 64)))
    orthogonal = l2_normalize(other - (other * base).sum(axis=1, keepdims=True) * base)
    cosines = np.repeat([0.9 + 1e-9, 0.9 - 1e-9], 1000)[:, None]
    vectors = np.concatenate(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    duplicates = (
        link_vectors(spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA))
        .filter("NOT kept")
        .collect()
    )

    assert all(
        row.component_id == row.vec_id - 2000 < 1000 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 970


def test_lsh_hash_and_table_counts_grow_with_input_size():
    small, large = (
        HashTables.sized_for(n_vectors, 0.9, 0.99) for n_vectors in (10**4, 10**9)
    )
    assert small.n_hashes < large.n_hashes and small.n_tables < large.n_tables < 500


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    parallel_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        *enumerate([*invalid_vectors, [1.0, 1.0, 0.0], [-1.0, -1.0]]),
        *parallel_rows,
    ]
    df = with_extra_columns(spark.createDataFrame(rows, SCHEMA), "mask", "kept")

    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors) + 2)
    ]
    assert_same_rows(
        link_vectors(df),
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)],
    )
    assert link_vectors(df.limit(0)).isEmpty()
