import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_sample_rows,
    brute_force_components,
    with_extra_columns,
)
from tillscope.llm import jaccard_join, links, queries


def brute_force_link_documents(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    roots = brute_force_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice("xy")
    return " ".join(words)


def test_sample_documents_match_brute_force(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(small_dir, "documents")
    }
    result_df = queries.near_duplicate_documents(spark, small_dir)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(result_df, brute_force_link_documents(texts))


def test_chains_and_clusters_over_task_limit_have_no_missing_or_duplicate_links(
    spark, monkeypatch
):
    """The chain is a sliding window over one text, so links cross every split. The cluster cannot be split."""
    levels = []
    cut_regions = jaccard_join._cut_regions
    monkeypatch.setattr(
        jaccard_join,
        "_cut_regions",
        lambda *args: levels.append(args[1]) or cut_regions(*args),
    )
    rng = random.Random(0)
    words = make_random_text(900, 1).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 800, 4)]
    cluster = [
        apply_random_edits(make_random_text(150, 2), rng.randrange(5), rng)
        for _ in range(150)
    ]
    texts = rng.sample(chain + cluster, 350)

    result_df = jaccard_join.link_documents(
        make_documents_df(spark, texts), task_shingles=12_000, count_links=True
    )
    assert_same_rows(result_df, brute_force_link_documents(dict(enumerate(texts))))
    assert len(levels) >= 2


def test_near_duplicates_and_templated_pages_skip_pairwise_comparison(
    spark, monkeypatch
):
    """Pages with 12 page-specific words are exactly at the threshold. Longer pages link only to shorter ones."""
    row_counts = []
    assign_tiles = links._deal_into_tiles
    monkeypatch.setattr(
        links,
        "_deal_into_tiles",
        lambda *args: row_counts.append(assign_tiles(*args).count())
        or assign_tiles(*args),
    )
    rng = random.Random(0)
    suffix_lengths = [11, 12, 12, *[13] * 20, *[24] * 200]
    pages = [
        make_random_text(100, 0) + "".join(f" {page}.{n}" for n in range(n_words))
        for page, n_words in enumerate(suffix_lengths)
    ]
    texts = [
        *pages,
        make_random_text(150, 1),
        *(apply_random_edits(make_random_text(150, 1), 3, rng) for _ in range(200)),
    ]

    result_df = jaccard_join.link_documents(
        make_documents_df(spark, texts), task_shingles=12_000
    )
    assert_same_rows(
        result_df,
        [row[:3] for row in brute_force_link_documents(dict(enumerate(texts)))],
    )
    assert row_counts[0] < len(texts)


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_link_sets_matches_brute_force(percent):
    rng = random.Random(percent)
    sets = [
        set(range(start := rng.randrange(400), start + rng.randint(1, 40)))
        for _ in range(300)
    ]
    expected = [[100 * len(x & y) >= percent * len(x | y) for x in sets] for y in sets]
    assert (
        jaccard_join.link_sets(
            [np.array(sorted(shingles)) for shingles in sets], percent
        ).tolist()
        == expected
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_case_rows(spark):
    words = make_random_text(104, 3).split()
    long_text = make_random_text(30_000, 4)
    threshold_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    short_texts = ["A b", " a\vB ", "b a", "a b c d", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *threshold_texts,
        *short_texts,
        long_text,
        f"{long_text} more",
    ]
    docs = make_documents_df(
        spark, [*texts, texts[4], "a"], [*range(len(texts)), 4, None]
    )

    result_df = jaccard_join.link_documents(
        with_extra_columns(docs, "group", "n_shingles"), count_links=True
    )
    assert_same_rows(result_df, brute_force_link_documents(dict(enumerate(texts))))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.link_documents(make_documents_df(spark, [])).isEmpty()
