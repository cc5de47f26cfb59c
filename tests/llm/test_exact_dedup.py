import random
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns
from tillscope.llm import exact_dedup, queries, queries_sql


def assert_equals_grouping_by_text(marked_df, ids, texts):
    groups = defaultdict(list)
    for doc_id, text in zip(ids, texts):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = []
    for members in groups.values():
        keep_id = min(
            (doc_id for doc_id in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, keep_id, len(members), doc_id == keep_id) for doc_id in members
        ]
    assert_same_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_sample_documents_match_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, small_dir),
        queries_sql.EXACT_DUPLICATES,
        small_dir,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_distinguishes_texts_sharing_hot_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_COPIES_PER_SHARD", 20)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaaaé \n", k=rng.randrange(11))) for _ in range(1500)
    ]
    marked_df = exact_dedup.mark_duplicates(
        make_documents_df(spark, texts), block_bytes=2
    )
    assert_equals_grouping_by_text(marked_df, range(len(texts)), texts)


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 30_000,
        "z" * 29_999 + "y",
        "a",
        "a",
        "b",
        "a",
        "nameless",
        " a",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 2), -5, -5, -5, None, None, 99]
    docs = with_extra_columns(
        make_documents_df(spark, texts, ids), "name", "block", "kept"
    )
    marked_df = exact_dedup.mark_duplicates(docs, block_bytes=8192)

    assert marked_df.columns == [*docs.columns, "keep_id", "group_size"]
    assert_equals_grouping_by_text(marked_df.filter("name = 'name'"), ids, texts)
    assert exact_dedup.mark_duplicates(docs.limit(0)).isEmpty()
