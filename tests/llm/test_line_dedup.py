import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import make_documents_df, with_extra_columns
from tillscope.llm import queries, queries_sql
from tillscope.llm.line_dedup import drop_boilerplate, url_host


def test_sample_documents_match_sql(spark, medium_dir):
    cleaned_df = queries.boilerplate_free_texts(spark, medium_dir)
    assert_matches_sql(cleaned_df, queries_sql.BOILERPLATE_FREE_TEXTS, medium_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_detects_boilerplate_per_host(spark):
    pages = [
        ("https://A.example/1", "menu\nhalf\n\n menu\r\none", "half\n\none", 2),
        ("http://a.example/2?x", "half\nmenu", "half", 1),
        ("https://a.example/3", "menu", "", 1),
        ("https://a.example/4", "echo\necho\necho\n", "echo\necho\necho\n", 0),
        ("https://b.example/1", "menu\n\ntwo", "menu\n\ntwo", 0),
    ]
    urls, texts, *_ = zip(*pages)
    cleaned_df = drop_boilerplate(
        make_documents_df(spark, texts, url=urls),
        url_host("url"),
        ratio=0.5,
        min_pages=2,
    )
    assert_same_rows(
        cleaned_df.select("text", "n_lines_dropped"), [page[2:] for page in pages]
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}\nad" for i in range(20_000))
    ids = [1, 1, 1, None, None, 2, 3]
    texts = ["ad\nx", "ad\nx", "y\nad", "ad\n", None, "", long_text]
    docs = with_extra_columns(
        make_documents_df(spark, texts, ids, source=[None] * 7),
        "host",
        "line",
        "n_lines_dropped",
    )
    cleaned_df = drop_boilerplate(docs, col("source"), ratio=0.5, min_pages=1)

    assert cleaned_df.columns == docs.columns
    expected = zip(
        ids,
        ["x", "x", "y", "", None, "", long_text.replace("\nad", "")],
        [1, 1, 1, 1, 0, 0, 20_000],
    )
    assert_same_rows(
        cleaned_df.filter("line = 'line'").select("doc_id", "text", "n_lines_dropped"),
        expected,
    )
    assert drop_boilerplate(docs.limit(0), col("source")).isEmpty()
