import hashlib
import random

import pytest
import tiktoken

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_sample_rows,
    with_extra_columns,
)
from tillscope.llm import bpe, queries
from tillscope.llm.vocabulary import SPLIT_PATTERN, read_ranks, get_tokenizer_path


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_documents_match_tiktoken_and_round_trip(spark, small_dir, ranks):
    encode = make_reference_encoder(ranks)
    expected = []
    for doc in read_sample_rows(small_dir, "documents"):
        ids = encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)


def test_tied_and_overlapping_merges_match_tiktoken(ranks):
    rng = random.Random(0)
    encode_unsplit = make_reference_encoder(ranks, "(?s).+")
    for _ in range(5000):
        word = "".join(
            rng.choices(
                rng.choice(["a", "ab", "=-", "thein", "0é若"]), k=rng.randint(1, 40)
            )
        )
        assert bpe.merge_bytes(word.encode(), ranks) == encode_unsplit(word)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_round_trip_across_chunks(spark, name):
    ranks = read_ranks(get_tokenizer_path(name))
    unicode_text = "".join(
        f"a{chr(cp)}{chr(cp)} 1" for cp in [*range(0x800), *range(0x2000, 0x2070)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        *(make_random_text(50, seed) for seed in range(30)),
        "twin",
        "twin",
        "nameless",
    ]
    ids = [*range(len(texts) - 3), -1, -1, None]
    docs = with_extra_columns(make_documents_df(spark, texts, ids), "chunk", "ids")
    encoded_df = bpe.encode(docs, ranks, chunk_bytes=500)
    encode = make_reference_encoder(ranks)

    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(encoded_df.select("*", bpe.decode(spark, "ids", ranks)), expected)
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_null_or_empty_input_produces_no_tokens(spark, ranks, texts):
    assert_same_rows(
        bpe.encode(make_documents_df(spark, texts), ranks).select("ids"),
        [[[]]] * len(texts),
    )


def test_encode_does_not_shuffle_layouts(spark, ranks, capsys):
    bpe.encode(make_documents_df(spark, ["a b"]), ranks).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_decode_returns_null_for_unknown_ids_and_bytes_for_partial_utf8(spark, ranks):
    df = spark.createDataFrame(
        [[None], [[60_000]], [[None]], [[ranks[b"\xc3"]]]], "ids array<bigint>"
    )
    assert_same_rows(
        df.select(bpe.decode(spark, "ids", ranks)), [[None]] * 3 + [[b"\xc3"]]
    )
