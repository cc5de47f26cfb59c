import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_sample_rows,
    with_extra_columns,
)
from tillscope.llm import packing, queries
from tillscope.llm.vocabulary import (
    read_tokenizer,
    make_text_encoder,
    get_tokenizer_path,
)


def make_reference_encoder(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(chunks, capacity):
    """Assert that chunks and sequence IDs are contiguous and sequences fit `capacity`. Return the padding ratio."""
    ordered = chunks.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        ordered.offset == end_offsets - ordered.length
    ).all() and end_offsets.max() <= capacity
    assert ordered.sequence_id.nunique() == ordered.sequence_id.max() + 1
    return 1 - ordered.length.sum() / (capacity * ordered.sequence_id.nunique())


def test_packs_every_sample_token_once_with_low_padding(spark, medium_dir):
    encode, expected = make_reference_encoder(), []
    for doc in read_sample_rows(medium_dir, "documents"):
        ids = np.array([*encode(doc["text"]), 0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append(
                (doc["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    packed_df = queries.packed_pieces(spark, medium_dir)

    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert assert_gapless(packed_df.toPandas(), 1024) < 0.015


@pytest.mark.parametrize(
    ("name", "as_ranks"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_both_encoder_backends_match_reference_tokenizer(name, as_ranks):
    tokenizer = read_tokenizer(get_tokenizer_path(name))
    rng = random.Random(0)
    assert isinstance(tokenizer, dict) == as_ranks
    encode = make_text_encoder(tokenizer)
    reference_encode = make_reference_encoder(name)
    random_texts = ["".join(rng.choices("aate  \n'=0é­ ", k=40)) for _ in range(2000)]
    for text in [*EDGE_CASE_TEXTS[1:], *random_texts]:
        assert encode(text).tolist() == reference_encode(text)


def test_encodes_over_a_million_consecutive_spaces():
    encode = make_text_encoder(read_tokenizer(get_tokenizer_path("byte_bpe_50k.json")))
    first_id, space_id, last_id = make_reference_encoder()("a  b")
    assert encode(f"a{' ' * 1_200_000} b").tolist() == [
        first_id,
        *[space_id] * 1_200_000,
        last_id,
    ]


def test_subset_sum_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        lengths = rng.choices(range(3, 41), k=rng.randint(1, 5)) * rng.randint(1, 2)
        sums = (
            sum(subset)
            for size in range(len(lengths) + 1)
            for subset in combinations(lengths, size)
        )
        solution = packing.solve_subset_sum(Counter(lengths), 40)
        assert solution <= Counter(lengths)
        assert sum(solution.elements()) == max(total for total in sums if total <= 40)


def test_packing_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 2 * 10**9) for length in range(1, 1025)}
    plan = list(packing.plan_sequences(histogram, 1024))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 4096


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_rows_round_trip_through_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "_PIECES_PER_SHARD", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(seed, seed) for seed in range(40)),
        "twin",
        "twin",
        "nameless",
    ]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 3), -1, -1, None]),
        "start",
        "length",
    )
    chunks_df = packing.chunk_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), capacity=24
    )
    packed_df = packing.pack(
        with_extra_columns(chunks_df, "rank", "piece", "offset"), capacity=24
    )
    assert_gapless(packed_df.toPandas(), 24)

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df, 24).collect()
    }
    actual = [
        (row.start, sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    encode = make_reference_encoder()
    all_ids = [np.array([*encode(text), 0], "<u4") for text in texts]
    assert_same_rows(
        actual,
        [
            (i, ids[i : i + 24].tobytes())
            for ids in all_ids
            for i in range(0, len(ids), 24)
        ],
    )


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    rows = [(0, 0, 4, bytes(16)), (1, 0, 5, bytes(20))]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences_df = packing.assemble_sequences(packed_df, capacity=6, pad_id=7)
    assert_same_rows(
        sequences_df, [(0, bytes(16), 4, [0]), (1, bytes(20) + b"\7\0\0\0", 5, [0])]
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            capacity=8,
        )
