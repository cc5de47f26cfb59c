"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_sample_rows,
    with_extra_columns,
)
from tillscope.llm import pii, queries
from tillscope.llm.pii_patterns import KINDS, is_valid, find_pattern_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid_match(kind, value):
        digits = [int(char) for char in value if char.isdigit()]
        if kind == "card":
            luhn = sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(reversed(digits))
            )
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def network(spark, large_dir):
    return pii.train(queries.table(spark, large_dir, "documents"))


def test_optimized_patterns_match_reference_on_random_text():
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        ".1",
        ".0255",
        ".256",
        "-",
        " ",
        "+",
        "+1",
        "(",
        "é",
        "_",
        "4111",
        "1111",
        "0000",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_pattern_spans(text) == find_reference_spans(text), text


def test_patterns_run_in_linear_time_on_long_inputs():
    assert (
        find_pattern_spans(
            f"{'a' * 10**6} {'7' * 10**6}.1.1.1 {'a@' * 10**5} +1{' ' * 10**6}"
        )
        == []
    )
    assert is_valid("email", address := "a [at] b" + "-.-a (dot) c" * 10**5)
    assert not is_valid("email", f"{address}!")


def test_sample_documents_match_reference_spans_without_false_positives(
    spark, medium_dir
):
    expected = []
    for doc in read_sample_rows(medium_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.personal_data(spark, medium_dir), expected)


def test_model_detects_unseen_spans_across_window_boundaries(network):
    values = [
        "kwe.17@mail2.example.com",
        "93.184.216.34",
        "4111111111111111",
        "+1 (415) 555-0134",
    ]
    texts = [
        f"{make_random_text(200, pos)[:pos]} {values[pos % 4]} {make_random_text(150, -pos)}"
        for pos in range(400, 560)
    ]
    predictions = pii.tag_texts(network, texts)
    assert sum(
        find_reference_spans(text)[0] in spans
        for text, spans in zip(texts, predictions)
    ) >= 0.95 * len(texts)


def test_detects_alternate_formats_and_redacts_all_spans(spark, network):
    redactions = {
        "call (415) 555-0134 or": "call <PHONE> or",
        "host 10[.]20[.]33[.]4 is": "host <IP> is",
        "paid 4111.1111.1111.1111 for": "paid <CARD> for",
        "to kwe.17(at)mail2.example.com and": "to <EMAIL> and",
        "\U0001f600 a@1.2.3.4 and b@c.de": "\U0001f600 <EMAIL> and <EMAIL>",
        f"{make_random_text(30_000, 0)} 1.2.3.4": f"{make_random_text(30_000, 0)} <IP>",
        **{
            text: text
            for text in [
                "order 4111111111111112 of version 2.0 on 2024-01-02",
                *EDGE_CASE_TEXTS,
            ]
        },
    }
    docs = with_extra_columns(make_documents_df(spark, list(redactions) * 2), "spans")
    assert_same_rows(
        pii.redact(docs, network).select("doc_id", "text"),
        enumerate(list(redactions.values()) * 2),
    )
    assert (
        pii.find_spans(docs, network).filter("size(spans) > size(base_spans)").count()
        == 8
    )


def test_falls_back_to_patterns_without_valid_training_data(spark):
    empty_df = make_documents_df(spark, [])
    invalid_rows = [
        (None, None),
        ("", [None, ("ip", None, 1), ("ip", 0, 9)]),
        ("ab", [("shoe size", 0, 1), ("ip", 1, 1)]),
    ]
    train_df = spark.createDataFrame(
        invalid_rows,
        "text string, marks array<struct<kind string, start int, end int>>",
    )
    assert pii.tag_texts(pii.train(train_df, "marks", steps=20), ["ab"]) == [[]]
    network = pii.train(empty_df, steps=20)
    [row] = pii.find_spans(make_documents_df(spark, ["at 1.2.3.4"]), network).collect()
    assert row.spans == row.base_spans == [("ip", 3, 10)]
    assert pii.find_spans(empty_df, network).isEmpty()
