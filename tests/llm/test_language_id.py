import zlib
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_sample_rows,
    with_extra_columns,
)
from tillscope.llm import language_id, queries


def build_reference_profile(text, size):
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def predict_reference_language(text, profiles, size):
    doc_profile = build_reference_profile(text, size)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else size
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return language, 1 - distance / (len(doc_profile) * size)


def test_predicts_language_of_held_out_sample_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(medium_dir, "documents")
    }
    predictions = queries.predicted_languages(spark, medium_dir).collect()

    assert_same_rows(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_edge_case_predictions_and_scores_match_reference(spark):
    """The first two languages share the same training text, so their scores always tie."""
    train_texts = {
        "b": make_random_text(200, 1),
        "a": make_random_text(200, 1),
        "c": "Größe zwölf 若 zz it's two lines",
    }
    train_df = make_documents_df(
        spark,
        [*train_texts.values(), None, "123", "zzzz"],
        lang=[*train_texts, "d", "e", None],
    )
    profiles = language_id.learn_profiles(
        with_extra_columns(train_df, "ngram", "rank"), size=40
    )
    assert set(profiles) == set(train_texts)

    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(30, 2),
        make_random_text(30, 2),
        make_random_text(20_000, 3),
    ]
    docs = with_extra_columns(make_documents_df(spark, texts), "score")
    reference_profiles = {
        lang: build_reference_profile(text, 40) for lang, text in train_texts.items()
    }
    result_df = language_id.identify_language(docs, profiles, size=40).select(
        "text", "lang_pred", "score"
    )
    assert_same_rows(
        result_df,
        [
            (text, *predict_reference_language(text, reference_profiles, 40))
            for text in texts
        ],
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    profiles = language_id.learn_profiles(empty_df)
    assert_same_rows(
        language_id.identify_language(make_documents_df(spark, ["word"]), profiles),
        [(0, "word", "und", 0.0)],
    )
    assert language_id.identify_language(empty_df, profiles).isEmpty()


def test_rejects_too_many_languages_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="over 2 different values"):
        language_id.learn_profiles(
            make_documents_df(spark, ["word"] * 3, lang=["a", "b", "c"])
        )
