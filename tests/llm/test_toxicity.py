"""These tests use nonsense words in place of real insults."""

import math
import random
import zlib

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_sample_rows,
    with_extra_columns,
)
from tillscope.llm import queries, toxicity

LABELS = "doc_id long, toxic int"


def test_classifies_held_out_sample_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_dir, "labels")
    }
    scores = queries.toxicity_scores(spark, large_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )

    held_out = scores[scores.held_out]
    positive_rate_by_label = held_out.groupby(
        held_out.doc_id.map(true_labels)
    ).predicted.mean()
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_single_ftrl_step_matches_manual_calculation():
    """With zero weights the error is -1/2, so feature values 4 and 1 have gradients -2 and -1/2."""
    ftrl = toxicity.FtrlConfig(alpha=0.5, beta=1, l1=1, l2=2, epochs=1)
    weights = ftrl.fit([np.array([0, 1])], np.array([True]), np.array([4.0, 1.0, 9.0]))
    assert weights.tolist() == [(2 - 1) / ((1 + 2) / 0.5 + 2), 0, 0]


def test_sparse_model_learns_word_order_and_skip_grams(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_SHARD_BYTES", 50_000)
    monkeypatch.setattr(toxicity, "_LEARNER_EXAMPLES", 250)
    rng = random.Random(0)
    label_by_template = {
        "you blorg": 1,
        "go {} zarf": 1,
        "blorg you": 0,
        "zarf {} go": 0,
        "{}": 0,
    }
    templates = rng.choices(list(label_by_template), k=600)
    texts = [
        f"{make_random_text(15, n)} {template.format(make_random_text(1, -n))} {make_random_text(15, n + 999)}"
        for n, template in enumerate(templates)
    ]
    edge_case_labels = [(None, 1), (0, None), (10_000, 1), (600, 0), (601, 0), (601, 0)]
    labels_df = spark.createDataFrame(
        [*enumerate(map(label_by_template.get, templates)), *edge_case_labels], LABELS
    )
    docs_df = with_extra_columns(
        make_documents_df(spark, [*texts, None, ""]), "toxic", "turn"
    )
    weights = toxicity.train(docs_df, with_extra_columns(labels_df, "text"))
    assert len(weights) < 50
    assert weights == pytest.approx(toxicity.train(docs_df.repartition(5), labels_df))

    toxic = ["YOU, blorg!", "go away zarf", f"{make_random_text(20_000, 5)} you blorg"]
    eval_df = with_extra_columns(
        make_documents_df(
            spark, [*toxic, *toxic, "blorg you", "zarf now go", *EDGE_CASE_TEXTS[4:]]
        ),
        "score",
    )
    assert_same_rows(
        toxicity.score(eval_df, weights).where("predicted = 1").select("text"),
        zip(toxic * 2),
    )


def test_detects_rare_insults_regardless_of_sharding(spark, monkeypatch):
    """Each insult appears in ten texts, so an eighth of the sample usually contains it at most once."""
    insults = [f"blorg{n}" for n in range(30)]
    texts = [
        f"{make_random_text(20, n)} {insult}"
        for n, insult in enumerate(insults * 10 + [""] * 1300)
    ]
    labels_df = spark.createDataFrame(
        [(n, int("blorg" in text)) for n, text in enumerate(texts)], LABELS
    )
    eval_texts = [
        f"{make_random_text(20, 9000 + n)} {insult}"
        for n, insult in enumerate(insults + [""] * 100)
    ]

    def train_and_verify(n_shards, n_learners):
        monkeypatch.setattr(
            toxicity,
            "_SHARD_BYTES",
            math.ceil(sum(len(text) + 1 for text in texts) / n_shards),
        )
        if n_learners > 1:
            monkeypatch.setattr(toxicity, "_LEARNER_EXAMPLES", len(texts) // n_learners)
        weights = toxicity.train(make_documents_df(spark, texts), labels_df)
        flagged_df = toxicity.score(
            make_documents_df(spark, eval_texts), weights
        ).where("predicted = 1")
        assert_same_rows(flagged_df.select("text"), zip(eval_texts[: len(insults)]))
        return weights

    single_shard_weights = train_and_verify(n_shards=1, n_learners=1)
    for n_shards in (4, 8):
        assert train_and_verify(n_shards, n_learners=1) == single_shard_weights
    for n_learners in (4, 8):
        train_and_verify(8, n_learners)


def test_texts_without_words_are_scored_by_intercept_only(spark):
    scored_df = toxicity.score(
        make_documents_df(spark, [None, "", "?!"]), {0: math.log(3)}
    )
    assert_same_rows(scored_df.select("score", "predicted"), [(0.75, 1)] * 3)


def test_empty_training_set_predicts_non_toxic(spark):
    docs_df = make_documents_df(spark, ["you blorg"])
    weights = toxicity.train(docs_df, spark.createDataFrame([], LABELS))
    assert_same_rows(toxicity.score(docs_df, weights), [(0, "you blorg", 0.0, 0)])
    assert toxicity.score(docs_df.limit(0), weights).isEmpty()
