"""The insult and the email address in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import make_documents_df, make_random_text, with_extra_columns
from tillscope.workspace import checkpoint, stage_as_parquet


def write_corpus(spark, corpus_dir, texts, labels):
    docs_df = make_documents_df(
        spark, texts, lang=[None] * len(texts), source=["site"] * len(texts)
    )
    docs_df = with_extra_columns(
        docs_df.withColumn("n_chars", length("text").cast("long")),
        "score",
        "spans",
        "doc",
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return stage_as_parquet(docs_df, str(corpus_dir / "documents.parquet"))


@pytest.fixture
def stage_inputs(monkeypatch):
    inputs = []

    def capture_input(stage_fn):
        return lambda spark, docs_df, sf_dir: inputs.append(
            checkpoint(docs_df)
        ) or stage_fn(spark, docs_df, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    return inputs


def test_each_stage_receives_previous_stage_output(spark, tmp_path, stage_inputs):
    clean = [make_random_text(60, seed) for seed in range(100)]
    toxic = [f"{make_random_text(30, seed)} blorg" for seed in range(100, 130)]
    pii_text = f"{make_random_text(5000, 200)} write to kwe@mail.example.com"
    # The near-duplicate only matches its original after boilerplate removal.
    boilerplate = make_random_text(40, 300)
    near_duplicate = f"{clean[50]} more"
    texts = [
        *(f"{boilerplate}\n{text}" for text in clean[:9]),
        *clean[9:],
        *toxic,
        f"{boilerplate}\n{near_duplicate}",
        pii_text,
        None,
        "",
    ]
    docs_df = write_corpus(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 125)],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    non_toxic = {doc_id: text for doc_id, text in enumerate(texts) if text not in toxic}
    without_boilerplate = non_toxic | dict(enumerate(clean)) | {130: near_duplicate}
    deduplicated = {
        doc_id: text for doc_id, text in without_boilerplate.items() if doc_id != 130
    }
    redacted = deduplicated | {131: pii_text.replace("kwe@mail.example.com", "<EMAIL>")}
    for stage_df, expected in zip(
        stage_inputs[1:],
        [non_toxic, without_boilerplate, deduplicated, redacted],
        strict=True,
    ):
        assert stage_df.schema == docs_df.schema
        valid_df = stage_df.filter(
            "n_chars <=> length(text) AND score = 'score' AND spans = 'spans'"
        )
        assert dict(valid_df.select("doc_id", "text").collect()) == expected
    assert {row.doc_id for row in packed_df.collect()} == set(redacted)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
