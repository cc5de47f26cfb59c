"""Corpus pipeline: filter, clean, deduplicate and redact raw documents, then pack them into training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Null and empty texts pass through every stage and are packed as a single EOS
token. Text length is unbounded, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillscope.llm import jaccard_join, line_dedup, pii, toxicity
from tillscope.llm.queries import build_packing_manifest, table
from tillscope.operators.joins import materialize_with_join_hint
from tillscope.workspace import checkpoint, pass_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and drop the documents it predicts are toxic."""
    weights = toxicity.train(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return (
        toxicity.score(_wrap_rows(docs), weights)
        .filter("predicted = 0")
        .select("doc.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of the same source. No documents are dropped."""
    return _unwrap_with_new_text(
        line_dedup.drop_boilerplate(_wrap_rows(docs), host=col("doc.source"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster of exact and near duplicates. Rows sharing an ID are all kept or all dropped."""
    duplicate_ids = (
        jaccard_join.link_documents(docs)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        materialize_with_join_hint(duplicate_ids), "doc_id", "left_anti"
    ).to(docs.schema)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with a placeholder for its type. No documents are dropped."""
    return _unwrap_with_new_text(pii.redact(_wrap_rows(docs), pii.train(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest mapping each document chunk to its position in the training sequences."""
    return build_packing_manifest(docs)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a `doc` struct so that operator columns cannot overwrite the caller's columns."""
    return docs.select(struct("*").alias("doc"), "doc_id", "text")


def _unwrap_with_new_text(wrapped_df: DataFrame) -> DataFrame:
    doc = (
        col("doc")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return wrapped_df.select(doc.alias("doc")).select("doc.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is written to the shared directory as Parquet and read back. Only the final output
    is retained after the run.
    """
    docs = table(spark, sf_dir, "documents")
    with pass_tables(spark, "corpus") as materialize:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint(docs)
