"""Queries that run the corpus operators with production settings on the full tables in a data directory.

* `documents`: `doc_id`, `text`, `lang`, `source` (the site) and `n_chars`.
* `labels`: `doc_id` and `toxic` (0 or 1), for a subset of the documents.
* `embeddings`: `vec_id` and `embedding`.
* `pages`: `page_id`, `url` and `html`.

Vocabulary files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from tillscope.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    pii,
    toxicity,
    warc,
)
from tillscope.llm.pii_patterns import KINDS
from tillscope.llm.vocabulary import read_ranks, get_tokenizer_path
from tillscope.queries.dataset import path
from tillscope.workspace import checkpoint, scratch_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for documents whose `doc_id` hashes to `fold`. Fold assignment is deterministic."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those repeated across many pages of the same site, from each document."""
    cleaned = line_dedup.drop_boilerplate(
        table(spark, data_dir, "documents"), host=col("source")
    )
    return cleaned.select("doc_id", "source", "text", "n_lines_dropped")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    weights = toxicity.train(
        docs, table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs, weights).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.encode(table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(bpe.decode(spark, "ids", ranks), 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", in_fold(2, 4))
    profiles = language_id.learn_profiles(docs.filter("NOT held_out"))
    return language_id.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the regex matches."""
    docs = table(spark, data_dir, "documents")
    serialize_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return pii.find_spans(docs, pii.train(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({serialize_spans('base_spans')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = packing.chunk_documents(docs, get_tokenizer_path("byte_bpe_50k.json"))
    return packing.pack(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for all documents packed into sequences of 1,024 tokens."""
    return build_packing_manifest(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.link_documents(
        table(spark, data_dir, "documents"), count_links=True
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster (cosine similarity >= 0.9) and whether it is retained."""
    return embedding_dedup.link_vectors(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files and read back each page's record metadata."""
    with scratch_folder(spark, "archives") as archive_dir:
        warc.write_archives(
            warc.deduplicate(table(spark, data_dir, "pages")), archive_dir
        )
        headers = checkpoint(
            warc.read_archives(spark, archive_dir).selectExpr(
                "page_id",
                "bigint(length(payload)) AS payload_bytes",
                "payload_digest",
                "record_type",
            )
        )
    return warc.resolve_revisits(headers, inherited=["payload_bytes"])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    digest = sha2(exact_dedup.collapse_whitespace("text"), 256)
    marked = exact_dedup.mark_duplicates(
        table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
