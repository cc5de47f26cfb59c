"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "it's  two\r\n\tlines ",
    "Größe 若 \U0001f600 İ\u0085x\x1c\x1f  y\0",
    "<|endoftext|>",
    "12345 !!! $1 \\",
    "z" * 30_000,
]


def make_random_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnlkm", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_cols: Sequence,
) -> DataFrame:
    """Build a multi-partition documents DataFrame from `texts`. IDs are sequential from 0 by default."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_cols}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": ids, **columns})).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns set to their own names, to test column passthrough and name collisions."""
    return df.withColumns(
        {name: lit(name) for name in (*names, "_", "_id", "id", "a.b")}
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def brute_force_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest ID in its connected component by brute force."""
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
