"""Byte-level BPE tokenization that encodes each distinct word in the corpus exactly once.

1. Split texts into pre-tokens ("words"). Each chunk of several megabytes is dictionary-encoded into its
   distinct words and a `layout` holding the word index at each position.
2. Hash-partition the words by `route`, so all occurrences of a word reach one task, which encodes it once.
3. Shuffle the token ids back, join them to their chunk, and restore the original word order.

One row per word and position would be many times the size of the corpus, so words with the same chunk
and route are packed into one compressed row. The layouts are stored in a table bucketed by chunk, which
the join reads without a shuffle. Each word is shuffled once per chunk, regardless of its frequency.
"""

import heapq
import uuid
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, inline

from tillscope.llm.batches import (
    lengths_to_offsets,
    positions_by_value,
    slice_by_size,
    split_batches,
)
from tillscope.llm.columns import text_or_empty
from tillscope.llm.vocabulary import SPLIT_PATTERN, Ranks
from tillscope.operators.joins import get_shuffle_partitions
from tillscope.workspace import make_unique_path

CHUNK_BYTES = 8 << 20

_IDS_PER_BATCH = 1 << 19
# This byte never occurs in UTF-8.
_WORD_SEPARATOR = b"\xff"


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    id_column: str = "doc_id",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each row of `docs`, returning its `doc_id` and token `ids` without special tokens.

    Null or empty text gives an empty array. Duplicate rows and rows with a null id are encoded like any
    other. Words and texts may be of any length, other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    id_type = texts.dtypes[0][1]
    chunks = _bucket_by_chunk(
        texts.mapInArrow(
            partial(
                _pretokenize_batches,
                pattern,
                get_shuffle_partitions(spark),
                chunk_bytes,
            ),
            f"chunk string, doc_ids array<{id_type}>, n_words binary, layout binary, routes binary,"
            " parcels array<struct<route: int, words: binary>>",
        )
    )
    word_groups = (
        chunks.select("chunk", inline("parcels"))
        .repartition("route")
        .sortWithinPartitions("route")
    )
    encode_words = partial(_encode_words, spark.sparkContext.broadcast(ranks))
    encoded = word_groups.mapInArrow(
        encode_words, "chunk string, route int, ids binary"
    )
    cogrouped = (
        chunks.drop("parcels").groupBy("chunk").cogroup(encoded.groupBy("chunk"))
    )
    return cogrouped.applyInArrow(_reassemble, f"doc_id {id_type}, ids array<int>")


def _bucket_by_chunk(chunks: DataFrame) -> DataFrame:
    """Write a table bucketed by chunk to the shared directory and read it back.

    Bucketing requires a catalog entry, which can be dropped once the table has been resolved.
    """
    spark = chunks.sparkSession
    table_name = f"word_chunks_{uuid.uuid4().hex}"
    n_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = chunks.write.bucketBy(n_buckets, "chunk").option(
        "path", make_unique_path(spark, "word-chunks")
    )
    writer.saveAsTable(table_name, format="parquet")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance compresses small values better."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<u4").ravel()


def _pretokenize_batches(
    pattern: str, n_routes: int, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(
        partial(_pretokenize_chunk, pattern, n_routes),
        split_batches(batches, chunk_bytes),
    )


def _pretokenize_chunk(
    pattern: str, n_routes: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Dictionary-encode a chunk into one row, indexing words by descending frequency to keep the layout small."""
    find_words = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    word_indices = array("i")
    n_words = []
    for text in docs["text"]:
        words = find_words(text.as_py())
        word_indices.extend(map(word_to_index.__getitem__, words))
        n_words.append(len(words))
    by_frequency = np.argsort(-np.bincount(word_indices), kind="stable")
    distinct_words = np.fromiter(word_to_index, object)[by_frequency]
    routes = (
        np.fromiter(map(zlib.crc32, map(str.encode, distinct_words)), np.uint32)
        % n_routes
    )
    word_groups = [
        (
            route,
            zstandard.compress(
                _WORD_SEPARATOR.join(map(str.encode, distinct_words[indices]))
            ),
        )
        for route, indices in positions_by_value(routes).items()
    ]
    return pa.record_batch(
        {
            "chunk": [uuid.uuid4().hex],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "n_words": [_compress(np.array(n_words))],
            "layout": [
                _compress(
                    np.argsort(by_frequency).astype(np.uint32)[np.asarray(word_indices)]
                )
            ],
            "routes": [_compress(routes)],
            "parcels": pa.array(
                [word_groups],
                pa.list_(pa.struct({"route": pa.int32(), "words": pa.binary()})),
            ),
        }
    )


class _WordEncodingCache(dict):
    """Lazy cache of each word's token ids, packed as uint32 `2 * id` with the low bit set on the last token."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks = ranks

    def __missing__(self, word: bytes) -> bytes:
        flagged_ids = array(
            "I", [2 * token_id for token_id in merge_bytes(word, self.ranks)]
        )
        flagged_ids[-1] += 1
        return self.setdefault(word, flagged_ids.tobytes())


def _encode_words(
    ranks: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode compressed word groups. Input is sorted by route, so only the current route's words are cached."""
    current_route, cache = None, None
    for batch in batches:
        packed_ids = []
        for route, packed_words in zip(batch["route"].to_pylist(), batch["words"]):
            if route != current_route:
                current_route = route
                cache = _WordEncodingCache(ranks.value)
            words = zstandard.decompress(packed_words.as_py()).split(_WORD_SEPARATOR)
            packed_ids.append(
                _compress(
                    np.frombuffer(b"".join(map(cache.__getitem__, words)), np.uint32)
                )
            )
        yield batch.select(["chunk", "route"]).append_column(
            "ids", pa.array(packed_ids, pa.binary())
        )


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Return a word's token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Tokens are indexed by their start offset. `end` is 0 for offsets that no longer start a token.
    end = [*range(1, size + 1), 0]
    previous = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not middle or end[middle] != stop:
            continue
        end[start], end[middle], previous[stop] = stop, 0, start
        if start and (rank := ranks.get(word[previous[start] : stop])) is not None:
            heapq.heappush(heap, (rank, previous[start], stop))
        if stop < size and (rank := ranks.get(word[start : end[stop]])) is not None:
            heapq.heappush(heap, (rank, start, end[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(end) if stop]


def _reassemble(chunk: pa.Table, encoded: pa.Table) -> pa.Table:
    """Rebuild each document's token ids from the chunk's layout and its encoded distinct words."""
    n_words, layout, routes = (
        _decompress(chunk[name][0].as_py()) for name in ("n_words", "layout", "routes")
    )
    ids_by_route = map(_decompress, encoded.sort_by("route")["ids"].to_pylist())
    flagged_ids = np.concatenate([np.empty(0, np.uint32), *ids_by_route]).astype(
        np.int32
    )
    encoded_positions = np.argsort(np.argsort(routes, kind="stable"))
    word_ends = (np.flatnonzero(flagged_ids & 1) + 1).astype(np.int32)
    token_counts = np.diff(word_ends, prepend=np.int32(0))[encoded_positions][layout]
    offsets = lengths_to_offsets(token_counts).astype(np.int32)
    # A token's offset from the end of its word is the same in the output as in `flagged_ids`.
    source_indices = np.repeat(
        word_ends[encoded_positions][layout] - offsets[1:], token_counts
    )
    source_indices += np.arange(len(source_indices), dtype=np.int32)
    ids = pa.ListArray.from_arrays(
        offsets[lengths_to_offsets(n_words)], (flagged_ids >> 1)[source_indices]
    )
    return pa.table({"doc_id": chunk["doc_ids"][0].values, "ids": ids})


def decode(spark: SparkSession, ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes; null if the array is null or contains a null or unknown id.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is broadcast. This preserves
    token order without a shuffle or sort.
    """
    token_bytes = pa.table(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks.keys())}
    )
    broadcast_vocab = spark.sparkContext.broadcast(token_bytes)

    def decode_batch(batch: pa.Array) -> pa.Array:
        row_slices = slice_by_size(
            batch.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        decoded = [
            _decode_token_ids(batch[row_slice], broadcast_vocab.value)
            for row_slice in row_slices
        ]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    return arrow_udf(decode_batch, "binary")(ids)


def _decode_token_ids(ids: pa.ListArray, token_bytes: pa.Table) -> pa.Array:
    vocab_indices = pc.index_in(ids.flatten(), token_bytes["id"])
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    tokens = token_bytes["bytes"].combine_chunks().take(vocab_indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
    )
