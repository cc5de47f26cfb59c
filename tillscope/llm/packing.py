"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Documents are split only when they exceed the sequence length. Packing depends only on chunk lengths, so
it is planned on the length histogram, whose size depends on the sequence length and not on the corpus.
Each chunk's slot in the plan is derived from its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, when

from tillscope.llm.batches import split_batches
from tillscope.llm.columns import text_or_empty
from tillscope.llm.vocabulary import read_tokenizer, make_text_encoder
from tillscope.operators.frames import aggregate, with_columns, create_literal_df
from tillscope.schema import COUNT, build_schema
from tillscope.workspace import checkpoint

SEQUENCE_LENGTH = 1024

_PIECES_PER_SHARD = 1000
_SLOT_SCHEMA = build_schema(
    **dict.fromkeys(
        (
            "length",
            "first_rank",
            "n_pieces",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ),
        COUNT,
    )
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it into chunks of at most `capacity` tokens.

    A chunk has `doc_id`, `start`, `length`, `doc_tokens` and `ids`, which holds little-endian unsigned
    32-bit integers. A null or empty text yields only `end_id`. Duplicate rows and rows with null ids are
    chunked like any other row, other columns are ignored, and empty input gives empty output.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = docs.select(
        col(id_column).alias("doc_id"), text_or_empty(text).alias("text")
    )
    schema = f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(
        partial(_tokenize_and_chunk, tokenizer, capacity, end_id), schema
    )


def _tokenize_and_chunk(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    end_token = np.array([end_id], "<u4")
    for batch in split_batches(batches):
        encode = encode or make_text_encoder(tokenizer.value)
        chunks = []
        for row, text in enumerate(batch["text"].to_pylist()):
            token_ids = np.concatenate([encode(text), end_token], dtype="<u4")
            for start in range(0, len(token_ids), capacity):
                chunk = token_ids[start : start + capacity]
                chunks.append((row, start, len(chunk), len(token_ids), chunk.tobytes()))
        rows, *columns = map(pa.array, zip(*chunks))
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        yield pa.record_batch([batch["doc_id"].take(rows), *columns], names)


def pack(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence, without gaps.

    Chunks require `doc_id`, `start` and `length`. Other columns pass through one shuffle; existing
    `sequence_id` and `offset` columns are overwritten. Chunks of equal length are assigned slots in an
    order that depends only on `doc_id` and `start`, and duplicates each get a slot. Empty input gives
    empty output.

    Raises:
        ValueError: If a length is null or not between 1 and `capacity`.
    """
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    # Safe to broadcast: the plan has a few rows per length, regardless of the number of chunks.
    slots = create_literal_df(
        chunks.sparkSession, _SLOT_SCHEMA, _slots(plan_sequences(histogram, capacity))
    )
    candidate_slots = with_columns(
        _rank_within_length(chunks).join(broadcast(slots), "length"),
        turn="rank - first_rank",
    )
    return candidate_slots.filter("turn >= 0 AND turn < n_pieces").selectExpr(
        "piece.*",
        "first_sequence + turn DIV per_sequence AS sequence_id",
        "first_offset + turn % per_sequence * length AS offset",
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0. Most are full length, so each length is sharded to avoid skew."""
    rows = chunks.selectExpr("struct(*) AS piece", "length")
    n_shards = f"least(ceil(count(*) / {_PIECES_PER_SHARD}), ceil(sqrt(count(*))))"
    shard_counts = broadcast(aggregate(rows, ["length"], n_shards=n_shards))
    sharded = with_columns(
        rows.join(shard_counts, "length"),
        shard="pmod(xxhash64(piece.doc_id, piece.start), n_shards)",
    )
    shard_offsets = with_columns(
        aggregate(sharded, ["length", "shard"], size="count(*)"),
        before="sum(size) OVER (PARTITION BY length ORDER BY shard) - size",
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "piece.doc_id", "piece.start"
    )
    with_offsets = sharded.join(shard_offsets, ["length", "shard"])
    return with_offsets.select(
        "piece",
        "length",
        (col("before") + row_number().over(shard_window) - 1).alias("rank"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and their sequence counts until the histogram is exhausted.

    Each pattern starts from the longest remaining chunk, which would otherwise be left unpaired at the end
    (Fleszar and Hindi, 2002). A pattern remains the best fit while its chunks are available, so all its
    repeats are emitted at once.
    """
    remaining = Counter(histogram)
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + solve_subset_sum(
            remaining - longest, capacity - max(remaining)
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining -= Counter(
            {length: count * repeats for length, count in pattern.items()}
        )
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum that does not exceed `capacity`.

    Bit s of `reachable_sums` is set if some multiset sums to s. Long chunks are tried first, which saves
    the short ones for gaps that nothing else fills.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(available, reverse=True):
        steps.append((length, reachable_sums))
        for _ in range(min(available[length], capacity // length)):
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break

    subset = Counter()
    total = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        while not (previous_sums >> total) & 1:
            subset[length] += 1
            total -= length
    return subset


def _slots(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield one row per length in each pattern, mapping a range of chunk ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[
                length
            ], count * repeats, count, first_sequence, offset
            next_rank[length] += count * repeats
            offset += count * length
        first_sequence += repeats


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, `n_tokens` before padding, and chunk `offsets`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sequences = aggregate(
        packed,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    token_ids = "aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part))"
    n_bytes = f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    padded_ids = (
        f"rpad({token_ids}, {n_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return sequences.selectExpr(
        "sequence_id", f"{padded_ids} AS ids", "n_tokens", "parts.offset AS offsets"
    )
