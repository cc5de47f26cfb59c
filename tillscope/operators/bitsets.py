"""Compact key bitsets that can be broadcast to test membership without shuffling the rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod

from tillscope.functions.lines import null_safe_hash, is_true
from tillscope.operators.frames import (
    Expression,
    aggregate,
    with_columns,
    filter_not_null,
)
from tillscope.operators.joins import get_max_hash_table_bytes, choose_join_strategy
from tillscope.operators.ranking import asc_nulls_last, rank_rows
from tillscope.workspace import checkpoint

# A bitset is stored as a table of its non-empty blocks. In a hash table, a block costs its words plus overhead.
_BLOCK_WORDS = 16
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 64

# Bits per duplicated key, giving a false positive rate of about 3%.
_BITS_PER_KEY = 32
# Hash space per row, giving a collision rate of 0.1%. Wider hashes would only cost more bytes.
_HASHES_PER_ROW = 1024
_HASHES_PER_TASK = 500_000

_BLOCK_INDEX_EXPR = f"_bit div {_BLOCK_BITS}"
_WORD_INDEX_EXPR = f"int(shiftright(_bit, 6) & {_BLOCK_WORDS - 1})"
_BIT_MASK_EXPR = "shiftleft(1L, int(_bit & 63))"


def _build_bitset(rows: DataFrame, bit_index: Expression) -> DataFrame:
    """Build the blocks of a bitset with each row's `bit_index` set."""
    bit_positions = with_columns(
        with_columns(rows, _bit=bit_index),
        _block=_BLOCK_INDEX_EXPR,
        _word=_WORD_INDEX_EXPR,
        _mask=_BIT_MASK_EXPR,
    )
    words = ", ".join(
        f"bit_or(if(_word = {word}, _mask, 0L))" for word in range(_BLOCK_WORDS)
    )
    # Repartition first; with scattered bits, every task would otherwise shuffle a nearly empty copy of every block.
    return aggregate(
        bit_positions.repartition("_block"), ["_block"], _words=f"array({words})"
    )


def _flag_bitset_matches(
    rows: DataFrame, bitset: DataFrame, bit_index: Expression, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true if the row's `bit_index` is set in the bitset. A null index gives false."""
    joined = with_columns(
        with_columns(rows, _bit=bit_index), _block=_BLOCK_INDEX_EXPR
    ).join(broadcast(bitset), "_block", "left")
    return joined.withColumn(
        flag_column, is_true(f"(_words[{_WORD_INDEX_EXPR}] & {_BIT_MASK_EXPR}) != 0")
    ).drop("_bit", "_block", "_words")


def flag_matching_pairs(
    rows: DataFrame, pairs: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame | None:
    """Add `flag_column`, true exactly when the row's two `keys` appear in `pairs`. Null keys never match.

    Each key is dictionary-encoded, which maps a pair to one bit of a 2D bitmap. Returns None if the dictionaries or
    the bitmap are too large to broadcast. `pairs` is scanned several times, so it should be checkpointed.
    """
    pairs = filter_not_null(pairs, keys)
    dictionaries = [
        rank_rows(pairs.select(key).distinct(), asc_nulls_last(key)) for key in keys
    ]
    if any(
        choose_join_strategy(dictionary) != "broadcast" for dictionary in dictionaries
    ):
        return None

    def encode_keys(df: DataFrame) -> DataFrame:
        for key, dictionary, index_column in zip(
            keys, dictionaries, ("_x", "_y"), strict=True
        ):
            df = df.join(
                broadcast(dictionary.toDF("_value", index_column)),
                col(key) == col("_value"),
                "left",
            )
            df = df.drop("_value")
        return df

    bit_index = f"_y * {dictionaries[0].count()} + _x"
    bitset = checkpoint(_build_bitset(encode_keys(pairs), bit_index))
    if bitset.count() * _BLOCK_BYTES > get_max_hash_table_bytes(rows.sparkSession):
        return None
    return _flag_bitset_matches(encode_keys(rows), bitset, bit_index, flag_column).drop(
        "_x", "_y"
    )


def flag_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add `flag_column`, true for every row with duplicate `keys` (null-safe) and for a few false positives.

    Only key hashes are shuffled, so an exact count can then run on just the candidates. The bitset is capped at the
    broadcast limit; false positives increase as it saturates. This counts `rows`, then scans them twice.
    """
    n_rows = max(1, rows.count())
    key_hash = pmod(null_safe_hash(keys), lit(_HASHES_PER_ROW * n_rows))
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(n_rows / _HASHES_PER_TASK),
    )
    # Duplicates are rare, so map-side aggregation would hold a whole input split in memory for little gain.
    hashes = rows.select(key_hash.alias("_hash")).repartition(n_partitions, "_hash")
    duplicate_hashes = checkpoint(
        aggregate(hashes, ["_hash"], _rows="count(*)")
        .filter("_rows > 1")
        .select("_hash")
    )
    max_bits = get_max_hash_table_bytes(rows.sparkSession) // _BLOCK_BYTES * _BLOCK_BITS
    n_bits = lit(max(1, min(_BITS_PER_KEY * duplicate_hashes.count(), max_bits)))
    bitset = checkpoint(_build_bitset(duplicate_hashes, pmod("_hash", n_bits)))
    return _flag_bitset_matches(rows, bitset, pmod(key_hash, n_bits), flag_column)


def combine_repeats(
    rows: DataFrame, keys: Sequence[str], /, **measures: Expression
) -> DataFrame:
    """Aggregate by mostly unique keys, letting rows known to be unique bypass the shuffle.

    Each measure must be named after a column and return that column's value for a single-row group.
    """
    flagged = flag_duplicate_candidates(rows, keys, "_suspect")
    unique_rows = flagged.filter("NOT _suspect").select(*keys, *measures)
    return aggregate(flagged.filter("_suspect"), keys, **measures).unionByName(
        unique_rows
    )
