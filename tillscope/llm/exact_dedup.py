"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer id
(the `name` column). Adjacent ids are then paired and each distinct pair gets a new id, until a single id
represents each text. Ids are assigned by comparing content, so unlike hashes they cannot collide.

Only Spark built-in functions are used. The text is shuffled once; each later level shuffles only
integers, half as many as the previous level.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, regexp_replace, xxhash64

from tillscope.llm.columns import enrich_from_lookup, text_or_empty
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    alias_columns,
)
from tillscope.operators.joins import (
    lookup_join,
    materialize_with_join_hint,
    salted_lookup_join,
    get_shuffle_partitions,
)
from tillscope.workspace import checkpoint, pass_tables

BLOCK_BYTES = 1024

# Blocks with more copies than this are salted across shards to avoid skew. Any block outside the
# top `_MAX_HOT_BLOCKS` accounts for at most 0.01% of all blocks.
_COPIES_PER_SHARD = 500
_MAX_HOT_BLOCKS = 10_000

# `variant` distinguishes rows that share an id. It is not used to determine text equality.
_ROW_KEY = ["id", "variant"]


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as an empty string."""
    return regexp_replace(
        text_or_empty(text), r"[\x20\t-\r](?:[\x20\t-\r]+|(?<!\x20))", " "
    )


def mark_duplicates(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to `docs`, marking the smallest id in each duplicate group as kept.

    Texts of any length are duplicates if they are identical after `collapse_whitespace`, so null matches an
    empty string but not a single space. Repeated rows each count towards `group_size` and get the same result.
    A row with a null id is kept only if all ids in its group are null. Empty input gives empty output.
    Existing columns are preserved, except that any named like the three output columns are overwritten.
    """
    row_key = dict(zip(_ROW_KEY, [col(id_column), xxhash64(text)]))
    rows = docs.select(
        *alias_columns({**row_key, "bytes": collapse_whitespace(text).cast("binary")})
    )
    with pass_tables(docs.sparkSession, "block-names") as save:
        text_ids = _assign_text_ids(
            _assign_block_ids(_blocks(rows, block_bytes), save), save
        )
        groups = aggregate(
            text_ids, ["level", "name"], keep_id="min(id)", group_size="sum(n_rows)"
        )
        joined = salted_lookup_join(text_ids, groups, ["level", "name"], "group_size")
        dedup_lookup = checkpoint(joined.select(*_ROW_KEY, "keep_id", "group_size"))

    def build_dedup_columns(match: Column) -> dict[str, Column]:
        is_kept = match["keep_id"].eqNullSafe(col(id_column))
        return {
            "keep_id": match["keep_id"],
            "group_size": match["group_size"],
            "kept": is_kept,
        }

    return enrich_from_lookup(docs, row_key, dedup_lookup, build_dedup_columns)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Explode each text into blocks with their `position` and the `last` position; empty text gives one empty block."""
    with_last = with_columns(
        rows, last=f"int(greatest(length(bytes) - 1, 0) DIV {size})"
    )
    exploded = with_columns(with_last, position="explode_outer(sequence(0, last))")
    return exploded.selectExpr(
        *_ROW_KEY,
        "last",
        "position",
        f"substring(bytes, position * {size} + 1, {size}) AS block",
    )


def _assign_block_ids(
    blocks: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign each block the row id of the first occurrence of its content in sorted order.

    Each shard of a hot block initially gets its own id. One representative row per shard retains the
    content, and those rows are compared to map the ids to the smallest one for that block.
    """
    partition_keys = ["block", "shard"]
    sorted_blocks = (
        _salt_hot_blocks(blocks)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
    )
    with_row_ids = with_columns(sorted_blocks, place="monotonically_increasing_id()")
    with_block_ids = with_columns(
        with_row_ids, name=F.min("place").over(Window.partitionBy(*partition_keys))
    )
    representative_block = (
        "if(shard IS NOT NULL AND place = name, block, NULL) AS block"
    )
    block_ids = save(
        with_block_ids.selectExpr(
            *_ROW_KEY, "last", "position", "name", representative_block
        )
    )
    id_map = filter_not_null(block_ids, ["block"]).selectExpr(
        "name", "min(name) OVER (PARTITION BY block) AS common"
    )
    joined = lookup_join(
        block_ids.drop("block"), materialize_with_join_hint(id_map), ["name"]
    )
    return with_columns(joined, name="coalesce(common, name)", n_rows="1L").drop(
        "common"
    )


def _salt_hot_blocks(blocks: DataFrame) -> DataFrame:
    """Salt hot blocks with a `shard` number to reduce skew. All other blocks get a null shard."""
    hashed = with_columns(blocks, route="xxhash64(block)")
    counts = aggregate(hashed, ["route"], copies="count(*)").filter(
        col("copies") > _COPIES_PER_SHARD
    )
    top_counts = counts.orderBy(desc("copies"), "route").limit(_MAX_HOT_BLOCKS)
    n_shards = f"least(ceil(copies / {_COPIES_PER_SHARD}), {get_shuffle_partitions(blocks.sparkSession)})"
    hot_keys = checkpoint(top_counts.selectExpr("route", f"{n_shards} AS n_shards"))
    return with_columns(
        hashed.join(broadcast(hot_keys), "route", "left"),
        shard="pmod(hash(id, position), n_shards)",
    )


def _assign_text_ids(
    block_ids: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge block ids pairwise until one remains per text. The final `level` and `name` identify the text."""
    completed = []
    while not completed or not block_ids.isEmpty():
        block_ids = save(_assign_pair_ids(block_ids))
        completed.append(
            block_ids.filter("last = 0").withColumn("level", lit(len(completed)))
        )
        block_ids = block_ids.filter("last > 0")
    return reduce(DataFrame.unionByName, completed)


def _assign_pair_ids(block_ids: DataFrame) -> DataFrame:
    """Halve each id sequence by assigning one id per adjacent pair. An unpaired last id is paired with null."""
    pairs = aggregate(
        with_columns(
            block_ids,
            is_left="position % 2 = 0",
            position="position DIV 2",
            last="last DIV 2",
        ),
        [*_ROW_KEY, "last", "position"],
        left_name="min(name) FILTER (WHERE is_left)",
        right_name="min(name) FILTER (WHERE NOT is_left)",
        n_rows="sum(n_rows) FILTER (WHERE is_left)",
    )
    keys = ["left_name", "right_name"]
    distinct_pairs = pairs.select(*keys).distinct().sortWithinPartitions(*keys)
    return lookup_join(
        pairs, with_columns(distinct_pairs, name="monotonically_increasing_id()"), keys
    ).drop(*keys)
