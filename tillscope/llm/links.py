"""Compare group members pairwise in tasks of bounded size, and build connected components from the links.

A member is a row with a `group`, an `id`, the number of `copies` it represents, a `payload`, a
`weight` in units of task memory, and a `mask`. Two members need comparing only if their masks share no
bit, which lets callers exclude pairs that are resolved elsewhere.

Pairs are never shuffled. Each task emits one row per linked member, with its local link count and the
smallest id in its local connected component.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.llm.batches import find_runs
from tillscope.operators.components import find_connected_components
from tillscope.operators.frames import aggregate, with_columns
from tillscope.operators.joins import (
    lookup_join,
    materialize_with_join_hint,
    salted_lookup_join,
)

# Callers may use the bits below this index. This bit and the next are reserved for the two sides of a tile.
MASK_BITS = 61


def compare_groups(
    members: DataFrame, capacity: int, find_links: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Compare members within each group and return rows of `id`, `n_links` and `root`.

    `find_links` returns a symmetric boolean adjacency matrix for a table of members.
    Most groups are tiny, so they are sent to Python in large sorted batches rather than one at a time.
    """

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            if len(tile) > 1 and (adjacency := find_links(tile)).any():
                yield _summarise_links(tile, adjacency)

    tiles = (
        _deal_into_tiles(members, capacity)
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    return tiles.mapInArrow(compare_tiles, "id long, n_links long, root long")


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    parts = (
        batch[run]
        for batch in batches
        for run in find_runs(batch["tile"].dictionary_encode().indices.to_numpy())
    )
    return (
        pa.Table.from_batches(tile_parts)
        for _, tile_parts in groupby(parts, lambda part: part["tile"][0].as_py())
    )


def _summarise_links(tile: pa.Table, adjacency: np.ndarray) -> pa.RecordBatch:
    rows = np.flatnonzero(adjacency.any(axis=1))
    ids, copies, masks = (
        tile[name].to_numpy()[rows] for name in ("id", "copies", "mask")
    )
    valid_links = (
        adjacency[np.ix_(rows, rows)]
        & ((masks[:, None] & masks) == 0)
        & (ids[:, None] != ids)
    )
    summary = pa.record_batch(
        {
            "id": ids,
            "n_links": valid_links @ copies,
            "root": ids[_find_component_roots(valid_links)],
        }
    )
    return summary.filter(valid_links.any(axis=1))


def _deal_into_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign members to tiles for pairwise comparison.

    A group within `capacity` is one tile. A larger group is split into blocks, with one tile per block pair.
    All members of a block have the same mask, so block pairs excluded by their masks are never generated.
    """
    mask_groups = with_columns(
        aggregate(members, ["group", "mask"], weight="sum(weight)"),
        total="sum(weight) OVER (PARTITION BY group)",
        n_blocks=f"ceil(2 * weight / {capacity})",
    ).filter(col("total") > capacity)
    other_mask_groups = mask_groups.selectExpr(
        "group", "mask AS other_mask", "n_blocks AS other_blocks"
    )
    tiling_plan = materialize_with_join_hint(
        mask_groups.select("group", "mask", "n_blocks").join(other_mask_groups, "group")
    )

    with_plan = lookup_join(members, tiling_plan, ["group", "mask"]).filter(
        "coalesce(mask & other_mask, 0) = 0"
    )
    with_block_pairs = with_columns(
        with_columns(
            with_plan, other_block="explode_outer(sequence(0L, other_blocks - 1))"
        ),
        own="concat(mask, ':', pmod(xxhash64(id), n_blocks))",
        other="concat(other_mask, ':', other_block)",
    )
    side_bit = f"CASE WHEN own < other THEN {1 << MASK_BITS} WHEN own > other THEN {2 << MASK_BITS} ELSE 0 END"
    tile_key = "concat_ws(' ', group, least(own, other), greatest(own, other))"
    return with_columns(
        with_block_pairs, tile=tile_key, mask=f"mask | {side_bit}"
    ).select(*members.columns, "tile")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def summarise_cliques(members: DataFrame) -> DataFrame:
    """Return what `compare_groups` would if every group were a clique, without comparing any pairs."""
    totals = aggregate(
        members, ["group"], root="min(id)", total="sum(copies)", size="count(*)"
    )
    with_totals = salted_lookup_join(
        members.select("group", "id", "copies"), totals, ["group"], "size"
    )
    return with_totals.selectExpr("id", "total - copies AS n_links", "root")


def deduplicate_by_digest(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows by `digest`, keeping the smallest `id` as the representative (leader).

    Returns the leader rows, each with a unique `row` number and its number of `copies`, and a
    membership table for all ids: `id`, `leader` and `copies`. Rows with the same id and digest count once.
    """
    numbered = save(with_columns(rows, row="monotonically_increasing_id()"))
    digest_ids = aggregate(numbered, ["digest", "id"], row="min(row)")
    groups = aggregate(digest_ids, ["digest"], leader="min(id)", copies="count(*)")
    membership = save(
        salted_lookup_join(digest_ids, groups, ["digest"], "copies").drop("digest")
    )
    leaders = materialize_with_join_hint(
        membership.filter("id = leader").select("row", "copies")
    )
    return numbered.drop("digest").join(leaders, "row"), membership.drop("row")


def components(membership: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and `component_id` for each `id` in `membership`, given the links between leaders."""
    edges = links.select("id", "root").union(membership.select("id", "leader"))
    roots = find_connected_components(edges).toDF("id", "root")
    leader_counts = aggregate(
        links, [col("id").alias("leader")], n_links="sum(n_links)"
    )
    member_counts = lookup_join(membership, leader_counts, ["leader"])
    link_counts = aggregate(
        member_counts, ["id"], n_links="sum(coalesce(n_links, 0) + copies - 1)"
    )
    return link_counts.join(roots, "id", "left").selectExpr(
        "id", "n_links", "coalesce(root, id) AS component_id"
    )
