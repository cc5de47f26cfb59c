"""Exact near-duplicate detection as a metric-space similarity join (after Jacox and Samet, 2008).

The distance between two documents is 1 minus the Jaccard similarity of their word shingles, and they
are linked if it is within a given radius. Pivots partition the documents into Voronoi regions. By the
triangle inequality, a document can link into another region only if that region's pivot is at most two
radii further away than its own, so it is replicated there only if it lies in that window. Regions are
partitioned recursively, across the cluster until they fit in a task and then within the task, and the
leaf regions are compared exactly. Each pair is evaluated in only one region.

Unrelated texts are all at distance 1 from each other, and so from any pivot, which means pivots cannot
separate them. The recursion therefore starts from prefix-filter groups that no link can cross, rather
than from the whole corpus. Documents with too many unique shingles to match anything are excluded.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from tillscope.llm import links, shingles
from tillscope.llm.batches import positions_by_value
from tillscope.llm.columns import text_or_empty
from tillscope.operators.frames import aggregate, with_columns, filter_not_null
from tillscope.operators.joins import (
    lookup_join,
    materialize_with_join_hint,
    salted_lookup_join,
)
from tillscope.workspace import checkpoint, pass_tables

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
SHINGLES_PER_TASK = 1_000_000

# Fixed weight added to each document's shingle count, which also bounds a task's pairwise matrix.
_DOCUMENT_WEIGHT = 500
_PIVOT_SAMPLE_SIZE = 64
# Partitioning continues only where it leaves at most this fraction of a region's pairs.
_MAX_REMAINING_PAIR_RATIO = 0.6
_COLUMNS_PER_BATCH = 2048
_EPSILON = 1e-9

# A mask has one bit per partitioning level, plus two flags. Regions left after the last level are compared in tiles.
_LEVEL_BITS = links.MASK_BITS - 2
_LONER, _CORE = 1 << _LEVEL_BITS, 2 << _LEVEL_BITS

ShingleSets = Sequence[np.ndarray]


def link_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    text: str = "text",
    id_column: str = "doc_id",
    task_shingles: int = SHINGLES_PER_TASK,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` and, with `count_links`, its
    exact `n_links`.

    Words are split on ASCII whitespace, with A to Z lower-cased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `percent` (inclusive). The component id is the smallest
    id in the component. Shingles are compared as 64-bit hashes. Counting links is more expensive in large
    near-duplicate clusters, because pairs that are already connected must also be compared.

    A text with fewer than `shingle_words` words has one shingle. A null or wordless text has no shingles
    and no links. Texts may be of any length. Ids are integers; rows with a null id are dropped, and rows
    with the same id are treated as one document, with the links of all its texts and the shingle count
    of the largest. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be over 0 and at most 100 percent")
    texts = docs.select(
        col(id_column).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    texts = filter_not_null(texts, ["id"])
    with pass_tables(docs.sparkSession, "jaccard-join") as save:
        shingle_counts = save(
            shingles.count_private_shingles(texts, shingle_words, percent)
        )
        candidates = shingle_counts.filter(
            f"n_shingles > 0 AND 100 * n_private <= {100 - percent} * n_shingles"
        )
        shingled = shingles.with_shingles(
            texts.join(materialize_with_join_hint(candidates.select("id")), "id"),
            shingle_words,
        )
        leaders, membership = links.deduplicate_by_digest(
            with_columns(shingled, digest="sha2(string(shingles), 256)"), save
        )
        grouped = leaders.join(
            materialize_with_join_hint(
                shingles.group_by_prefix_filter(leaders, percent, save)
            ),
            "row",
        )
        regions = _partition_regions(
            _build_members(grouped, percent), percent, task_shingles, save
        )
        flagged = _mark_cores(regions, percent, count_links)
        tile_summaries = links.compare_groups(
            flagged, task_shingles, partial(_link_tile, percent)
        )
        link_summaries = save(
            tile_summaries.unionByName(
                links.summarise_cliques(flagged.filter(f"mask & {_CORE} != 0"))
            )
        )
        result = shingle_counts.join(
            links.components(membership, link_summaries), "id", "left"
        ).selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(component_id, id) AS component_id",
            "nvl(n_links, 0) AS n_links",
        )
        return checkpoint(result if count_links else result.drop("n_links"))


def _build_members(grouped: DataFrame, percent: int) -> DataFrame:
    """Build member rows, setting `_LONER` where unique shingles exceed half the difference a link allows.

    No two flagged members can link, which avoids comparing the many pages of one template with each other.
    """
    exceeds_unique_limit = (
        f"{2 * percent}L * (size(shingles) - n_shared) > {100 - percent}L * n_shared"
    )
    return grouped.selectExpr(
        "group",
        "id",
        "copies",
        f"if({exceeds_unique_limit}, {_LONER}, 0) AS mask",
        f"bigint(size(shingles) + {_DOCUMENT_WEIGHT}) AS weight",
        "shingles AS payload",
        "1D AS distance",
    )


def _partition_regions(
    members: DataFrame,
    percent: int,
    capacity: int,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split regions that exceed task capacity, level by level, while that reduces the number of pairs."""
    leaf_regions = []
    oversized = save(_sum_region_weights(members).filter(col("total") > capacity))
    while len(leaf_regions) < _LEVEL_BITS and not oversized.isEmpty():
        with_totals = lookup_join(
            members, materialize_with_join_hint(oversized), ["group"]
        )
        members = save(
            _cut_regions(
                filter_not_null(with_totals, ["total"]),
                len(leaf_regions),
                percent,
                capacity,
                save,
            )
        )
        leaf_regions.append(with_totals.filter("total IS NULL").drop("total"))
        oversized = save(
            _select_regions_to_split(_sum_region_weights(members), oversized, capacity)
        )
    return reduce(DataFrame.unionByName, leaf_regions, members)


def _mark_cores(regions: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Flag the members of each region that are known to be connected, so that their pairs are skipped.

    A region that pivots cannot split is a dense cluster of near-duplicates. Its core is every member
    linked to the one nearest the pivot. With `count_links`, the core is limited to members within half a
    radius of the pivot, which form a clique.
    """
    if count_links:
        members = regions
        is_core = (
            f"mask = 0 AND distance < {_max_jaccard_distance(percent) / 2 - _EPSILON}D"
        )
    else:
        nearest_payload = "min_by(payload, struct(distance, id))"
        hubs = aggregate(
            regions.filter("distance < 1"),
            ["group"],
            hub=nearest_payload,
            size="count(*)",
        )
        members = salted_lookup_join(regions, hubs, ["group"], "size")
        is_core = f"{100 + percent}L * size(array_intersect(payload, hub)) >= {percent}L * (size(payload) + size(hub))"
    return with_columns(
        members, mask=f"mask | if(distance < 1 AND {is_core}, {_CORE}, 0)"
    ).select(*regions.columns)


def _sum_region_weights(members: DataFrame) -> DataFrame:
    return aggregate(members, ["group"], total="double(sum(weight))")


def _select_regions_to_split(
    regions: DataFrame, parents: DataFrame, capacity: int
) -> DataFrame:
    children = with_columns(regions, parent="regexp_replace(group, '/[0-9]+$', '')")
    joined = children.join(parents.toDF("parent", "before"), "parent")
    pair_ratios = with_columns(
        joined,
        left_over="sum(total * total) OVER (PARTITION BY parent) / (before * before)",
    )
    return pair_ratios.filter(
        f"total > {capacity} AND left_over <= {_MAX_REMAINING_PAIR_RATIO}"
    ).select("group", "total")


def _cut_regions(
    members: DataFrame,
    level: int,
    percent: int,
    capacity: int,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split each region by one level, giving all its shards the same sample so they choose the same pivots.

    Window replicas get this level's bit set in their mask, since their pairs are compared in another region.
    """
    with_shard_counts = with_columns(members, n_shards=f"ceil(total / {capacity})")
    sample_rank = row_number().over(
        Window.partitionBy("group").orderBy(xxhash64("id", "group", "payload"))
    )
    sample = with_shard_counts.withColumn("turn", sample_rank).filter(
        col("turn") <= _PIVOT_SAMPLE_SIZE
    )
    shard_samples = save(
        sample.selectExpr(
            "group", "explode(sequence(0L, n_shards - 1)) AS shard", "turn", "payload"
        )
    )
    shards = with_columns(with_shard_counts, shard="pmod(xxhash64(id), n_shards)")
    keys = ["group", "shard"]
    schema = members.drop("total").schema.toNullable()
    cogrouped = shards.groupBy(*keys).cogroup(shard_samples.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda shard, shard_sample: _split_shard(
            shard.select(schema.names),
            shard_sample,
            level,
            _max_jaccard_distance(percent),
        ),
        schema,
    )


def _split_shard(
    shard: pa.Table, sample: pa.Table, level: int, radius: float
) -> pa.Table:
    """Return one row per member and assigned subregion, with its `distance` from that subregion's pivot."""
    if not len(shard):
        return shard
    pivots = _choose_pivots(_get_shingle_sets(sample.sort_by("turn")), radius)
    distances = _jaccard_distances(pivots, _get_shingle_sets(shard))
    primary_region, membership = _assign_voronoi_regions(distances, radius)
    regions, rows = np.nonzero(membership)
    region_names = np.array(
        [f"{shard['group'][0]}/{region}" for region in range(len(membership))]
    )
    columns = dict(zip(shard.column_names, shard.take(rows).columns))
    masks = (
        columns["mask"].to_numpy()
        | (primary_region[rows] != regions).astype(np.int64) << level
    )
    pivot_distances = np.insert(distances, 0, 1, axis=0)[membership]
    return pa.table(
        columns
        | {"group": region_names[regions], "mask": masks, "distance": pivot_distances}
    )


def _max_jaccard_distance(percent: int) -> float:
    return 1 - percent / 100


def _get_shingle_sets(members: pa.Table) -> list[np.ndarray]:
    return [payload.values.to_numpy() for payload in members["payload"]]


def _choose_pivots(sample: ShingleSets, radius: float) -> list[np.ndarray]:
    """Choose one pivot per cluster of the sample, made of the shingles in a majority of its sets.

    This centres the pivot among near-duplicates. Clusters are three radii wide, since the window between
    closer pivots would contain nearly every set.
    """
    is_neighbour = _jaccard_distances(sample, sample) <= min(3 * radius, 0.9)
    pivots = []
    unassigned = np.ones(len(sample), bool)
    for seed in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        if unassigned[seed]:
            cluster = np.flatnonzero(is_neighbour[seed] & unassigned)
            values, counts = np.unique(
                np.concatenate([sample[row] for row in cluster]), return_counts=True
            )
            majority = values[2 * counts > len(cluster)]
            pivots.append(majority if len(majority) else sample[seed])
            unassigned[cluster] = False
    return pivots


def _assign_voronoi_regions(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's primary region and a boolean membership matrix, given (pivot, set) distances.

    Sets are replicated only to lower-numbered regions, so a pair across a boundary is compared on one side.

    A set far from all pivots would lie in every window, so region 0 holds these outliers. It acts as a pivot
    at a constant distance from every set, and because that distance is constant, its window is one radius wide.
    """
    region_distances = np.insert(distances, 0, 1 - 2 * (radius + _EPSILON), axis=0)
    regions = np.arange(len(region_distances))[:, None]
    primary_region = region_distances.argmin(axis=0)
    in_window = (
        region_distances - region_distances.min(axis=0)
        <= np.where(regions, 2 * radius, radius) + _EPSILON
    )
    return primary_region, in_window & (regions <= primary_region)


def _link_tile(percent: int, tile: pa.Table) -> np.ndarray:
    return link_sets(_get_shingle_sets(tile), percent)


def link_sets(sets: ShingleSets, percent: int) -> np.ndarray:
    """Return the adjacency matrix of non-empty sets, using the same recursive partitioning within one task."""
    if len(sets) > 2:
        sample = [
            sets[row]
            for row in np.random.default_rng(0).permutation(len(sets))[
                :_PIVOT_SAMPLE_SIZE
            ]
        ]
        pivots = _choose_pivots(sample, _max_jaccard_distance(percent))
        _, membership = _assign_voronoi_regions(
            _jaccard_distances(pivots, sets), _max_jaccard_distance(percent)
        )
        if (membership.sum(axis=1) ** 2).sum() <= _MAX_REMAINING_PAIR_RATIO * len(
            sets
        ) ** 2:
            adjacency = np.zeros((len(sets), len(sets)), bool)
            for rows in filter(len, map(np.flatnonzero, membership)):
                adjacency[np.ix_(rows, rows)] = link_sets(
                    [sets[row] for row in rows], percent
                )
            return adjacency
    intersection_sizes, union_sizes = _intersection_and_union_sizes(sets, sets)
    return 100 * intersection_sizes >= percent * union_sizes


def _jaccard_distances(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    intersection_sizes, union_sizes = _intersection_and_union_sizes(left, right)
    return 1 - intersection_sizes / union_sizes


def _intersection_and_union_sizes(
    left: ShingleSets, right: ShingleSets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of a left and a right set.

    Intersections are products of binary matrices with one column per shingle. Columns are ordered by first
    occurrence and processed in blocks, each with only the sets that occur in it, so sparse overlaps stay cheap.
    """
    left_sizes, right_sizes = (np.array(list(map(len, side))) for side in (left, right))
    columns = (
        pa.array(np.concatenate([*left, *right])).dictionary_encode().indices.to_numpy()
    )
    set_indices = np.repeat(
        np.arange(len(left) + len(right)), np.concatenate([left_sizes, right_sizes])
    )
    in_left = columns <= columns[: left_sizes.sum()].max()
    columns = columns[in_left]
    set_indices = set_indices[in_left]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for entries in positions_by_value(columns // _COLUMNS_PER_BATCH).values():
        is_new_set = np.diff(set_indices[entries], prepend=-1) > 0
        rows = set_indices[entries][is_new_set]
        block = np.zeros((len(rows), _COLUMNS_PER_BATCH), np.float32)
        block[np.cumsum(is_new_set) - 1, columns[entries] % _COLUMNS_PER_BATCH] = 1
        split = np.searchsorted(rows, len(left))
        intersection_sizes[np.ix_(rows[:split], rows[split:] - len(left))] += (
            block[:split] @ block[split:].T
        ).astype(np.int64)
    return intersection_sizes, left_sizes[:, None] + right_sizes - intersection_sizes
