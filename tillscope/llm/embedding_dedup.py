"""Near-duplicate embedding detection with p-stable locality-sensitive hashing (LSH; Datar et al., 2004).

For unit vectors, cosine similarity determines Euclidean distance. Each hash projects a vector onto a random
Gaussian direction, adds an offset and quantizes the result, so nearby vectors tend to collide. Each table
combines several hashes into a bucket key, and multiple tables improve recall. Candidate pairs in a bucket
are verified by exact cosine similarity and counted only in the first table in which they collide.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode, xxhash64

from tillscope.llm import links
from tillscope.llm.batches import combine_hashes, positions_by_value
from tillscope.operators.frames import with_columns, filter_not_null
from tillscope.workspace import checkpoint, pass_tables

MIN_COSINE = 0.9
RECALL = 0.99
VECTORS_PER_TASK = 2000

# Quantization step as a multiple of the distance threshold, and target number of unrelated vectors per bucket.
_GRID_STEP = 4.0
_BUCKET_SIZE = 200
# Minimum number of sampled members needed to detect a near-duplicate cluster, and the sample size.
_CROWD_MEMBERS, _CROWD_SAMPLE = 8, 1024
_VECTORS_PER_BATCH = 1024
_EPSILON = 1e-9


@dataclass(frozen=True)
class HashTables:
    """LSH index parameters: number of tables, hashes per table, and quantization step."""

    n_tables: int
    n_hashes: int
    step: float
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, recall: float
    ) -> "HashTables":
        """Choose enough hashes to keep buckets small and enough tables to reach `recall` at `min_cosine`."""
        max_distance = max(math.sqrt(2 - 2 * min_cosine), 0.01)
        step = _GRID_STEP * max_distance
        target_buckets = max(n_vectors / _BUCKET_SIZE, 2)
        n_hashes = math.ceil(
            math.log(target_buckets)
            / -math.log(_collision_probability(step / math.sqrt(2)))
        )
        n_tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-_collision_probability(_GRID_STEP) ** n_hashes)
        )
        return cls(n_tables, n_hashes, step)

    def buckets(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return each unit vector's bucket in the given hash table.

        Vectors and projection directions are rounded to binary fixed-point values. This makes their dot
        products exact, so bucket assignment is deterministic across batches and machines.
        """
        dimensions = unit_vectors.shape[1]
        if (dimensions, table_index) not in self._drawn:
            rng = np.random.default_rng([dimensions, table_index])
            directions = (
                np.rint(rng.standard_normal((self.n_hashes, dimensions)) * 2**10)
                / 2**10
            )
            self._drawn[dimensions, table_index] = directions, rng.random(
                (self.n_hashes, 1)
            )
        directions, offsets = self._drawn[dimensions, table_index]
        bins = np.floor(
            directions @ np.rint(unit_vectors.T * 2**20) / 2**20 / self.step + offsets
        )
        return combine_hashes(
            bins.astype(np.int64).view(np.uint64), seed=dimensions << 32
        ).view(np.int64)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two vectors collide on one hash, where `ratio` is step size / distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    embedding_column: str = "embedding",
    id_column: str = "vec_id",
    task_vectors: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Link near-duplicate vectors and group them into connected components.

    Returns one row per id with `vec_id`, `n_links`, `component_id` (the component's smallest id) and `kept`.

    Pairs below `min_cosine`, computed in double precision, are never linked. A pair exactly at the threshold
    is found with probability at least `recall`, regardless of input size. More similar pairs are more likely
    to be found, and exact duplicates are always found.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Only vectors
    of the same dimension are linked. Ids must be integers. Rows with a null id are dropped, and rows that share
    an id are merged into one row with the links of all their vectors. Other columns are ignored, and empty
    input gives empty output.
    """
    columns = col(id_column).cast("long").alias("id"), col(embedding_column).alias(
        "payload"
    )
    rows = filter_not_null(vectors.select(*columns), ["id"])
    valid_rows = rows.filter(
        "forall(payload, x -> abs(x) < double('inf')) AND exists(payload, x -> x != 0)"
    )
    with pass_tables(vectors.sparkSession, "embedding-dedup") as save:
        with_digests = valid_rows.withColumn(
            "digest", arrow_udf(_compute_digests, "string")("payload")
        )
        deduplicated, membership = links.deduplicate_by_digest(with_digests, save)
        tables = HashTables.sized_for(deduplicated.count(), min_cosine, recall)
        sample = (
            deduplicated.orderBy(xxhash64("id", "payload"))
            .limit(_CROWD_SAMPLE)
            .select("payload")
            .toArrow()
        )
        core_cosine = math.sqrt((1 + min_cosine) / 2) + _EPSILON
        centres = _find_cluster_centroids(
            sample["payload"].combine_chunks(), min_cosine
        )[: links.MASK_BITS]
        schema = with_columns(
            deduplicated, mask="0L", buckets="array(0L)"
        ).schema.toNullable()
        hashed = save(
            deduplicated.mapInArrow(
                partial(_hash_vectors, tables, centres, core_cosine), schema
            )
        )

        exploded = hashed.select("*", posexplode("buckets").alias("table", "bucket"))
        members = with_columns(
            exploded, group="concat(table, ':', bucket)", weight="1"
        ).drop("buckets", "bucket")
        bucket_links = links.compare_groups(
            members, task_vectors, partial(_link_bucket, tables, min_cosine)
        )
        clique_links = links.summarise_cliques(
            with_columns(hashed, group="mask").filter("mask != 0")
        )
        components = links.components(
            membership, save(bucket_links.unionByName(clique_links))
        )
        joined = rows.select("id").distinct().join(components, "id", "left")
        result = joined.selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        return checkpoint(with_columns(result, kept="vec_id = component_id"))


def _compute_digests(vectors: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(vector.values.to_numpy()).hexdigest() for vector in vectors],
        pa.string(),
    )


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension. Scaling by a power of two first is exact and prevents overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and unit vectors."""
    for row_indices in positions_by_value(vectors.value_lengths().to_numpy()).values():
        yield row_indices, _l2_normalize(vectors.take(row_indices))


def _find_cluster_centroids(
    sample: pa.ListArray, min_cosine: float
) -> list[np.ndarray]:
    """Return the normalized centroids of the near-duplicate clusters in a sample.

    Vectors within half the threshold angle of a centroid form a clique. Their links are counted without
    pairwise comparison, so the cost stays linear even for a cluster holding a third of all rows.
    """
    centres = []
    for _, unit_vectors in _group_by_dimension(sample):
        adjacency = unit_vectors @ unit_vectors.T >= max(min_cosine, _EPSILON)
        while (
            in_cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _CROWD_MEMBERS:
            vector_sum = unit_vectors[in_cluster].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[:, in_cluster] = False
    return centres


def _hash_vectors(
    tables: HashTables,
    centres: list[np.ndarray],
    core_cosine: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append each vector's cluster bitmask (0 if it has no cluster) and its bucket in every hash table."""
    chunks = (
        batch.slice(i, _VECTORS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _VECTORS_PER_BATCH)
    )
    for chunk in chunks:
        for row_indices, unit_vectors in _group_by_dimension(chunk["payload"]):
            masks = np.zeros(len(row_indices), np.int64)
            for bit, centre in enumerate(centres):
                if len(centre) == unit_vectors.shape[1]:
                    masks[(masks == 0) & (unit_vectors @ centre > core_cosine)] = (
                        1 << bit
                    )
            buckets = np.stack(
                [tables.buckets(unit_vectors, i) for i in range(tables.n_tables)],
                axis=1,
            )
            with_masks = chunk.take(row_indices).append_column("mask", pa.array(masks))
            yield with_masks.append_column("buckets", pa.array(list(buckets)))


def _link_bucket(tables: HashTables, min_cosine: float, bucket: pa.Table) -> np.ndarray:
    """Return the adjacency matrix of a bucket's pairs that meet `min_cosine` and collided in no earlier table."""
    unit_vectors = _l2_normalize(bucket["payload"].combine_chunks())
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    np.fill_diagonal(adjacency, False)
    if not adjacency.any():
        return adjacency
    linked_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    new_links = np.triu(adjacency[np.ix_(linked_indices, linked_indices)])
    for table_index in range(bucket["table"][0].as_py()):
        if not new_links.any():
            break
        earlier_buckets = tables.buckets(unit_vectors[linked_indices], table_index)
        new_links &= earlier_buckets[:, None] != earlier_buckets
    adjacency[np.ix_(linked_indices, linked_indices)] = new_links | new_links.T
    return adjacency
