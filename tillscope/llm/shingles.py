"""Word shingles as sets of 64-bit hashes, and candidate filters for set similarity joins."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, explode, isnull, row_number

from tillscope.llm.batches import (
    distinct,
    hash_ngrams,
    lengths_to_offsets,
    split_batches,
    hash_words,
)
from tillscope.operators.components import find_connected_components
from tillscope.operators.frames import aggregate
from tillscope.operators.joins import lookup_join

# A probe is the top 48 bits of a shingle hash. The low 16 bits decide whether the shingle is sampled.
_SPARE_BITS = 16
# The sampling rate, as a multiple of the fraction of private shingles needed to prune a text.
_PROBE_MARGIN = 5 / 3


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return sorted, distinct shingles per text. Texts under `size` words get one, or none if they have no words."""
    hashes, rows = hash_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    shingles, shingle_rows = hash_ngrams(hashes, rows, range(size))
    sets = list(
        map(
            distinct,
            np.split(
                shingles.view(np.int64),
                np.searchsorted(shingle_rows, range(1, len(texts))),
            ),
        )
    )
    n_words = np.bincount(rows, minlength=len(texts))
    offsets = lengths_to_offsets(n_words)
    for row in np.flatnonzero((n_words > 0) & (n_words < size)):
        word_slice = slice(offsets[row], offsets[row + 1])
        sets[row] = hash_ngrams(
            hashes[word_slice], rows[word_slice], range(n_words[row])
        )[0].view(np.int64)
    return sets


def with_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Return each row's `id` and the sorted `shingles` of its `text`."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "shingles": compute_shingle_sets(batch["text"], size),
                }
            )

    return texts.mapInArrow(shingle_batches, "id long, shingles array<long>")


def count_private_shingles(
    texts: DataFrame, size: int, threshold_pct: int
) -> DataFrame:
    """Return `n_shingles` and `n_private` per `id`, the latter a lower bound on shingles unique to that text.

    A text with more than `100 - threshold_pct` percent private shingles has no near duplicates. A lower
    bound is enough to prune it, so only a hash-based sample of shingles is checked. Unsampled shingles
    and hash collisions can only keep extra candidates, never prune a true match.
    """
    sample_rate = _PROBE_MARGIN * max(100 - threshold_pct, 5) / 100
    probes = texts.mapInArrow(
        partial(_generate_probes, size, sample_rate),
        "probe long, id long, n_shingles long",
    )
    # Each text's shingle-count row has a null probe and goes through the same aggregation, keyed by id.
    group_keys = [isnull("probe").alias("is_text"), coalesce("probe", "id")]
    groups = aggregate(
        probes, group_keys, uses="count(*)", id="max(id)", n_shingles="max(n_shingles)"
    )
    # Duplicate ids get a bound of 0, since one text's private shingles say nothing about the others.
    lower_bound = "if(bool_or(uses > 1), 0, count_if(NOT is_text))"
    return aggregate(
        groups.filter("is_text OR uses = 1"),
        ["id"],
        n_shingles="max(n_shingles)",
        n_private=lower_bound,
    )


def _generate_probes(
    size: int, share: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one shingle-count row per text and one probe row per sampled shingle."""
    for batch in split_batches(batches):
        sets = [
            hashes.view(np.uint64)
            for hashes in compute_shingle_sets(batch["text"], size)
        ]
        probes = [
            hashes[hashes % (1 << _SPARE_BITS) < share * (1 << _SPARE_BITS)]
            >> _SPARE_BITS
            for hashes in sets
        ]
        ids = np.repeat(batch["id"].to_numpy(), list(map(len, probes)))
        null_probes, null_sizes = (
            pa.nulls(len(rows), pa.int64()) for rows in (batch, ids)
        )
        yield pa.record_batch(
            {
                "probe": null_probes,
                "id": batch["id"],
                "n_shingles": list(map(len, sets)),
            }
        )
        yield pa.record_batch(
            {
                "probe": np.concatenate(probes).view(np.int64),
                "id": ids,
                "n_shingles": null_sizes,
            }
        )


def group_by_prefix_filter(
    sets: DataFrame, threshold_pct: int, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `row`, `n_shared` and a candidate `group`; similarity across groups is below `threshold_pct`.

    Uses prefix filtering: under a global shingle order, two similar sets must have overlapping prefixes
    (Chaudhuri, Ganti and Kaushik, 2006). Rare shingles sort first so that boilerplate does not merge groups.
    Ranks are counted from the most frequent shingle, which avoids ranking private shingles. Sets with no
    shared shingle in their prefix are omitted.
    """
    postings = sets.select(
        "row", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_shingles = aggregate(
        postings, ["shingle"], uses="count(*)", first="min(row)"
    ).filter("uses > 1")
    frequency_rank = row_number().over(
        Window.partitionBy("row").orderBy(desc("uses"), "first", "shingle")
    )
    ranked = lookup_join(postings, shared_shingles, ["shingle"], "inner").withColumn(
        "from_end", frequency_rank
    )
    prefixes = ranked.filter(f"100L * from_end >= {threshold_pct}L * size")
    edges = persist(aggregate(prefixes, ["row", "first"], n_shared="max(from_end)"))
    components = find_connected_components(edges.select("row", "first")).toDF(
        "row", "root"
    )
    members = aggregate(edges, ["row"], n_shared="max(n_shared)").join(
        components, "row", "left"
    )
    return members.selectExpr("row", "n_shared", "string(coalesce(root, row)) AS group")
