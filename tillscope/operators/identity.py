"""Entity resolution for item codes and supplier names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from tillscope.functions.text import normalize_name
from tillscope.operators.components import find_connected_components
from tillscope.operators.frames import aggregate, with_columns, filter_not_null
from tillscope.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    with_group_totals,
)
from tillscope.workspace import checkpoint

# A normalized name with more spelling variants than this is salted across several join keys.
_SPELLINGS_PER_SHARD = 256


def group_items_by_shared_barcode(sales: DataFrame) -> DataFrame:
    """Assign each item code to the group of codes transitively connected to it by shared barcodes.

    Codes that share a barcode are linked to the smallest code rather than pairwise, so the edge
    count stays linear even for a placeholder barcode on a million items.
    """
    item_barcodes = checkpoint(
        filter_not_null(sales, ["item_code"])
        .select("item_code", "item_barcode")
        .distinct()
    )
    edges = with_group_totals(
        item_barcodes.filter("item_barcode != ''"),
        ["item_barcode"],
        first_code="min(item_code)",
    )
    components = find_connected_components(
        edges.select("item_code", "first_code")
    ).toDF("item_code", "group_code")
    group_sizes = aggregate(components, ["group_code"], group_size="count(*) + 1")
    item_codes = (
        item_barcodes.select("item_code")
        .distinct()
        .join(components, "item_code", "left")
    )
    item_groups = with_columns(item_codes, group_code="coalesce(group_code, item_code)")
    return lookup_join(item_groups, group_sizes, ["group_code"]).fillna(
        1, subset=["group_size"]
    )


def find_similar_supplier_names(sales: DataFrame) -> DataFrame:
    """Find pairs of supplier names within edit distance 1 after normalizing to ASCII letters and digits."""
    suppliers = checkpoint(
        aggregate(
            filter_not_null(sales, ["supplier"]), ["supplier"], n_lines="count(*)"
        )
    )
    names = with_columns(
        suppliers, form=normalize_name("supplier"), name="struct(supplier, n_lines)"
    )
    names = names.filter("form != ''").select("form", "name")
    normalized_names = checkpoint(aggregate(names, ["form"], spellings="count(*)"))
    exact_matches = normalized_names.filter("spellings > 1").selectExpr(
        "form", "form AS other"
    )
    matches = exact_matches.union(
        _find_single_edit_pairs(normalized_names.select("form"))
    )

    # Each match expands to the cross product of its spelling variants; salting spreads that output across shards.
    shard_counts = normalized_names.selectExpr(
        "form", f"ceil(spellings / {_SPELLINGS_PER_SHARD}) AS shards"
    )
    salted_names = lookup_join(names, shard_counts, ["form"]).selectExpr(
        "form", "pmod(xxhash64(name.supplier), shards) AS shard", "name"
    )
    sharded_matches = lookup_join(matches, shard_counts, ["form"])
    matched_names = lookup_join(
        names.toDF("other", "other_name"), sharded_matches, ["other"], "inner"
    )
    replicated_names = with_columns(
        matched_names, shard="explode(sequence(0L, shards - 1))"
    )
    # An explicit partition count stops AQE from coalescing the shards because their input is small.
    join_keys = ["form", "shard"]
    n_partitions = get_shuffle_partitions(sales.sparkSession)
    pairs = replicated_names.repartition(n_partitions, *join_keys).join(
        salted_names.hint("merge"), join_keys
    )
    ordered_pairs = with_columns(
        pairs, a="least(name, other_name)", b="greatest(name, other_name)"
    )
    return ordered_pairs.filter("form != other OR name < other_name").selectExpr(
        "a.supplier AS supplier_a",
        "b.supplier AS supplier_b",
        "bigint(form != other) AS distance",
        "a.n_lines AS lines_a",
        "b.n_lines AS lines_b",
    )


def _find_single_edit_pairs(normalized_names: DataFrame) -> DataFrame:
    """Return each pair (`form`, `other`) of normalized names at edit distance 1 exactly once.

    A name's blocking keys are all patterns formed by replacing one character with a wildcard or inserting
    one. Names share a pattern if and only if they are one edit apart, and a pattern matches at most
    37 names: one per letter or digit, and one with the character omitted. Only hashes are shuffled, so long
    names cost no more per pattern than short ones; the final Levenshtein check removes hash collisions.
    """
    insertion_hash, substitution_hash = (
        f"xxhash64(left(form, cut) || '?' || substr(form, cut + {n}))" for n in (1, 2)
    )
    names_with_id = with_columns(normalized_names, id="sha1(form)")
    repartitioned = names_with_id.repartition(
        get_shuffle_partitions(normalized_names.sparkSession), "id"
    )
    blocking_keys = with_columns(
        repartitioned, cut="explode(sequence(0, length(form)))"
    ).selectExpr(
        "id",
        f"explode(array_distinct(array({insertion_hash}, {substitution_hash}))) AS pattern",
    )
    pattern_matches = blocking_keys.join(
        blocking_keys.withColumnRenamed("id", "other_id").hint("merge"), "pattern"
    )
    candidates = (
        pattern_matches.filter("id < other_id").select("id", "other_id").distinct()
    )
    return (
        candidates.join(names_with_id, "id")
        .join(names_with_id.toDF("other", "other_id"), "other_id")
        .filter(levenshtein("form", "other", 1) == 1)
        .select("form", "other")
    )
