import random

import pytest

from tests.builders import make_df, make_lines, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tillscope.operators import identity
from tillscope.operators.components import find_connected_components
from tillscope.queries import dataset, identity_sql
from tillscope.schema import COUNT, build_schema


def flood_fill(edges):
    """Return (node, root) for each non-root node, where root is the smallest node in its connected component."""
    components = []
    for edge in map(set, edges):
        merged = edge.union(*(nodes for nodes in components if nodes & edge))
        components = [nodes for nodes in components if not nodes & edge] + [merged]
    return [(node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, node) for node in range(2000, 3000)),
        *((rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(200)),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=COUNT, b=COUNT)
    )
    assert_same_rows(find_connected_components(edges_df), flood_fill(edges))


@pytest.mark.usefixtures("like_a_cluster")
def test_similar_supplier_names_match_all_pairs_comparison(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(identity, "_SPELLINGS_PER_SHARD", 3)
    rng = random.Random(0)
    names = ["".join(rng.choices("aAb1 .ßé", k=rng.randrange(7))) for _ in range(300)]
    names += [
        "LONG" * 300,
        "LONG" * 150 + "-X-" + "LONG" * 150,
        "LONG" * 299 + "LOGN",
        None,
    ]
    data_dir = write_tables(tmp_path, pos_lines=make_lines("supplier", *zip(names)))
    pairs_df = identity.find_similar_supplier_names(dataset.sales(spark, data_dir))
    assert_matches_sql(pairs_df, identity_sql.SIMILAR_SUPPLIER_NAMES, data_dir)
