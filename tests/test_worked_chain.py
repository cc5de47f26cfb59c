"""Check queries against hand-calculated results for a retail chain with two stores and two items.

Store A promotes the focal item F in the second week, which triples its units and halves those of the peer
item P. Store B sells F above its RRP, has a duplicate of that line, and has two different RRPs for P.
"""

import math

import pytest

from tests.builders import day, make_delivery, make_lines, make_sales_df, write_tables
from tests.comparing import assert_same_rows
from tillscope.models.elasticity import estimate_price_elasticity
from tillscope.queries.catalog import QUERIES

LINES = make_lines(
    "store_name item_code supplier description date_of_sale quantity total_sales rrp",
    *[
        ("A", "F", "Zomvaro", "OIL 1L", day(day_number), 1, 100, 100)
        for day_number in (1, 2)
    ],
    *[
        ("A", "F", "Zomvaro", "OIL 1L", day(day_number), 3, 240, 100)
        for day_number in (8, 9)
    ],
    *[
        ("A", "P", "Peer", "OIL 1L", day(day_number), 4, 400, 100)
        for day_number in (1, 2)
    ],
    *[
        ("A", "P", "Peer", "OIL 1L", day(day_number), 2, 200, 100)
        for day_number in (8, 9)
    ],
    *[("B", "F", "Zomvaro", "OIL 1L", day(1), 2, 240, 100)] * 2,
    ("B", "P", "Peer", "OIL", day(1), 1, 100, 100),
    ("B", "P", "Peer", "OIL", day(2), 1, 100, 80),
)
# The latest version contains a duplicate sale and is delivered twice. The superseded version contains a return.
DELIVERIES = make_delivery(
    1, 5, make_lines("item_code", "X", "X", "Y", "Z")
) * 2 + make_delivery(2, 4, make_lines("quantity", [-1]))
TEXT_LINES = [
    {"store_name": store, "quantity": quantity, "date_of_sale": date}
    for store, quantity, date in [
        ("A", "1,200", "1/2/2024"),
        ("A", "1,200", None),
        (None, " 3 ", "2024-02-30"),
    ]
]
STDDEV = math.sqrt(200)

EXPECTED = {
    "duplicate_keys": [("B", day(1), "F", 2, 1)],
    "daily_issue_rates": [
        *[
            ("A", day(day_number), 2, 0.0, 0.0, 0.0, 0.0, 0.0)
            for day_number in (1, 2, 8, 9)
        ],
        ("B", day(1), 3, 0.0, 2 / 3, 0.0, 0.0, 0.0),
        ("B", day(2), 1, 0.0, 0.0, 0.0, 0.0, 0.0),
    ],
    "rrp_stability": [
        ("A", "F", 4, 100.0, 0.0, 0.0),
        ("A", "P", 4, 100.0, 0.0, 0.0),
        ("B", "F", 2, 100.0, 0.0, STDDEV / 2),
        ("B", "P", 2, 90.0, STDDEV, STDDEV / 2),
    ],
    "delivered_store_health": [
        ("A", 4, 0.0, 0.5, 0.0, 0.0, 0.0, 1.0, 0.5, 1.0, 0.0, 1.0, 85.0)
    ],
    "median_health_score": [[(100 + 70) / 2]],
    "weekly_price_index": [
        (day(1), 680 / 6, 100.0, 680 / 600, None),
        (day(8), 80.0, 100.0, 0.8, 680 / 600),
    ],
    "section_price_index": [
        ("FATS", "OIL", 2, 1, 12.0, (0.9 * 8 + 1.2 * 4) / 12, 0.9, 1.2)
    ],
    "promo_threshold_sweep": [
        (pct, days, *[int(pct <= 20 and days <= 2)] * 2)
        for pct in range(5, 35, 5)
        for days in (1, 2, 3, 7)
    ],
    "item_attributes": [
        ("F", "OIL 1L", "Zomvaro", "FATS", "OIL", 6, 1),
        ("P", "OIL 1L", "Peer", "FATS", "OIL", 4, 2),
        ("P", "OIL", "Peer", "FATS", "OIL", 2, 2),
    ],
    "top_uplift": [
        (1, "A", "F", "OIL 1L", 2.0, 0.5, 320 / 3, 80.0),
        (2, "A", "P", "OIL", 0.0, 0.0, 100.0, 0.0),
        (3, "A", "P", "OIL 1L", 0.0, 0.0, 100.0, 0.0),
        (4, "B", "F", "OIL 1L", 0.0, 0.5, 320 / 3, 80.0),
        (5, "B", "P", "OIL", 0.0, 0.0, 100.0, 0.0),
        (6, "B", "P", "OIL 1L", 0.0, 0.0, 100.0, 0.0),
    ],
    "top_coverage": [
        (1, "A", "F", "OIL 1L", 0.5, 2.0),
        (2, "B", "F", "OIL 1L", 0.5, 0.0),
        (3, "A", "P", "OIL", 0.0, 0.0),
        (4, "A", "P", "OIL 1L", 0.0, 0.0),
        (5, "B", "P", "OIL", 0.0, 0.0),
        (6, "B", "P", "OIL 1L", 0.0, 0.0),
    ],
    "depth_vs_uplift": [((0.1 - 0.2) / 2, 2.0)],
    "promo_cannibalisation": [("FATS", "OIL", False, 1, 2, 4.0, 8.0, 0.5)],
    "store_scorecard": [
        ("A", 100.0, False, 2, 1, 2.0, 0.9),
        ("B", 70.0, True, 2, 0, None, 1.2),
    ],
    "supplier_scorecard": [
        ("Zomvaro", 90.0, 2, 1, 1160.0, 2 / 6, (90 / 100 + 120 / 100) / 2),
        ("Peer", 85.0, 2, 1, 1400.0, 0.0, (100 / 90 + 100 / 120) / 2),
    ],
    "focal_promos_vs_peers": [
        ("FATS", "OIL", True, 2, 1, 2.0, -0.05),
        ("FATS", "OIL", False, 2, 0, None, -0.25 / 6),
    ],
    "reliable_store_price_index": [
        ("all", 2, 100.0, 100.0, 1.0),
        ("reliable", 1, 90.0, 100.0, 0.9),
        ("unreliable", 1, 120.0, 100.0, 1.2),
    ],
    "coercion_rejects": [
        ("quantity", "1,200", 2, 1),
        ("date_of_sale", "2024-02-30", 1, 0),
    ],
    "profile_text": [
        ("store_name", 12, 0, 1, 1.0, 1),
        ("item_code", 12, 0, 1, 1.0, 1),
        ("item_barcode", 12, 0, 4, 4.0, 4),
        ("description", 12, 0, 3, 5.5, 6),
        ("category", 12, 0, 4, 4.0, 4),
        ("department", 12, 0, 6, 6.0, 6),
        ("sub_department", 12, 0, 4, 4.0, 4),
        ("section", 12, 0, 3, 3.0, 3),
        ("supplier", 12, 0, 4, 5.5, 7),
    ],
}


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    tables = {
        "pos_lines": LINES,
        "pos_deliveries": DELIVERIES,
        "pos_text_lines": TEXT_LINES,
    }
    return write_tables(tmp_path_factory.mktemp("chain"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(spark, chain_dir, name):
    assert_same_rows(QUERIES[name](spark, chain_dir), EXPECTED[name])


def test_elasticity_is_minus_two_when_halving_price_quadruples_units(spark):
    rows = make_lines(
        "item_code quantity total_sales",
        *[("X", 3, 300), ("X", 12, 600)] * 5,
        ("few", 1, 100),
    )
    assert_same_rows(
        estimate_price_elasticity(make_sales_df(spark, rows)),
        [("X", 10, -2.0, math.log(3)), ("few", 1, None, None)],
    )
