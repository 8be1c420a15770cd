"""Trade job tests on four dealers, four customers and seven line items. All names and values are synthetic."""

from collections import Counter
from decimal import Decimal

import pytest

TABLES = {
    "region": [(0, "North"), (1, "South")],
    "nation": [(3, "NATION_3", 0), (4, "NATION_4", 0), (5, "NATION_5", 1)],
    "customer": [
        (1, "Ann", 3, 10.0, "BUILDING"),
        (2, "Bo", 4, 20.0, "BUILDING"),
        (3, "Cy", 3, None, "MACHINERY"),
        (4, "Di", None, 5.0, None),
    ],
    "supplier": [
        (1, "Alfa", 3, 5.0),
        (2, "Beta", 4, 10.0),
        (3, "Gamma", 3, None),
        (4, "Delta", None, 10.0),
    ],
    "part": [
        (1, "blue ring", "B1", "STANDARD", 1, 2.0),
        (2, "red bolt", "B1", "STANDARD", 1, 2.0),
        (3, "red bolt", "B2", "SMALL", 1, 9.0),
        (4, "redwood nut", "B2", "SMALL", 2, None),
    ],
    "orders": [
        (1, 1, "O", 100.0, None, "1-URGENT"),
        (2, 1, "O", 50.0, None, "2-HIGH"),
        (3, 2, "O", 30.0, None, "1-URGENT"),
        (4, 3, "O", 40.0, None, "1-URGENT"),
        (5, 4, "F", 7.0, None, "2-HIGH"),
    ],
    # The last line item references an order and a dealer that don't exist.
    "lineitem": [
        (1, 1, 1, 1, 100.0, 60.0, 0.10, 0.0, "N", "O"),
        (1, 1, 1, 2, 100.0, 100.0, 0.00, 0.0, "N", "F"),
        (2, 2, 2, 1, 10.0, 70.0, 0.05, 0.0, "R", "O"),
        (3, 1, 3, 1, 150.0, 10.0, 0.00, 0.0, "R", "F"),
        (3, 4, 2, 2, 0.0, 5.0, 0.02, 0.0, "N", "O"),
        (4, 3, 3, 1, 50.0, 60.0, 0.50, 0.0, "N", "O"),
        (9, 2, 9, 1, 1.0, 1.0, 0.00, 0.0, "N", "O"),
    ],
}

EXPECTED_RESULTS = {
    "buyers_at_stocking_dealers": (
        "c_custkey c_name",
        [(1, "Ann"), (2, "Bo"), (3, "Cy")],
    ),
    "products_bought_in_nation": (
        "p_partkey p_name",
        [(1, "blue ring"), (2, "red bolt")],
    ),
    "buyers_of_every_colour": ("c_custkey c_name", [(1, "Ann")]),
    "buyers_without_returns_in_nation": ("c_custkey c_name", [(1, "Ann"), (3, "Cy")]),
    "single_dealer_buyers": ("c_name s_suppkey", [("Ann", 1), ("Cy", 3)]),
    "dealer_foreign_markets": (
        "s_suppkey n_nationkey n_customers",
        [(1, 4, 1), (1, 5, 0), (2, 3, 2), (2, 5, 0), (3, 4, 1), (3, 5, 0)],
    ),
    "poorer_supplier_counts": (
        "c_custkey n_poorer nearest_balance",
        [(1, 1, 5), (2, 3, 10)],
    ),
    "orders_without_lines": ("o_orderkey order_total", [(5, 7)]),
    "lines_above_order_total": (
        "l_orderkey l_linenumber excess",
        [(2, 1, 20), (4, 1, 20)],
    ),
    "repeat_buyer_mean_orders": ("c_name n_orders mean_order", [("Ann", 2, 75)]),
    "cheapest_and_dearest_parts": (
        "extreme p_partkey",
        [("cheapest", 1), ("cheapest", 2), ("dearest", 3)],
    ),
    "cheapest_open_offers": (
        "l_orderkey s_name price",
        [(1, "Alfa", 60), (4, "Gamma", 60)],
    ),
    "expected_revenue_by_product": ("p_partkey units revenue", [(1, 350, 700)]),
    "models_never_of_type": (
        "p_brand p_name",
        [("B2", "red bolt"), ("B2", "redwood nut")],
    ),
    "products_sharing_a_variant": ("p_name", [("blue ring",), ("red bolt",)]),
    "purchase_detail": (
        "c_name p_name s_name n_name r_name net_amount",
        [
            ("Ann", "blue ring", "Alfa", "NATION_3", "North", 54),
            ("Ann", "blue ring", "Alfa", "NATION_3", "North", 100),
            ("Ann", "red bolt", "Beta", "NATION_4", "North", Decimal("66.5")),
            ("Bo", "blue ring", "Gamma", "NATION_3", "North", 10),
            ("Bo", "redwood nut", "Beta", "NATION_4", "North", Decimal("4.9")),
            ("Cy", "red bolt", "Gamma", "NATION_3", "North", 30),
        ],
    ),
    "parts_bought_locally": ("l_partkey local_purchases", [(1, 2), (3, 1), (4, 1)]),
    "discounts_by_region_and_segment": (
        "r_regionkey c_mktsegment n_purchases min_discount max_discount",
        [
            (0, "BUILDING", 5, 0, Decimal("0.1")),
            (0, "MACHINERY", 1, Decimal("0.5"), Decimal("0.5")),
            (1, "BUILDING", 0, None, None),
            (1, "MACHINERY", 0, None, None),
        ],
    ),
    "best_average_dealers": ("s_name mean_units", [("Alfa", 100), ("Gamma", 100)]),
    "dealers_in_stock_range": ("s_name total_units", [("Alfa", 200), ("Gamma", 200)]),
    "dealer_presence_by_region": (
        "r_name n_dealers n_nations total_units",
        [("North", 3, 2, 410)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(answer_of, job):
    columns, expected_rows = EXPECTED_RESULTS[job]
    assert answer_of(job, columns) == Counter(expected_rows)
