"""Test reports and measures on the stored worked example against hand-calculated values."""

from decimal import Decimal as D

import pytest

from dockledger import Model
from dockledger.reports.measures import evaluate_measures
from dockledger.sources.scratch import materialize
from tests.compare import assert_same

EXPECTED_VIEW_ROWS = {
    "supplier_scorecard": [
        ("SUP-1", "Alder", "India", 3, D("66.7"), 100, 100, 9, 196),
        ("SUP-2", "Birch", "China", 2, 0, 50, 50, 8, 81),
    ],
    "stock_position": [
        ("North DC", "Packaging", 16, 40),
        ("North DC", "Spares", 11, 110),
        ("South DC", "Spares", -1, -10),
    ],
}


@pytest.fixture(scope="module")
def messy_orders(spark, messy_extracts) -> Model:
    po_lines_df = materialize(
        Model.from_extracts(spark, messy_extracts)["fact_po_line"]
    )
    return Model(spark, {"fact_po_line": po_lines_df})


@pytest.mark.parametrize(
    ("attribute", "wanted", "condition"),
    [
        ("date", "2025-02-28", "date = '2025-02-28'"),
        ("month_name", ["Mar", "Dec"], "month_name IN ('Mar', 'Dec')"),
        ("fiscal_year", [2026, None], "fiscal_year = 2026 OR fiscal_year IS NULL"),
        ("year", 1999, "false"),
    ],
)
def test_date_filter_matches_filtering_after_aggregation(
    messy_orders, attribute, wanted, condition
):
    args = messy_orders, ["po_lines", "otif_rate_py"], [attribute]
    assert_same(
        evaluate_measures(*args, {attribute: wanted}),
        evaluate_measures(*args).filter(condition),
    )
