"""Check analytics against per-unit reference implementations and estimates against exact values."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, struct

from dockledger import Model, crosscheck
from dockledger.analytics import costing, queries, sketches
from tests.compare import sorted_rows, run_sql

MOVEMENT_SCHEMA = """item_code string, warehouse_code string, movement_date date, qty_in long,
    qty_out int, unit_price decimal(12,2)"""


@pytest.fixture(scope="module")
def movements() -> list[tuple]:
    rng = random.Random(11)
    rows = []
    for _ in range(900):
        day = date(2025, 1, 1) + timedelta(rng.randrange(0, 200, 9))
        price = rng.choice([None, Decimal("1.10"), Decimal("2.35"), Decimal("7.00")])
        movement = rng.choice(
            [(rng.randint(1, 4), 0, price), (0, rng.randint(1, 4), None)]
        )
        rows.append((f"I{rng.randrange(40)}", "W", day, *movement))
    return sorted(rows, key=lambda row: (*row[:3], row[5] is None, row[5] or 0))


def test_fifo_cost_matches_per_unit_reference(table, movements):
    fifo_queues = defaultdict(list)
    issued_by_month = defaultdict(list)
    for item, _, _, qty_in, _, price in movements:
        fifo_queues[item] += ["unpriced" if price is None else price] * qty_in
    for item, warehouse, day, _, qty_out, _ in movements:
        for _ in range(qty_out):
            unit = fifo_queues[item].pop(0) if fifo_queues[item] else "uncovered"
            issued_by_month[item, warehouse, day.year * 100 + day.month].append(unit)
    expected = [
        (*key, len(units), units.count("uncovered"), units.count("unpriced"))
        + (sum(unit for unit in units if isinstance(unit, Decimal)),)
        for key, units in issued_by_month.items()
    ]
    assert (
        sorted_rows(costing.compute_fifo_issue_cost(table(MOVEMENT_SCHEMA, *movements)))
        == expected
    )


def test_moving_average_resets_after_negative_stock(table):
    rows = [
        (date(2025, 1, 1), 5, 0, None),
        (date(2025, 2, 1), 10, 0, Decimal(2)),
        (date(2025, 2, 2), 5, 0, Decimal(6)),
        (date(2025, 3, 1), 0, 25, None),
        (date(2025, 4, 1), 10, 0, Decimal(9)),
    ]
    valuation_df = costing.compute_moving_average_cost(
        table(MOVEMENT_SCHEMA, *(("I", "W", *row) for row in rows))
    )
    assert [row[2:] for row in sorted_rows(valuation_df)] == [
        (202501, 5, None, None),
        (202502, 20, 3.0, 60.0),
        (202503, -5, 3.0, -15.0),
        (202504, 5, 9.0, 45.0),
    ]


@pytest.fixture(params=["sample", "messy"])
def folder(request, sample_data, messy_extracts) -> str:
    return str(sample_data / "sf0.1") if request.param == "sample" else messy_extracts


def test_quantile_estimates_are_within_rank_error_bound(spark, folder):
    model = Model.from_extracts(spark, folder)
    values = defaultdict(list)
    lines_df = model["silver_purchase_orders"].join(model["silver_items"], "item_code")
    lines_df = lines_df.selectExpr("category", "ordered_qty * unit_price AS value")
    for category, value in sorted_rows(lines_df.filter("value IS NOT NULL")):
        values[category].append(value)
    actual = sorted_rows(queries.approx_order_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (key, len(exact)) for key, exact in values.items()
    ]
    for category, count, *estimates in actual:
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = bisect_left(values[category], estimate) + 1
            max_rank = bisect_right(values[category], estimate)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_distinct_item_estimates_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT warehouse_code, year_month, count(*), count(DISTINCT item_code)
        FROM (SELECT *, strftime(issue_date, '%Y%m')::INT AS year_month
              FROM ({crosscheck.build_statement("silver_stock_issues")}) WHERE COLUMNS(*) IS NOT NULL)
        GROUP BY CUBE (warehouse_code, year_month)"""
    grains = {
        (1, 1): "warehouse_month",
        (1, 0): "warehouse",
        (0, 1): "month",
        (0, 0): "all",
    }
    expected = {
        (
            grains[warehouse is not None, month is not None],
            warehouse,
            month,
            issue_count,
        ): item_count
        for warehouse, month, issue_count, item_count in sorted_rows(
            run_sql(exact_sql, folder)
        )
    }
    actual = {
        row[:4]: row[4]
        for row in sorted_rows(queries.approx_active_items(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_finds_heavy_hitters_in_high_cardinality_order_numbers(spark):
    number_expr = """CASE WHEN id % 200 = 0 THEN ' everywhere' WHEN id < 504 THEN 'early'
        WHEN id % 300 = 1 THEN 'not enough' ELSE string(id) END AS number"""
    receipts_df = spark.range(100_000, numPartitions=7).select(
        struct(expr(number_expr)).alias("po_ref")
    )
    expected = [("early", 501, 100_000), ("everywhere", 500, 100_000)]
    assert sorted_rows(sketches.find_frequent_order_numbers(receipts_df)) == expected
