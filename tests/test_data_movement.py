"""Test how much data jobs shuffle and write under the query plans used for large inputs."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from dockledger.model import receipts
from dockledger.operators import hot_keys, sieves
from dockledger.operators.joins import filter_by_keys
from dockledger.plans.build import build_in_scratch
from dockledger.schemas import GOLD
from tests.compare import assert_same


@pytest.fixture
def large(monkeypatch, configure):
    """Disable automatic broadcast joins and lower size thresholds to prefilter small tables."""
    monkeypatch.setattr(hot_keys, "MIN_COUNTED_BYTES", 0)
    monkeypatch.setattr(sieves, "BYTES_PER_WORD", 16)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the number of shuffle records written by its main plan."""

    def count_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            count_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "assess", [receipts.assess_receipts, receipts.assess_first_copies]
)
def test_only_prefiltered_receipts_are_shuffled(spark, request, assess):
    bronze_df = spark.range(20_000).selectExpr(
        "CASE id % 500 WHEN 0 THEN NULL WHEN 1 THEN ' R' || (id + 9) ELSE 'R' || id END receipt_id",
        "'2024-01-01' AS receipt_ts",
        "'N' AS warehouse",
        "if(id % 500 = 2, NULL, struct(' P' || id div 2 AS number, nullif(1L, id) AS line)) po_ref",
        "nullif(id % 50, 7) AS qty",
        "string(id % 4) AS _source_file",
    )
    orders_df = spark.range(20, 10_040).selectExpr(
        "'P' || if(id < 10000, id, id - 900) AS po_number",
        "nullif(1, id - 30) AS po_line",
    )
    expected_df = assess(bronze_df, orders_df)
    request.getfixturevalue("large")
    actual_df = assess(bronze_df, orders_df)
    assert count_shuffled_rows(actual_df) < 2000
    assert_same(actual_df, expected_df)


@pytest.fixture
def written_plans(monkeypatch, configure) -> dict[str, str]:
    """Capture the physical plan of every Parquet write, keyed by output path."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = {}

    def spy_write(writer, path, original=DataFrameWriter.parquet) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def get_latest_write_plan(plans: dict[str, str], table_name: str) -> str:
    """Return the physical plan of the latest write to a table."""
    return [
        plan for path, plan in plans.items() if re.search(f"/{table_name}(/|$)", path)
    ][-1]


def test_fact_tables_share_one_receipt_order_join(spark, messy_extracts, written_plans):
    build_in_scratch(spark, messy_extracts)
    for fact in ("fact_po_line", "fact_inventory_monthly"):
        assert "order_rows" not in get_latest_write_plan(written_plans, fact)


@pytest.mark.usefixtures("large")
def test_merge_on_read_avoids_shuffling_most_unchanged_rows(spark, lake):
    def make_df(count: int, value_expr: str):
        return spark.range(count, numPartitions=2).selectExpr(
            "nullif(id, 0) AS k", f"{value_expr} AS v"
        )

    lake.replace("t", make_df(20_000, "id"))
    lake.upsert("t", make_df(100, "-id - 1"), ["k"])
    lake.delete("t", make_df(200, "id").filter("k % 2 = 1").select("k"))
    assert count_shuffled_rows(lake["t"]) < 2000
    expected_df = make_df(20_000, "if(id < 100, -id - 1, id)").filter(
        "k IS NULL OR k >= 200 OR k % 2 = 0"
    )
    assert_same(lake["t"], expected_df)


@pytest.mark.usefixtures("large")
def test_filter_by_keys_avoids_shuffling_most_unmatched_rows(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 100)
    matched_df = filter_by_keys(df, keys_df, ["id"])
    assert count_shuffled_rows(matched_df) < 2000
    assert_same(matched_df, keys_df)


@pytest.mark.usefixtures("large")
def test_gold_only_build_prefilters_receipts_before_deduplication(
    spark, messy_extracts, written_plans
):
    build_in_scratch(spark, messy_extracts, GOLD)
    (dedup_plan,) = get_dedup_plans(written_plans)
    assert "getbit" in dedup_plan


def get_dedup_plans(plans: dict[str, str]) -> list[str]:
    """Return the plans that rank duplicate receipts with ``row_number``."""
    return [
        plan for plan in plans.values() if re.search("row_number.*raw_receipt_id", plan)
    ]


def test_derived_columns_are_excluded_from_clustering_shuffle(
    spark, messy_extracts, written_plans
):
    build_in_scratch(spark, messy_extracts, ["fact_po_line"])
    _, shuffle_input_plan = get_latest_write_plan(written_plans, "fact_po_line").split(
        "REBALANCE_PARTITIONS_BY_COL"
    )
    assert not re.search(
        "order_value|received_value|lead_time_days|order_date_key", shuffle_input_plan
    )
