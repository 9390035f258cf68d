"""Build and write the silver and gold tables of one load."""

import logging
from collections import ChainMap
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockledger.model.dimensions import ORDER_DIMENSIONS, Calendar
from dockledger.model.order_lines import with_dates, with_values
from dockledger.model.receipts import split_receipts
from dockledger.model.star import RECEIPT_TABLES, Model
from dockledger.schemas import AMENDMENTS, BRONZE, GOLD, INGESTED_AT, ROLLUP, SILVER
from dockledger.session import run_concurrently
from dockledger.sources.extracts import BronzeExtracts
from dockledger.sources.lake import Lake, create_scratch_lake
from dockledger.sources.receipt_files import BRONZE_RECEIPTS
from dockledger.sources.scratch import short_lived_scratch

log = logging.getLogger(__name__)

SILVER_AND_GOLD = (*SILVER, *GOLD)
INDEPENDENT_TABLES = (
    *BRONZE,
    "silver_purchase_orders",
    "silver_stock_issues",
    "dim_date",
)

# Facts are written in evenly sized files, clustered on the columns that reports filter on most.
CLUSTERING = {
    "fact_po_line": ("order_date_key",),
    "fact_inventory_monthly": ("item_key",),
}


def build_tables(
    lake: Lake,
    source: Mapping[str, DataFrame],
    table_names: Collection[str] = SILVER_AND_GOLD,
    *,
    calendar: Calendar | None = None,
    quarantine_null_qty: bool = False,
) -> Model:
    """Replace the named tables with those derived from ``source``, and return the load's model.

    Facts are built last, from their stored inputs; all other tables are built concurrently. No
    pre-existing lake data is read. ``quarantine_null_qty`` quarantines receipts with a null
    quantity instead of letting them fail the quality gate. The caller must commit.
    """
    written: dict[str, DataFrame] = {}
    model = Model(lake.spark, ChainMap(written, source), calendar)
    for table, state_table in (
        ("silver_purchase_orders", AMENDMENTS),
        ("fact_po_line", ROLLUP),
    ):
        if table in table_names:
            lake.drop(state_table)

    def write_table(name: str, df: DataFrame) -> None:
        if name in CLUSTERING:
            df = _cluster_fact(name, df)
        if name == BRONZE_RECEIPTS and INGESTED_AT not in df.columns:
            df = df.withColumn(INGESTED_AT, lit(None).cast("timestamp"))
        lake.replace(name, df)
        written[name] = lake[name]
        log.info("Stored %s", name)

    def write_sequentially(*ordered_names: str) -> None:
        for name in ordered_names:
            if name in table_names:
                write_table(name, model[name])

    def write_receipts() -> None:
        if "silver_receipts_quarantine" not in table_names:
            write_sequentially("silver_goods_receipts")
            return
        # Only the order keys are needed, so derive them instead of waiting for the orders write.
        orders = Model(lake.spark, source)["silver_purchase_orders"]
        with short_lived_scratch(lake.spark):
            bronze = source["bronze_goods_receipts"]
            receipt_dfs = split_receipts(
                bronze, orders, quarantine_null_qty=quarantine_null_qty
            )
            tables = zip(RECEIPT_TABLES, receipt_dfs)
            writes = (
                partial(write_table, name, df)
                for name, df in tables
                if name in table_names
            )
            run_concurrently(lake.spark, *writes)

    def write_fact(fact_model: Model, name: str) -> None:
        # A lake with receipt history supports incremental refresh, which adds to this rollup.
        if name == "fact_po_line" and BRONZE_RECEIPTS in lake:
            write_table(ROLLUP, fact_model.receipt_rollup())
        write_table(name, fact_model[name])

    run_concurrently(
        lake.spark,
        write_receipts,
        *(
            partial(write_sequentially, dim.master, dim.table)
            for dim in ORDER_DIMENSIONS
        ),
        *(partial(write_sequentially, name) for name in INDEPENDENT_TABLES),
    )
    fact_names = [name for name in CLUSTERING if name in table_names]
    with short_lived_scratch(lake.spark):
        fact_model = (
            model.ranked_once().matched_once() if len(fact_names) > 1 else model
        )
        run_concurrently(
            lake.spark, *(partial(write_fact, fact_model, name) for name in fact_names)
        )
    return model


def rebuild(
    lake: Lake, calendar: Calendar | None = None, quarantine_null_qty: bool = False
) -> Model:
    """Rebuild all silver and gold tables from the lake's bronze tables. The caller must commit."""
    bronze = lake.select(BRONZE)
    return build_tables(
        lake, bronze, calendar=calendar, quarantine_null_qty=quarantine_null_qty
    )


def build_in_scratch(
    spark: SparkSession,
    extracts_folder: str,
    table_names: Collection[str] = SILVER_AND_GOLD,
) -> Lake:
    """Build the named tables from raw extracts in a new scratch lake, and return the lake."""
    lake = create_scratch_lake(spark)
    build_tables(lake, BronzeExtracts(spark, extracts_folder), table_names)
    lake.commit()
    return lake


def _cluster_fact(name: str, fact: DataFrame) -> DataFrame:
    if name == "fact_po_line":
        # Recompute derived columns after the rebalance so that they are not shuffled.
        rebalanced = with_dates(with_values(fact.hint("rebalance", "order_date")))
    else:
        rebalanced = fact.hint("rebalance", *CLUSTERING[name])
    return rebalanced.sortWithinPartitions(*CLUSTERING[name])
