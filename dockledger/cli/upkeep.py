"""CLI commands for incremental updates and lake maintenance between full loads."""

from argparse import Namespace

from pyspark.sql import SparkSession

from dockledger.cli.common import (
    LAKE_ARG,
    OUTPUT_ARG,
    argument,
    command,
    write_or_show,
    open_existing_lake,
    folder,
)
from dockledger.incremental.facts import apply_deliveries, apply_item_updates
from dockledger.plans.build import CLUSTERING
from dockledger.plans.sql_models import run_sql_models
from dockledger.quality.queries import malformed_value_audit, unknown_code_audit
from dockledger.sources.compaction import TARGET_FILE_BYTES, compact_table
from dockledger.sources.csv_files import read_csv
from dockledger.sources.lake import Lake
from dockledger.sources.landing import read_updates
from dockledger.sources.receipt_files import read_receipt_folder

AUDITS = {"malformed": malformed_value_audit, "codes": unknown_code_audit}
UPDATE_ARGS = (
    argument("--item-updates", "new images of items", metavar="CSV"),
    argument("--order-updates", "new images of order lines", metavar="CSV"),
)


@command(
    argument("kind", "what to look for", choices=AUDITS),
    LAKE_ARG,
    *UPDATE_ARGS,
    OUTPUT_ARG,
)
def audit(spark: SparkSession, options: Namespace) -> None:
    """Report malformed values or unknown codes in bronze tables and update files."""
    update_paths = {
        "item_updates": options.item_updates,
        "po_updates": options.order_updates,
    }
    update_dfs = {
        name: read_csv(spark, path) for name, path in update_paths.items() if path
    }
    lake = open_existing_lake(spark, options.lake)
    write_or_show(AUDITS[options.kind](spark, lake.root, **update_dfs), options.output)


@command(
    LAKE_ARG,
    *UPDATE_ARGS,
    argument(
        "--receipt-files",
        "JSON arrays; those loaded before are skipped",
        metavar="FOLDER",
    ),
)
def update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally apply item updates, order updates and new receipt files."""
    lake = open_existing_lake(spark, options.lake)
    if options.item_updates:
        apply_item_updates(lake, read_updates(spark, options.item_updates))
    apply_deliveries(
        lake,
        read_updates(spark, options.order_updates) if options.order_updates else None,
        (
            read_receipt_folder(spark, options.receipt_files)
            if options.receipt_files
            else None
        ),
    )
    lake.commit()


@command(
    argument(
        "names", "the tables to store, in order; each has a file NAME.sql", nargs="+"
    ),
    LAKE_ARG,
    folder("--sql-folder", "where the files are"),
    argument(
        "--schema", "the catalog schema in which the results appear", required=True
    ),
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL models (SELECT files) in order against the lake and save each result as a table."""
    lake = Lake(spark, options.lake)
    write_or_show(
        run_sql_models(lake, options.schema, options.sql_folder, options.names)
    )


@command(
    argument("tables", "the tables to rewrite; all by default", nargs="*"),
    LAKE_ARG,
    argument(
        "--target-mb",
        "the file size to aim for",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
    ),
)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact tables into fewer, larger files."""
    lake = open_existing_lake(spark, options.lake)
    for table_name in options.tables or list(lake):
        compact_table(
            lake, table_name, options.target_mb << 20, CLUSTERING.get(table_name, ())
        )


@command(
    LAKE_ARG,
    argument(
        "--published",
        "every lake that this one publishes to, since they read its folders",
        nargs="*",
        required=True,
        metavar="FOLDER",
    ),
)
def superseded(spark: SparkSession, options: Namespace) -> None:
    """List unreferenced folders for a retention job to clean up. Nothing is deleted."""
    lake, *published_lakes = (
        open_existing_lake(spark, root) for root in (options.lake, *options.published)
    )
    for superseded_folder in lake.superseded_folders(*published_lakes):
        print(superseded_folder)
