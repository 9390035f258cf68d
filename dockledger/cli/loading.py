"""CLI commands that run the batch pipeline from landing to publishing, end to end or by stage."""

import json
from argparse import Namespace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from dockledger.cli.common import (
    LAKE_ARG,
    argument,
    command,
    write_or_show,
    open_existing_lake,
    folder,
)
from dockledger.model.dimensions import Calendar
from dockledger.model.star import Model
from dockledger.operators.stacking import table_row_counts
from dockledger.plans.build import SILVER_AND_GOLD, rebuild
from dockledger.plans.daily import run_daily, run_succeeded
from dockledger.plans.medallion import run_medallion
from dockledger.plans.publish import validate_and_publish
from dockledger.quality import gates
from dockledger.quality.profiles import detect_schema_drift
from dockledger.schemas import BRONZE, GOLD
from dockledger.sources.export import export_tables
from dockledger.sources.files import Location
from dockledger.sources.lake import Lake
from dockledger.sources.landing import SOURCES, load_bronze
from dockledger.sources.scratch import materialize

CHECKS = {
    "standard": gates.standard_checks,
    "strict": gates.strict_checks,
    "invariants": gates.invariant_checks,
}

LANDING_ARG = folder("--landing", "where the source systems put their files")
EXPORT_ARG = folder("--export", "where the gold tables are copied to")
PUBLISHED_ARG = folder("--published", "the lake that readers use")
RUN_ID_ARG = argument("--run-id", "the load's name, such as its date", required=True)
BUILD_ARGS = (
    argument(
        "--calendar",
        "the first and last day of dim_date",
        nargs=2,
        type=date.fromisoformat,
        default=(),
        metavar="DAY",
    ),
    argument(
        "--quarantine-null-qty",
        "set receipts without a quantity aside instead of letting them fail the gate",
        action="store_true",
    ),
)


@command(LANDING_ARG, LAKE_ARG, EXPORT_ARG, *BUILD_ARGS)
def run(spark: SparkSession, options: Namespace) -> None:
    """Ingest, build and validate a load, then export the gold tables if validation passes."""
    lake = Lake(spark, options.lake)
    write_or_show(
        run_medallion(
            lake, options.landing, options.export, transform=partial(_rebuild, options)
        )
    )


@command(LANDING_ARG, LAKE_ARG, PUBLISHED_ARG, RUN_ID_ARG, *BUILD_ARGS)
def daily(spark: SparkSession, options: Namespace) -> int:
    """Start or resume the daily pipeline: ingest, build, validate and publish."""
    lake = Lake(spark, options.lake)
    published_lake = Lake(spark, options.published)
    ingest_fn = partial(load_bronze, landing=options.landing)
    write_or_show(
        run_daily(
            lake, published_lake, options.run_id, ingest_fn, partial(_rebuild, options)
        )
    )
    return 0 if run_succeeded(lake) else 1


@command(
    LANDING_ARG,
    LAKE_ARG,
    argument(
        "--tables", "load only these", nargs="+", choices=BRONZE, default=list(BRONZE)
    ),
)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Overwrite bronze tables with data from the landing files."""
    lake = Lake(spark, options.lake)
    sources = [source for source in SOURCES if source.table in options.tables]
    load_bronze(lake, options.landing, sources)
    lake.commit()
    write_or_show(table_row_counts(lake.select(options.tables)))


@command(LAKE_ARG, *BUILD_ARGS)
def build(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the silver and gold tables from bronze."""
    lake = open_existing_lake(spark, options.lake)
    _rebuild(options, lake)
    lake.commit()
    write_or_show(table_row_counts(lake.select(SILVER_AND_GOLD)))


@command(
    LAKE_ARG,
    argument("--checks", "which set to run", choices=CHECKS, default="standard"),
)
def gate(spark: SparkSession, options: Namespace) -> None:
    """Run data quality checks on the stored tables."""
    report_df = materialize(
        CHECKS[options.checks](Model(spark, open_existing_lake(spark, options.lake)))
    )
    gates.enforce(report_df)
    write_or_show(report_df)


@command(
    LAKE_ARG,
    argument(
        "--model",
        "a JSON object of tables and columns; gold by default",
        metavar="FILE",
    ),
)
def drift(spark: SparkSession, options: Namespace) -> int:
    """Report schema drift: missing or unexpected columns relative to the declared model."""
    lake = open_existing_lake(spark, options.lake)
    expected_schemas = (
        json.loads(Location(spark, options.model).read_text())
        if options.model
        else GOLD
    )
    stored_tables = lake.select(name for name in expected_schemas if name in lake)
    drift_df = detect_schema_drift(spark, expected_schemas, stored_tables).filter(
        "status <> 'ok'"
    )
    write_or_show(drift_df)
    return 0 if drift_df.isEmpty() else 1


@command(LAKE_ARG, PUBLISHED_ARG, RUN_ID_ARG)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Validate a built lake and publish its gold tables if validation passes."""
    lake = open_existing_lake(spark, options.lake)
    published_lake = Lake(spark, options.published)
    write_or_show(
        validate_and_publish(lake, Model(spark, lake), published_lake, options.run_id)
    )


@command(LAKE_ARG, EXPORT_ARG)
def export(spark: SparkSession, options: Namespace) -> None:
    """Validate a built lake and, if it passes, export its gold tables for downstream teams."""
    lake = open_existing_lake(spark, options.lake)
    gates.enforce(gates.check_and_record(lake, Model(spark, lake)))
    write_or_show(
        table_row_counts(export_tables(spark, lake.select(GOLD), options.export))
    )


def _rebuild(options: Namespace, lake: Lake) -> Model:
    return rebuild(lake, Calendar(*options.calendar), options.quarantine_null_qty)
