"""CLI commands for reporting: views, KPIs, measures, named queries and predictions."""

import json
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
from dockledger.learning import deliveries
from dockledger.model.star import Model
from dockledger.queries import named_queries
from dockledger.reports.kpis import build_kpi_document, kpi_summary
from dockledger.reports.measures import (
    ATTRIBUTES,
    MEASURES,
    evaluate_measures,
    sort_for_display,
)
from dockledger.reports.views import REPORT_SCHEMA, create_report_views
from dockledger.schemas import GOLD, ORDER_KEY
from dockledger.sources.catalog import register_catalog_views
from dockledger.sources.lake import Lake
from dockledger.sources.scratch import materialize

TRAINERS = {
    "otif": deliveries.train_otif_model,
    "lead-time": deliveries.train_lead_time_model,
}
PREDICTORS = {
    "otif": deliveries.predict_otif_miss,
    "lead-time": deliveries.predict_lead_time,
}

OUTCOME_ARG = argument("outcome", "what the model predicts", choices=TRAINERS)
MODEL_ARG = folder("--model", "where the model is kept")


@command(
    LAKE_ARG, argument("--schema", "the catalog schema to use", default=REPORT_SCHEMA)
)
def views(spark: SparkSession, options: Namespace) -> None:
    """Register the gold tables and the two reporting views in the catalog for SQL clients."""
    lake = open_existing_lake(spark, options.lake)
    register_catalog_views(lake, options.schema, GOLD)
    create_report_views(lake, options.schema)


@command(LAKE_ARG)
def kpis(spark: SparkSession, options: Namespace) -> None:
    """Print the KPI summary as a JSON document."""
    summary = kpi_summary(Model(spark, open_existing_lake(spark, options.lake)))
    print(json.dumps(build_kpi_document(summary), indent=2))


@command(
    argument(
        "names", "any of %(choices)s", nargs="+", choices=MEASURES, metavar="MEASURE"
    ),
    LAKE_ARG,
    argument(
        "--by", "the attributes to group by", nargs="+", default=[], choices=ATTRIBUTES
    ),
    argument(
        "--where",
        "a filter; several on one attribute allow any of their values",
        nargs=2,
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "VALUE"),
    ),
    argument(
        "--subtotals", "add rows for coarser groups and the total", action="store_true"
    ),
    argument(
        "--formatted", "give display text instead of numbers", action="store_true"
    ),
    OUTPUT_ARG,
)
def measures(spark: SparkSession, options: Namespace) -> None:
    """Evaluate measures with optional grouping attributes and filters."""
    filters: dict[str, list[str]] = {}
    for attribute, value in options.where:
        filters.setdefault(attribute, []).append(value)
    measures_df = evaluate_measures(
        Model(spark, open_existing_lake(spark, options.lake)),
        options.names,
        options.by,
        filters,
        subtotals=options.subtotals,
        formatted=options.formatted,
    )
    write_or_show(sort_for_display(measures_df, options.by), options.output)


@command(
    argument(
        "name",
        "see the queries command",
        choices=sorted(named_queries()),
        metavar="NAME",
    ),
    folder(
        "--source",
        "raw Parquet extracts or, for reports and analyses, also a built lake",
    ),
    OUTPUT_ARG,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query."""
    write_or_show(named_queries()[options.name](spark, options.source), options.output)


@command()
def queries(spark: SparkSession, options: Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command(OUTCOME_ARG, LAKE_ARG, MODEL_ARG)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model on delivered order lines and save it."""
    lines_df = Model(spark, open_existing_lake(spark, options.lake)).order_lines(
        *deliveries.ENTITY_CODE_COLUMNS
    )
    train_df = materialize(
        lines_df.select(*deliveries.INPUT_COLUMNS, *deliveries.OUTCOME_COLUMNS)
    )
    TRAINERS[options.outcome](Lake(spark, options.model), train_df)


@command(OUTCOME_ARG, LAKE_ARG, MODEL_ARG, OUTPUT_ARG)
def predict(spark: SparkSession, options: Namespace) -> None:
    """Apply a saved model to the order lines that have no receipt yet."""
    lines_df = Model(spark, open_existing_lake(spark, options.lake)).order_lines(
        *deliveries.ENTITY_CODE_COLUMNS
    )
    undelivered_df = lines_df.filter("received_qty = 0").select(
        *ORDER_KEY, *deliveries.INPUT_COLUMNS
    )
    write_or_show(
        PREDICTORS[options.outcome](
            open_existing_lake(spark, options.model), undelivered_df
        ),
        options.output,
    )
