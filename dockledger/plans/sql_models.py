"""Extend the model with SQL SELECT files whose results are materialized as tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators.stacking import create_literal_df
from dockledger.session import create_isolated_session
from dockledger.sources.catalog import (
    create_schema,
    register_temp_views,
    register_catalog_views,
    quoted,
)
from dockledger.sources.files import Location
from dockledger.sources.lake import Lake

log = logging.getLogger(__name__)


def run_sql_models(
    lake: Lake, schema: str, sql_folder: str, names: Sequence[str]
) -> DataFrame:
    """Run ``<sql_folder>/<name>.sql`` for each name in order and return the tables' row counts.

    Each result overwrites the lake table of that name and is registered as ``schema.name``. Queries
    can reference lake tables and objects in ``schema`` by unqualified name. The first failure
    aborts the run, leaving that table and all subsequent ones unchanged.
    """
    create_schema(lake, schema)
    session = _create_model_session(
        lake, schema, inputs=[name for name in lake if name not in names]
    )
    row_counts = {}
    for name in names:
        query = (
            Location(session, f"{sql_folder}/{name}.sql")
            .read_text()
            .rstrip()
            .rstrip(";")
        )
        # Wrap in a subquery so that non-SELECT statements fail to parse instead of executing.
        lake.replace(name, session.sql(f"SELECT * FROM ({query}\n)"))
        lake.commit()
        register_catalog_views(lake, schema, [name])
        row_counts[name] = lake[name].count()
        log.info("Stored %s with %d rows", name, row_counts[name])
    return create_literal_df(
        lake.spark, row_counts.items(), "table_name string, row_count bigint"
    )


def _create_model_session(
    lake: Lake, schema: str, inputs: Sequence[str]
) -> SparkSession:
    """Create an isolated session so that the caller's temporary views cannot shadow tables."""
    session = create_isolated_session(lake.spark)
    session.sql(f"USE {quoted(schema)}")
    session_lake = Lake(session, lake.root)
    session_lake.adopt(lake, inputs)
    register_temp_views(session_lake, inputs)
    return session
