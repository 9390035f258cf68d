"""Expose lake tables and reports to SQL clients through the Spark catalog.

Each view is pinned to its tables' folders at a single commit, so it reads a consistent snapshot.
Its properties store the lake root and query template, which `refresh_tracked_views` uses to
recreate it on commit.
"""

from __future__ import annotations

from collections.abc import Iterable
from posixpath import basename
from string import Formatter
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.files import Location

if TYPE_CHECKING:
    from dockledger.sources.lake import Lake

_LAKE = "dockledger.lake"
_SELECT = "dockledger.select"


def quoted(*name_parts: str) -> str:
    """Quote and escape an optionally qualified identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def build_relation_sql(lake: Lake, name: str) -> str:
    """Build a subquery that reads a table's current rows, applying any uncompacted changes."""
    table = lake.describe(name)
    columns_sql, key_sql = (
        ", ".join(map(quoted, names)) for names in (table.schema.names, table.key)
    )

    def build_union_sql(select_list: str, exclude_kind: str) -> str:
        return " UNION ALL ".join(
            f"SELECT {select_list}, {write_number} AS _write FROM {quoted('parquet', write.folder)}"
            for write_number, write in enumerate(table.writes)
            if write.kind != exclude_kind
        )

    query = f"SELECT {columns_sql} FROM ({build_union_sql(columns_sql, exclude_kind='delete')}) older"
    if table.key:
        latest_writes_sql = f"SELECT {key_sql}, max(_write) AS _write FROM ({build_union_sql(key_sql, exclude_kind='append')})"
        key_conditions = (
            f"older.{column} <=> newer.{column}" for column in map(quoted, table.key)
        )
        join_condition = " AND ".join([*key_conditions, "older._write < newer._write"])
        query += (
            f" ANTI JOIN ({latest_writes_sql} GROUP BY ALL) newer ON {join_condition}"
        )
    return f"({query})"


def create_schema(lake: Lake, schema: str) -> None:
    """Create a schema located under the lake root if it does not already exist."""
    folder = Location(lake.spark, f"{lake.root}/_schemas/{schema}")
    folder.create_folder()
    lake.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {_sql_string_literal(str(folder))}"
    )


def create_view(
    spark: SparkSession, schema: str, name: str, query: str, **properties: str
) -> None:
    """Create or replace the view ``schema.name`` from ``query``."""
    properties_sql = ", ".join(
        f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        for key, value in properties.items()
    )
    properties_clause = properties_sql and f"TBLPROPERTIES ({properties_sql})"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(schema, name)} {properties_clause} AS {query}"
    )


def create_tracked_view(
    lake: Lake, schema: str, name: str, query_template: str
) -> None:
    """Create a view that is refreshed on commit. ``{table}`` placeholders refer to lake tables."""
    tables = {table for _, table, _, _ in Formatter().parse(query_template) if table}
    query = query_template.format(
        **{table: build_relation_sql(lake, table) for table in tables}
    )
    create_view(
        lake.spark, schema, name, query, **{_LAKE: lake.root, _SELECT: query_template}
    )


def refresh_tracked_views(lake: Lake, changed_tables: Iterable[str]) -> None:
    """Recreate the tracked views in this session's catalog that read any of ``changed_tables``."""
    spark = lake.spark
    placeholders = [f"{{{name}}}" for name in changed_tables]
    schemas = map(
        basename,
        Location(spark, f"{lake.root}/_schemas/*").matches() if placeholders else (),
    )
    for schema in (
        name for name in schemas if spark.catalog.databaseExists(quoted(name))
    ):
        for view in (
            spark.sql(f"SHOW VIEWS IN {quoted(schema)}")
            .filter("NOT isTemporary")
            .collect()
        ):
            properties = dict(
                spark.sql(
                    f"SHOW TBLPROPERTIES {quoted(schema, view.viewName)}"
                ).collect()
            )
            if properties.get(_LAKE) == lake.root and any(
                placeholder in properties[_SELECT] for placeholder in placeholders
            ):
                create_tracked_view(lake, schema, view.viewName, properties[_SELECT])


def register_catalog_views(lake: Lake, schema: str, names: Iterable[str]) -> None:
    """Register each table as the view ``schema.name``, without copying data."""
    create_schema(lake, schema)
    for name in names:
        create_tracked_view(lake, schema, name, f"SELECT * FROM {{{name}}}")


def register_temp_views(lake: Lake, names: Iterable[str]) -> None:
    """Register each table as a temporary view of the same name, including uncommitted changes."""
    for name in names:
        lake[name].createOrReplaceTempView(quoted(name))


def read_table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Read a catalog table or view by its qualified name."""
    return spark.table(quoted(schema, name))


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
