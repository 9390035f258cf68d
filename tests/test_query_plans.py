"""Test physical plan properties that results and timings on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from dockledger import Model
from dockledger.analytics import suppliers
from dockledger.queries import named_queries
from dockledger.reports.suppliers import rank_suppliers_by_year


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_receipts_are_partially_deduplicated_before_shuffle(
    spark, messy_extracts, plan_of
):
    plan = plan_of(Model.from_extracts(spark, messy_extracts).receipt_rollup())
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary",
        "measure_query",
        "reorder_alerts",
    ],
)
def test_receipts_are_ranked_once_per_query(
    spark, messy_extracts, plan_of, monkeypatch, name
):
    write_plans = []

    def capture_plan_and_write(
        writer, path, original_write=DataFrameWriter.parquet
    ) -> None:
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    query_plan = plan_of(named_queries()[name](spark, messy_extracts))
    assert (
        len(
            re.findall(
                r"Window \[row_number.*raw_receipt_id",
                "".join([*write_plans, query_plan]),
            )
        )
        == 1
    )
