from functools import partial

import pytest
from pyspark.errors import AnalysisException, ParseException

from dockledger import Lake
from dockledger.plans.build import build_tables
from dockledger.plans.daily import run_daily
from dockledger.plans.queries import sql_materialize
from dockledger.plans.sql_models import run_sql_models
from dockledger.reports.views import create_report_views
from dockledger.schemas import BRONZE, RAW_ISSUE, SILVER
from tests.compare import sorted_rows


@pytest.fixture
def published(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "published"))


# Synthetic malformed values.
@pytest.mark.parametrize(("day", "qty"), [("2024-01-01", "\t5"), ("2024-1-1", "5")])
def test_bundled_sql_rejects_malformed_values(spark, table, tmp_path, day, qty):
    table(RAW_ISSUE.toDDL(), (day, "I", "W", qty)).write.parquet(
        f"{tmp_path}/stock_issues.parquet"
    )
    with pytest.raises(Exception, match="Malformed issue"):
        sql_materialize(spark, str(tmp_path))


def stop_after_silver(lake: Lake) -> None:
    build_tables(lake, lake.select(BRONZE), SILVER)
    raise KeyboardInterrupt


def must_not_run(lake: Lake) -> None:
    pytest.fail("This stage should not have been started")


def test_stage_is_limited_to_two_attempts_per_run(lake, published):
    def fail_ingestion(_: Lake) -> None:
        raise OSError("The source is down")

    for _ in range(2):
        with pytest.raises(OSError, match="down"):
            run_daily(lake.reopen(), published, "monday", fail_ingestion)
    report_df = run_daily(lake.reopen(), published, "monday", must_not_run)
    assert sorted_rows(report_df.filter("status <> 'skipped'")) == [
        ("ingest", 1, 2, "failed", 0)
    ]
    with pytest.raises(OSError, match="down"):
        run_daily(lake.reopen(), published, "tuesday", fail_ingestion)


def test_sql_files_run_in_order_and_stop_at_the_first_failure(spark, lake, tmp_path):
    statements = {
        "numbers": "SELECT id FROM range(4);\n",
        "evens": "SELECT * FROM numbers WHERE id % 2 = 0 -- half of them",
        "broken": "SELECT nothing FROM evens",
        "not_a_select": "DROP VIEW evens",
    }
    for name, sql in statements.items():
        (tmp_path / f"{name}.sql").write_text(sql)
    run_models = partial(run_sql_models, lake, "extensions", str(tmp_path))
    with pytest.raises(AnalysisException):
        run_models(["numbers", "broken", "evens"])
    assert list(lake.reopen()) == ["numbers"]
    assert sorted_rows(run_models(["numbers", "evens"])) == [
        ("evens", 2),
        ("numbers", 4),
    ]
    with pytest.raises(ParseException):
        run_models(["not_a_select"])
    assert sorted_rows(spark.table("extensions.evens")) == [(0,), (2,)]
    assert spark.catalog.currentDatabase() == "default"


def test_sql_files_inherit_session_config_but_not_temp_views(
    spark, lake, configure, tmp_path
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    lake.replace("pallets", spark.range(1))
    spark.range(9).createOrReplaceTempView("pallets")
    (tmp_path / "zoned.sql").write_text(
        "SELECT id, current_timezone() AS zone FROM pallets"
    )
    run_sql_models(lake, "extensions", str(tmp_path), ["zoned"])
    assert sorted_rows(lake["zoned"]) == [(0, "Asia/Kolkata")]
    assert spark.table("pallets").count() == 9
