import random
from datetime import date

import pytest

from dockledger import Calendar, Model
from tests import made_up_extracts, worked_example
from tests.compare import assert_same, sorted_rows

FACTS = ["fact_po_line", "fact_inventory_monthly"]


@pytest.fixture
def model_of(spark, tmp_path):
    return lambda tables: Model.from_extracts(
        spark, made_up_extracts.write(tmp_path, tables)
    )


def test_valid_duplicate_does_not_replace_invalid_first_receipt(model_of):
    tables = worked_example.extracts()
    tables["goods_receipts"][1] |= {"qty": 0, "source_file": "wms_2023-12.json"}
    model = model_of(tables)
    assert model["silver_goods_receipts"].filter("receipt_id = 'R1'").isEmpty()
    rejected_df = model["silver_receipts_quarantine"].filter("receipt_id = 'R1'")
    expected = [(0, "non_positive_qty"), (10, "duplicate_receipt_id")]
    assert sorted_rows(rejected_df.select("qty", "reason")) == expected


# Synthetic malformed values.
@pytest.mark.parametrize(
    ("extract", "column", "value", "built"),
    [
        ("item_master", "unit_cost", "1e3", "silver_items"),
        ("purchase_orders", "ordered_qty", "ten", "silver_purchase_orders"),
        ("purchase_orders", "promised_date", "2024-02-30", "fact_po_line"),
        ("stock_issues", "issued_qty", "3000000000", "silver_stock_issues"),
        ("stock_issues", "issue_date", "2024", "silver_stock_issues"),
        ("goods_receipts", "receipt_ts", "10 January", "silver_goods_receipts"),
        ("goods_receipts", "qty", 2**31, "fact_po_line"),
    ],
)
def test_malformed_value_in_retained_row_fails_job(
    model_of, extract, column, value, built
):
    tables = worked_example.extracts()
    for row in tables[extract][:2]:
        row[column] = value
    with pytest.raises(Exception, match=f"Malformed {column}"):
        model_of(tables)[built].collect()


def test_facts_are_independent_of_row_order_and_session_config(
    spark, configure, model_of, messy_extracts
):
    baseline_model = Model.from_extracts(spark, messy_extracts)
    expected = {name: baseline_model[name].toArrow() for name in FACTS}
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    sample = random.Random(7).sample
    model = model_of(
        {
            name: sample(rows, len(rows))
            for name, rows in made_up_extracts.messy().items()
        }
    )
    for name in FACTS:
        assert_same(model[name], expected[name])


def test_model_infers_calendar_from_date_dimension(spark):
    calendar = Calendar(date(2030, 2, 15), date(2031, 8, 1), fiscal_start_month=7)
    assert Model(spark, {"dim_date": calendar.days(spark)}).calendar == calendar
