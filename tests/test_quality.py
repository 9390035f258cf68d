import pytest
from dockledger.quality.profiles import profile_tables
from dockledger.sources.extracts import BronzeExtracts
from tests import made_up_extracts, worked_example
from tests.compare import sorted_rows

CHECKS = [
    "bronze receipts = silver + quarantine",
    "duplicate receipt ids in silver",
    "PO lines lost between silver and gold",
    "received value reconciles (paise)",
    "unknown warehouse codes in silver receipts",
]


def make_row_updater(extract: str, index: int, **overrides):
    return lambda tables: tables[extract][index].update(overrides)


def make_row_duplicator(extract: str, index: int, **overrides):
    return lambda tables: tables[extract].append(tables[extract][index] | overrides)


UNKNOWN_WAREHOUSE_RECEIPT = make_row_updater("goods_receipts", 4, warehouse="WH-X")
NULL_QUANTITY_RECEIPT = make_row_updater("goods_receipts", 4, qty=None)
NULL_IN_MASTER = make_row_duplicator("warehouse_master", 0, warehouse_code=None)
UNKNOWN_ITEM_ISSUE = make_row_updater("stock_issues", 0, item_code="ITM-X")

FAULT_CASES = {
    "none": ([], [0, 0, 0, 0, 0]),
    "no quantity": ([NULL_QUANTITY_RECEIPT], [1, 0, 0, 0, 0]),
    "no receipt id": (
        [make_row_updater("goods_receipts", 4, receipt_id=None)],
        [0, 1, 0, 0, 0],
    ),
    "repeated line": ([make_row_duplicator("purchase_orders", 2)], [1, 1, 0, 22000, 0]),
    "repeated supplier": (
        [make_row_duplicator("supplier_master", 1)],
        [0, 0, 2, 7060, 0],
    ),
    "unknown supplier": (
        [make_row_updater("purchase_orders", 2, supplier_code="X")],
        [0, 0, 1, 5500, 0],
    ),
    "unknown warehouse": ([UNKNOWN_WAREHOUSE_RECEIPT], [0, 0, 0, 0, 1]),
    "faults that slip through": (
        [UNKNOWN_WAREHOUSE_RECEIPT, NULL_IN_MASTER, UNKNOWN_ITEM_ISSUE],
        [0, 0, 0, 0, 0],
    ),
    "no receipts": (
        [lambda tables: tables["goods_receipts"].clear()],
        [0, 0, 0, None, 0],
    ),
}


@pytest.fixture
def with_faults(spark, tmp_path):
    def build_extracts(*faults) -> BronzeExtracts:
        tables = worked_example.extracts()
        for inject_fault in faults:
            inject_fault(tables)
        return BronzeExtracts(
            spark, made_up_extracts.write(tmp_path / "extracts", tables)
        )

    return build_extracts


def test_table_profiles_ignore_lineage_columns(table):
    schema = "a string, b string, _source_file string"
    df = table(schema, ("x", None, "one"), ("x", None, "two"), (None, None, "two"))
    profiles_df = profile_tables({"some": df, "none": table(schema)})
    assert sorted_rows(profiles_df) == [("none", 0, 0, 0), ("some", 3, 2, 4)]
