"""A small synthetic dataset with hand-calculated expected results.

The purchase order lines cover, in order: receipt in the last second of the promised date, a split
delivery with one of two receipts late, late delivery, short delivery to a different warehouse,
over-delivery, and no delivery.
"""

import csv
import json
from pathlib import Path

from dockledger.sources.extracts import EXTRACTS

_CSV_LINES_BY_SOURCE = {
    "item_master": [" itm-a ,Spares,Bolt,10.00,ea", "ITM-B,Packaging,Film,2.50,KG"],
    "supplier_master": ["SUP-1,Alder,India", "SUP-2,Birch,China", "SUP-3,Cedar,India"],
    "warehouse_master": ["WH-N,North DC,North", "WH-S,South DC,South"],
    "purchase_orders": [
        "PO-1,1,SUP-1,ITM-A,WH-N,2024-01-01,10,2024-01-10,10.50",
        "PO-1,2,SUP-1,ITM-B,WH-N,2024-01-01,20,2024-01-10,2.55",
        "PO-2,1,SUP-2,ITM-A,WH-S,2024-02-29,5,2024-03-05,11.00",
        "PO-3,1,SUP-2,ITM-B,WH-S,2025-01-02,10,2025-01-12,2.60",
        "PO-4,1,SUP-1,ITM-A,WH-N,2025-01-05,4,2025-01-20,10.00",
        "PO-5,1,SUP-3,ITM-A,WH-S,2025-02-01,7,2025-02-10,10.00",
    ],
    "stock_issues": [
        "2024-01-20,ITM-A,WH-N,4",
        "2024-02-10,ITM-B,WH-N,0",
        "2024-04-02,ITM-A,WH-S,6",
        "2025-02-03,ITM-B,WH-N,10",
    ],
}
_RECEIPTS = [
    ("R1", "2024-01-10T23:59:59", "WH-N", "PO-1", 1, 10),
    ("R1", "2024-01-10T23:59:59", "WH-N", "PO-1", 1, 10),
    ("R2", "2024-01-09T00:00:00", "wh-n ", "PO-1", 2, 12),
    ("R3", "2024-02-05T00:00:00", "WH-N", "PO-1", 2, 8),
    ("R4", "2024-03-08T00:00:00", "WH-S", "PO-2", 1, 5),
    ("R5", "2025-01-11T00:00:00", "WH-N", "PO-3", 1, 6),
    ("R6", "2025-01-17T00:00:00", "WH-N", "PO-4", 1, 5),
    ("R7", "2025-02-09T00:00:00", "WH-S", "PO-5", 1, -7),
    ("R8", "2025-02-09T00:00:00", "WH-S", "PO-9", 1, 3),
    ("R9", "2025-02-09T00:00:00", "WH-S", "PO-9", 1, 0),
]


def receipt(receipt_id, receipt_ts, warehouse, po_number, po_line, qty) -> dict:
    return {
        "receipt_id": receipt_id,
        "receipt_ts": receipt_ts,
        "warehouse": warehouse,
        "po_ref": {"number": po_number, "line": po_line},
        "qty": qty,
    }


def extracts() -> dict[str, list[dict]]:
    """Return a fresh copy of the six full extracts that tests can safely mutate."""
    tables = {
        name: [dict(zip(EXTRACTS[name].names, line.split(","))) for line in lines]
        for name, lines in _CSV_LINES_BY_SOURCE.items()
    }
    tables["goods_receipts"] = [
        receipt(*values) | {"source_file": f"wms_{values[1][:7]}.json"}
        for values in _RECEIPTS
    ]
    return tables
