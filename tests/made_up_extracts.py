"""Small synthetic extracts with a high rate of every kind of data quality issue.

Keys have low cardinality so that nulls, duplicates, conflicts and ties often occur together.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockledger.sources.extracts import EXTRACTS

# Period start and end dates, plus dates outside the calendar range.
BOUNDARY_DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 31),
    date(2024, 4, 1),
    date(2024, 12, 31),
    date(2025, 3, 31),
    date(2025, 4, 1),
    date(2025, 10, 2),
    date(2025, 10, 3),
    date(2025, 12, 1),
    date(2025, 12, 31),
    date(2026, 3, 31),
    date(2026, 4, 1),
]


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all nine extracts as Parquet, using an empty table for any missing from ``tables``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXTRACTS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def messy(seed: int = 1) -> dict[str, list[dict]]:
    gen = _ExtractGenerator(seed)
    orders = gen.with_repeats([gen.order() for _ in range(500)])
    files = [f"wms_{month}_001.json" for month in ("2024-06", "2025-01", "2025-12")] + [
        "odd.json"
    ]
    receipts = [
        gen.receipt(orders) | {"source_file": gen.choice(files)} for _ in range(900)
    ]
    order_updates = [gen.order_update(orders) for _ in range(200)]
    tables = {
        "item_master": [gen.item(14) for _ in range(22)],
        "supplier_master": [gen.supplier() for _ in range(14)],
        "warehouse_master": [gen.warehouse() for _ in range(8)],
        "goods_receipts": receipts,
        "stock_issues": [gen.issue() for _ in range(600)],
        "po_updates": order_updates,
        "item_updates": [gen.item(24) | gen.extraction() for _ in range(30)],
    }
    return {name: gen.with_repeats(rows) for name, rows in tables.items()} | {
        "purchase_orders": orders,
        "receipt_files": [
            gen.receipt_file(n, orders + order_updates) for n in range(40)
        ],
    }


class _ExtractGenerator(random.Random):
    def or_null(self, value):
        return None if self.random() < 0.05 else value

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def spelled(self, text: str):
        dirty_variants = [f" {text} ", text.lower(), f"{text}\t", f"{text}\xa0", " "]
        return self.or_null(
            self.choice(dirty_variants) if self.random() < 0.12 else text
        )

    def code(self, prefix: str, cardinality: int):
        return self.spelled(f"{prefix}{self.randrange(cardinality)}")

    def day(self) -> date:
        random_date = date(2024, 1, 1) + timedelta(self.randrange(731))
        return self.choice(BOUNDARY_DATES) if self.random() < 0.3 else random_date

    def whole(self, low: int, high: int):
        template = self.choice(["{}", "{}", " {} ", "{:03}", "{:+}"])
        return self.or_null(template.format(self.randint(low, high)))

    def price(self):
        prices = [
            "10",
            "10.00",
            "9.995",
            " 10.505 ",
            "12.34",
            "30",
            "3.33",
            "100.1",
            "0",
            "-2.005",
        ]
        return self.or_null(self.choice(prices))

    def extraction(self) -> dict:
        return {"extracted_at": datetime(2026, 1, self.randint(1, 3), 0, 30)}

    def item(self, cardinality: int) -> dict:
        names = [
            "Bolt",
            ' Pipe 3/4", long ',
            "a\\b",
            "two\nlines",
            "Öl",
            "\U0001f529",
            "Ａ",
        ]
        return {
            "item_code": self.code("I", cardinality),
            "category": self.spelled(self.choice(["Tools", "Resins"])),
            "item_name": self.or_null(self.choice(names)),
            "unit_cost": self.price(),
            "uom": self.spelled("PCS"),
        }

    def supplier(self) -> dict:
        return {
            "supplier_code": self.code("S", 8),
            "supplier_name": self.code("Works ", 3),
            "country": self.spelled(self.choice(["Veldara", "Veldara", "Orsenia"])),
        }

    def warehouse(self) -> dict:
        return {
            "warehouse_code": self.code("W", 4),
            "warehouse_name": self.code("Depot ", 3),
            "region": self.spelled(self.choice(["Coast", "Lakes"])),
        }

    def order(self) -> dict:
        order_date = self.day()
        return {
            "po_number": self.code("P", 400),
            "po_line": self.whole(1, 3),
            "supplier_code": self.code("S", 8),
            "item_code": self.code("I", 14),
            "warehouse_code": self.code("W", 4),
            "order_date": self.or_null(str(order_date)),
            "ordered_qty": self.whole(-1, 9),
            "promised_date": self.or_null(
                str(order_date + timedelta(self.choice([0, 5, 30])))
            ),
            "unit_price": self.price(),
        }

    def order_update(self, orders: list[dict]) -> dict:
        existing = self.choice(orders[:120])
        new_order = self.order()
        amended = existing | {
            name: new_order[name] for name in self.sample(sorted(new_order), 2)
        }
        malformed = self.choice(
            [
                {"ordered_qty": "1,200"},
                {"promised_date": "2026-02-30"},
                {"po_line": "1a"},
            ]
        )
        return (
            self.choice([existing, new_order, amended, amended, existing | malformed])
            | self.extraction()
        )

    def receipt(self, orders: list[dict]) -> dict:
        order = self.choice(orders) if self.random() < 0.85 else self.order()
        line = int((order["po_line"] or "9").rstrip("a"))
        order_date = date.fromisoformat(order["order_date"] or "2025-06-01")
        receipt_date = order_date + timedelta(
            self.choice([-3, 0, 0, 5, 6, 30, 31, 400])
        )
        time_suffix = self.choice(["T00:00:00", " 23:59:59", "T12:00:00.250000"])
        po_ref = {
            "number": self.spelled(order["po_number"] or "P0"),
            "line": self.or_null(line),
        }
        return {
            "receipt_id": self.code("R", 2500),
            "receipt_ts": self.or_null(f"{receipt_date}{time_suffix}"),
            "warehouse": self.choice([order["warehouse_code"], self.code("W", 5)]),
            "po_ref": self.or_null(po_ref),
            "qty": self.or_null(self.randint(-1, 9)),
        }

    def issue(self) -> dict:
        return {
            "issue_date": self.or_null(str(self.day())),
            "item_code": self.code("I", 15),
            "warehouse_code": self.code("W", 4),
            "issued_qty": self.whole(-1, 20),
        }

    def receipt_file(self, file_index: int, orders: list[dict]) -> dict:
        records = [self.receipt(orders) for _ in range(self.randrange(12))]
        valid_body = json.dumps(records, indent=self.choice([None, 1]))
        malformed_bodies = [
            valid_body[:-1],
            valid_body + "]",
            json.dumps([*records, {"qty": "3"}]),
            "",
            None,
        ]
        body = self.choice(malformed_bodies) if file_index % 4 == 0 else valid_body
        return {
            "file_name": f"new_{file_index}.json",
            "landed_at": datetime(2026, 1, 5),
            "body": body,
        }
