"""Test streaming jobs with batches of synthetic rows, restarting the query after each batch."""

import random
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dockledger import Lake
from dockledger.model.receipts import assess_receipts, filter_rejected_receipts
from dockledger.schemas import RAW_ISSUE, RAW_ORDER
from dockledger.sources.receipt_files import FILE_LOG
from dockledger.streaming import receipts, stock
from dockledger.streaming.sink import stream_into
from tests.compare import sorted_rows

RAW_RECEIPT_SCHEMA = """receipt_id string, receipt_ts string, warehouse string,
    po_ref struct<number: string, line: long>, qty long, _source_file string"""
VALID_RECEIPTS_SCHEMA = """receipt_ts timestamp_ntz, receipt_date date, warehouse_code string, po_number string,
    po_line int, received_qty int"""


class ParquetStreamSource:
    def __init__(self, spark, table, folder: Path, schema: str):
        self._rows = partial(table, schema)
        self._folder = str(folder)
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def deliver(self, *rows) -> None:
        self._rows(*rows).write.mode("append").parquet(self._folder)


@pytest.fixture
def feed(spark, table, tmp_path_factory):
    return lambda schema: ParquetStreamSource(
        spark, table, tmp_path_factory.mktemp("feed"), schema
    )


def make_valid_receipt(
    iso_timestamp: str | None, warehouse: str | None, po_line: int, qty: int
) -> tuple:
    receipt_ts = iso_timestamp and datetime.fromisoformat(iso_timestamp)
    return receipt_ts, receipt_ts and receipt_ts.date(), warehouse, "PO-1", po_line, qty


@pytest.mark.parametrize("commit_first", [False, True])
def test_sink_writes_exactly_once_on_failure_before_or_after_commit(
    lake, feed, monkeypatch, commit_first
):
    def fail_on_commit(batch_lake: Lake, original_commit=Lake.commit) -> None:
        if commit_first:
            original_commit(batch_lake)
        raise OSError("Stopped")

    def append_batch(batch_lake: Lake, batch_df) -> None:
        batch_lake.append("counts", batch_df)

    source = feed("n int")
    counts_df = source.stream.groupBy("n").count()
    start_query = partial(
        stream_into, lake, "count", counts_df, append_batch, output_mode="update"
    )
    source.deliver([1], [2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Lake, "commit", fail_on_commit)
        start_query().awaitTermination()
    source.deliver([1])
    start_query().awaitTermination()
    assert sorted_rows(lake.reopen()["counts"]) == [(1, 1), (1, 2), (2, 1)]


def test_files_in_a_folder_are_ingested_once(lake, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("inbox")
    first_batch = {"a": '[{"qty": 2}, {"qty": -5}]', "b": "[{", "c": "[]"}
    for batch in (first_batch, {"e": ""}, {"d": "[{}]"}):
        for name, body in batch.items():
            (landing_dir / name).write_text(body)
        receipts.watch_folder(
            lake, str(landing_dir), files_per_batch=2
        ).awaitTermination()
    assert sorted_rows(lake.reopen()[FILE_LOG].drop("landed_at")) == [
        ("a", "loaded", 2, -3),
        ("b", "rejected", 0, None),
        ("c", "loaded", 0, None),
        ("d", "loaded", 1, None),
        ("e", "rejected", 0, None),
    ]
    assert lake.reopen()["bronze_goods_receipts"].count() == 3


def test_windows_accept_late_data_and_ignore_session_time_zone(lake, feed, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    source = feed(VALID_RECEIPTS_SCHEMA)
    for batch in (
        [
            make_valid_receipt("2024-01-10T00:00:00", None, 1, 3),
            make_valid_receipt("2025-12-31", "WH-S", 1, 1),
        ],
        [
            make_valid_receipt("2024-01-09T23:59:59", None, 1, 5),
            make_valid_receipt(None, None, 1, 99),
        ],
    ):
        source.deliver(*batch)
        stock.track_weekly_intake(lake, source.stream).awaitTermination()
    totals = [(1, 5, 5), *[(2, 8, 5)] * 6, (1, 3, 3)]
    expected = [
        (None, date(2024, 1, 3) + timedelta(n), *row) for n, row in enumerate(totals)
    ]
    assert (
        sorted_rows(lake.reopen()[stock.WEEKLY_INTAKE].filter("warehouse_code IS NULL"))
        == expected
    )
