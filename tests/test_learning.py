"""Test that the models outperform their baselines on held-out data without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from dockledger import Model
from dockledger.learning import deliveries, demand, queries, segments
from tests import made_up_extracts, worked_example
from tests.compare import assert_same, sorted_rows

SUPPLIER_BEHAVIOUR_SCHEMA = "supplier_key long, on_time_rate double, in_full_rate double, avg_lead_time_days double"
NEW_ORDER_SCHEMA = """supplier_code string, warehouse_code string, order_date date, promised_date date,
    ordered_qty int"""


@pytest.fixture
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def strange_orders(table):
    invalid_order = ("UNSEEN", "UNSEEN", date(2026, 5, 1), date(2020, 1, 1), -3)
    return table(NEW_ORDER_SCHEMA, invalid_order, [None] * 5)


def test_saved_risk_model_beats_supplier_rate_baseline(
    spark, lake, folder, strange_orders
):
    scored_pdf = queries.otif_risk_model(spark, folder, store=lake).toPandas()
    metrics = lake.reopen()[queries.HELD_OUT_ERRORS].first()
    squared_errors = (scored_pdf.miss_probability - scored_pdf.missed).dropna() ** 2
    assert metrics.held_out_rows == len(squared_errors) > 2000
    assert metrics.model_error == pytest.approx(squared_errors.mean())
    assert metrics.model_error < metrics.baseline_error
    assert scored_pdf.miss_probability.between(0, 1).all()
    predictions_pdf = deliveries.predict_otif_miss(
        lake.reopen(), strange_orders
    ).toPandas()
    assert predictions_pdf.miss_probability.between(0, 1).all()


def test_saved_lead_time_model_beats_quoted_days_baseline(
    spark, lake, folder, strange_orders
):
    scored_pdf = queries.lead_time_model(spark, folder, store=lake).toPandas()
    metrics = lake.reopen()[queries.HELD_OUT_ERRORS].first()
    labelled_pdf = scored_pdf.dropna(subset=["lead_time_days", "quoted_days"])
    mae = (
        labelled_pdf[["predicted_days", "quoted_days"]]
        .sub(labelled_pdf.lead_time_days, axis=0)
        .abs()
        .mean()
    )
    assert [metrics.model_error, metrics.baseline_error] == pytest.approx(list(mae))
    assert metrics.model_error < metrics.baseline_error
    assert (scored_pdf.predicted_days >= 0).all()
    predictions_pdf = deliveries.predict_lead_time(
        lake.reopen(), strange_orders
    ).toPandas()
    assert predictions_pdf.predicted_days.between(0, 100).all()


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (queries.otif_risk_model, "miss_probability"),
        (queries.lead_time_model, "predicted_days"),
    ],
)
def test_held_out_receipts_do_not_leak_into_predictions(
    spark, tmp_path, query, prediction
):
    def train_and_predict(name: str, tables: dict):
        extracts_dir = made_up_extracts.write(tmp_path / name, tables)
        return query(spark, extracts_dir, split=date(2025, 1, 1)).select(
            "po_number", prediction
        )

    tables = worked_example.extracts()
    with_outcomes_df = train_and_predict("all", tables)
    tables["goods_receipts"] = tables["goods_receipts"][:5]
    assert with_outcomes_df.dropna().count() == 3
    assert_same(train_and_predict("past", tables), with_outcomes_df)


def test_forecast_beats_naive_last_month_baseline(spark, lake, folder):
    forecast_pdf = queries.demand_forecast(spark, folder, store=lake).toPandas()
    metrics = lake[queries.HELD_OUT_ERRORS].first()
    absolute_errors = (forecast_pdf.forecast_qty - forecast_pdf.actual_qty).abs()
    assert metrics.model_error == pytest.approx(absolute_errors.sum())
    assert metrics.model_error < metrics.baseline_error
    assert (forecast_pdf.forecast_qty >= 0).all()
    assert set(forecast_pdf.groupby("item_code").year_month.agg(frozenset)) == {
        frozenset({202510, 202511, 202512})
    }


def test_forecast_uses_only_historical_data(table):
    steady = [("steady", date(2024 + n // 12, n % 12 + 1, 9), 10) for n in range(21)]
    sparse = [
        ("new", date(2025, 9, 30), 7),
        ("gone", date(2020, 1, 1), 5),
        ("undated", None, 1),
    ]
    future = [("steady", date(2025, 10, 1), 9000), ("unborn", date(2025, 10, 1), 1)]
    issues_df = table(
        "item_code string, issue_date date, issued_qty int", *steady, *sparse, *future
    )
    forecast_df = demand.forecast_demand(
        demand.aggregate_monthly_demand(issues_df), 202509, horizon=1
    )
    assert sorted_rows(forecast_df.drop("last_qty")) == [
        ("gone", 202510, 0, 0),
        ("new", 202510, 0, 7),
        ("steady", 202510, 9000, 10),
    ]


def test_segments_are_compact_and_assign_suppliers_to_nearest_centroid(
    spark, lake, folder
):
    suppliers_pdf = queries.supplier_segments(spark, folder, store=lake).toPandas()
    features = suppliers_pdf[list(segments.BEHAVIOUR_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(suppliers_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), suppliers_pdf.segment - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.65 * (scaled_features.to_numpy() ** 2).sum()
    saved_centroids = (
        lake[queries.SEGMENT_CENTRES].toPandas().set_index("segment").sort_index()
    )
    assert np.allclose(
        saved_centroids[features.columns],
        features.groupby(suppliers_pdf.segment).mean(),
    )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_few_distinct_feature_vectors_get_one_segment_each(table, distinct):
    rows = [(key, 0.1, 1.0, float(min(key, distinct - 1) ** 3)) for key in range(40)]
    segmented_df = segments.segment_suppliers(table(SUPPLIER_BEHAVIOUR_SCHEMA, *rows))
    pairs = sorted_rows(segmented_df.select("segment", "avg_lead_time_days").distinct())
    assert [segment for segment, _ in pairs] == list(range(1, distinct + 1))


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    template = worked_example.extracts()["purchase_orders"][0]
    orders = [template | {"po_number": f"P{n}"} for n in range(200)]
    receipts = [
        worked_example.receipt(
            f"R{n}", f"2024-01-{8 + n % 5:02}", "WH-N", f"P{n}", 1, 8 + n % 4
        )
        | {"source_file": "file"}
        for n in range(200)
    ]
    receipts[1]["qty"] = 1000
    receipts[2]["receipt_ts"] = "2023-01-10"
    receipts[3]["warehouse"] = "WH-S"
    orders[4] |= {"promised_date": None, "ordered_qty": None, "supplier_code": None}
    tables = {"purchase_orders": orders + orders[5:6], "goods_receipts": receipts}
    scores_df = queries.receipt_anomaly_scores(
        spark, made_up_extracts.write(tmp_path, tables)
    )
    assert scores_df.where("anomaly_score BETWEEN 0 AND 1").count() == 197
    assert sorted_rows(
        scores_df.where("anomaly_score > 8").select("receipt_id", "main_reason")
    ) == [
        ("R1", "quantity"),
        ("R2", "timing"),
        ("R3", "warehouse"),
    ]


def test_every_accepted_receipt_is_scored_once(spark, messy_extracts):
    scores_df = queries.receipt_anomaly_scores(spark, messy_extracts)
    accepted_df = Model.from_extracts(spark, messy_extracts)["silver_goods_receipts"]
    valid_scores_df = scores_df.where(col("anomaly_score").between(0, 100))
    assert_same(
        valid_scores_df.select("receipt_id"),
        accepted_df.select("receipt_id").distinct(),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.otif_risk_model,
        queries.lead_time_model,
        queries.demand_forecast,
        queries.supplier_segments,
        queries.receipt_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_extracts, query):
    assert query(spark, empty_extracts).collect() == []
