"""Model training and scoring jobs that run on a built lake or a folder of raw extracts.

Jobs save their model and held-out error metrics to ``store``, which defaults to a scratch lake.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger.learning import anomalies, deliveries, demand, segments
from dockledger.model.star import Model
from dockledger.schemas import ORDER_KEY
from dockledger.sources.lake import Lake, create_scratch_lake
from dockledger.sources.scratch import materialize

log = logging.getLogger(__name__)

HELD_OUT_ERRORS = "held_out_errors"
SEGMENT_CENTRES = "segment_centres"
FIRST_SCORED_DAY = date(2025, 7, 1)


def otif_risk_model(
    spark: SparkSession,
    folder: str,
    split: date = FIRST_SCORED_DAY,
    store: Lake | None = None,
) -> DataFrame:
    """Train on orders before ``split`` and predict OTIF miss probability for the held-out lines."""
    store = _resolve_store(spark, store)
    train_df, test_df = _split_order_lines(spark, folder, split, "supplier_key")
    deliveries.train_otif_model(store, train_df)
    predictions_df = deliveries.predict_otif_miss(store, test_df)
    _report_errors(
        store, deliveries.evaluate_otif_predictions(predictions_df, train_df)
    )
    label_sql = f"{deliveries.OTIF_MISS_LABEL} AS missed"
    return predictions_df.selectExpr(
        *ORDER_KEY, "supplier_key", label_sql, "miss_probability"
    )


def lead_time_model(
    spark: SparkSession,
    folder: str,
    split: date = FIRST_SCORED_DAY,
    store: Lake | None = None,
) -> DataFrame:
    """Train on orders before ``split`` and predict lead time in days for the held-out lines."""
    store = _resolve_store(spark, store)
    train_df, test_df = _split_order_lines(spark, folder, split)
    deliveries.train_lead_time_model(store, train_df)
    predictions_df = deliveries.predict_lead_time(store, test_df)
    _report_errors(store, deliveries.evaluate_lead_time_predictions(predictions_df))
    return predictions_df.select(
        *ORDER_KEY, "quoted_days", "lead_time_days", "predicted_days"
    )


def demand_forecast(
    spark: SparkSession,
    folder: str,
    last_known_month: int = 202509,
    store: Lake | None = None,
) -> DataFrame:
    """Forecast each item's demand three months ahead and return forecasts with actuals."""
    issues_df = Model.open(spark, folder)["silver_stock_issues"]
    forecast_df = demand.forecast_demand(
        materialize(demand.aggregate_monthly_demand(issues_df)), last_known_month
    )
    _report_errors(_resolve_store(spark, store), demand.evaluate_forecast(forecast_df))
    return forecast_df.drop("last_qty")


def supplier_segments(
    spark: SparkSession, folder: str, store: Lake | None = None
) -> DataFrame:
    """Cluster suppliers into four segments by delivery behaviour and save the centroids."""
    store = _resolve_store(spark, store)
    lines_df = Model.open(spark, folder).order_lines("supplier_key")
    segments_df = segments.segment_suppliers(
        segments.aggregate_supplier_behaviour(lines_df)
    )
    store.replace(SEGMENT_CENTRES, segments.segment_centres(segments_df))
    store.commit()
    return segments_df


def receipt_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantity, timing and warehouse anomaly scores for accepted receipts."""
    model = Model.open(spark, folder)
    return anomalies.score_receipts(
        model["bronze_goods_receipts"], model["silver_purchase_orders"]
    )


def _resolve_store(spark: SparkSession, store: Lake | None) -> Lake:
    return create_scratch_lake(spark) if store is None else store


def _split_order_lines(
    spark: SparkSession, folder: str, split: date, *attributes: str
) -> tuple[DataFrame, DataFrame]:
    lines_df = Model.open(spark, folder).order_lines(
        *attributes, *deliveries.ENTITY_CODE_COLUMNS
    )
    required_columns = [
        *ORDER_KEY,
        *attributes,
        *deliveries.INPUT_COLUMNS,
        *deliveries.OUTCOME_COLUMNS,
    ]
    lines_df = materialize(lines_df.select(*required_columns))
    return lines_df.filter(col("order_date") < split), lines_df.filter(
        col("order_date") >= split
    )


def _report_errors(store: Lake, metrics_df: DataFrame) -> None:
    store.replace(HELD_OUT_ERRORS, metrics_df)
    store.commit()
    log.info("Held-out errors: %s", store[HELD_OUT_ERRORS].first().asDict())
