"""Models that predict OTIF miss probability and lead time for new order lines.

``lines`` is the output of `Model.order_lines` with `ENTITY_CODE_COLUMNS`. Prediction requires only
`INPUT_COLUMNS`, so silver order lines also work. Each model is saved in a separate lake.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor

from dockledger.learning.risk import ENTITY_KEYS, QUOTED_DAYS, score_risk, train_risk
from dockledger.model.order_lines import delivered
from dockledger.operators.joins import skew_join
from dockledger.session import run_concurrently
from dockledger.sources.lake import Lake

ENTITY_CODE_COLUMNS = tuple(ENTITY_KEYS.values())
INPUT_COLUMNS = (*ENTITY_CODE_COLUMNS, "order_date", "promised_date", "ordered_qty")
OUTCOME_COLUMNS = ("first_receipt_date", "lead_time_days", "is_on_time", "is_otif")

OTIF_MISS_LABEL = "if(first_receipt_date IS NULL, NULL, 1 - is_otif)"

# Number of equal-width bands used to bin order lines by late-delivery probability.
RISK_BANDS = 20
MIN_BAND_LINES = 30


def train_otif_model(store: Lake, lines: DataFrame) -> None:
    """Train the OTIF miss model on delivered order lines and save it."""
    train_risk(store, delivered(lines), expr(OTIF_MISS_LABEL))
    store.commit()


def predict_otif_miss(store: Lake, lines: DataFrame) -> DataFrame:
    """Add the predicted ``miss_probability`` to each order line."""
    return score_risk(store, lines, "miss_probability").drop("usual_quoted_days")


def evaluate_otif_predictions(
    predictions_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Compare mean squared error on delivered lines with a historical supplier miss rate baseline."""
    miss_rate = expr(f"avg({OTIF_MISS_LABEL})")
    supplier_rates_df = train_df.groupBy("supplier_key").agg(
        miss_rate.alias("past_rate")
    )
    return (
        skew_join(
            delivered(predictions_df), supplier_rates_df, ["supplier_key"], "left"
        )
        .withColumn("baseline", coalesce("past_rate", train_df.agg(miss_rate).scalar()))
        .selectExpr(
            "count(*) AS held_out_rows",
            f"avg(pow(miss_probability - {OTIF_MISS_LABEL}, 2)) AS model_error",
            f"avg(pow(baseline - {OTIF_MISS_LABEL}, 2)) AS baseline_error",
        )
    )


def train_lead_time_model(store: Lake, lines: DataFrame) -> None:
    """Train and save a model of the delay between the promised date and the first receipt.

    Delays are long-tailed, so the median is a better point estimate than the mean. Lines are
    binned into bands by late-delivery probability, and each band's median delay is stored.
    """
    labeled_df = lines.filter("lead_time_days IS NOT NULL")
    train_df = labeled_df.filter("promised_date IS NOT NULL")
    delay_sql = f"lead_time_days - {QUOTED_DAYS}"
    train_risk(store, train_df, expr("1 - is_on_time"))
    band_delays_df = (
        _with_risk_band(store, train_df)
        .groupBy("risk_band")
        .agg(expr(f"median({delay_sql}) AS delay"), expr("count(*) AS band_lines"))
        .filter(f"band_lines >= {MIN_BAND_LINES}")
    )
    _, overall_stats = run_concurrently(
        store.spark,
        lambda: store.replace("band_delays", band_delays_df),
        labeled_df.selectExpr(f"coalesce(median({delay_sql}), 0) AS delay").first,
    )
    store.notes["overall_delay"] = overall_stats.delay
    store.commit()


def predict_lead_time(store: Lake, lines: DataFrame) -> DataFrame:
    """Add ``quoted_days`` and ``predicted_days`` to each order line.

    Without a promised date, the prediction falls back to the supplier's usual quoted lead time.
    """
    delay_sql = f"coalesce(delay, {store.notes['overall_delay']!r}D)"
    banded_df = skew_join(
        _with_risk_band(store, lines), store["band_delays"], ["risk_band"], "left"
    )
    return banded_df.selectExpr(
        *lines.columns,
        f"{QUOTED_DAYS} AS quoted_days",
        f"greatest(coalesce({QUOTED_DAYS}, usual_quoted_days) + {delay_sql}, 0D) AS predicted_days",
    )


def evaluate_lead_time_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the mean absolute error in days for the model and a quoted lead time baseline."""
    return predictions_df.dropna(subset=["lead_time_days", "quoted_days"]).selectExpr(
        "count(*) AS held_out_rows",
        "avg(abs(predicted_days - lead_time_days)) AS model_error",
        "avg(abs(quoted_days - lead_time_days)) AS baseline_error",
    )


def _with_risk_band(store: Lake, lines: DataFrame) -> DataFrame:
    scored_df = score_risk(store, lines, "late_probability")
    return scored_df.withColumn(
        "risk_band", floor(col("late_probability") * RISK_BANDS)
    )
