"""Predict the probability of an adverse outcome for an order line at the time it is placed.

The logistic regression uses historical supplier and warehouse event rates, quoted lead time
relative to the supplier's usual one, order quantity and seasonality. Suppliers and warehouses are
target-encoded through lookup tables, so the coefficient count is independent of their cardinality.
"""

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, exp, lit

from dockledger.operators.joins import skew_join
from dockledger.session import run_concurrently
from dockledger.sources.lake import Lake

# Use natural keys for target encoding, since surrogate keys change between loads.
ENTITY_KEYS = {"supplier": "supplier_code", "warehouse": "warehouse_code"}

# Smoothing weight: each entity's rate includes this many pseudo-observations at the overall rate.
PRIOR_LINES = 15

QUOTED_DAYS = "datediff(promised_date, order_date)"
_LOG_QUOTED_DAYS = f"if({QUOTED_DAYS} > 0, ln({QUOTED_DAYS}), NULL)"
_SEASONAL_ANGLE = "2 * pi() * dayofyear(order_date) / 365.25"

FEATURES = {
    "supplier_record": "ln(supplier_rate / (1 - supplier_rate))",
    "warehouse_record": "ln(warehouse_rate / (1 - warehouse_rate))",
    # How far the quoted lead time falls below 80% of the supplier's usual one, on a log scale.
    "rush": f"least(greatest(ln(0.8 * usual_quoted_days) - {_LOG_QUOTED_DAYS}, 0), 0.5)",
    "lot_size": "ln(greatest(ordered_qty, 1))",
    "season_sine": f"sin({_SEASONAL_ANGLE})",
    "season_cosine": f"cos({_SEASONAL_ANGLE})",
    "no_terms": "int(promised_date IS NULL OR ordered_qty IS NULL)",
    "nothing_ordered": "int(ordered_qty <= 0)",
}


def train_risk(store: Lake, lines_df: DataFrame, label: Column) -> None:
    """Train on a non-null binary ``label`` for order lines with supplier and warehouse codes.

    The model is saved to ``store`` as two tables and a metadata entry; the caller must commit.
    ``lines_df`` is read several times, so materialize it first if it is expensive to compute.
    """
    lines_df = lines_df.withColumn("label", label)
    agg_exprs = [
        F.expr("count(*) AS lines"),
        F.expr("coalesce(sum(label), 0) AS events"),
        F.expr(f"avg({_LOG_QUOTED_DAYS}) AS log_quote"),
    ]
    overall_stats, *_ = run_concurrently(
        store.spark,
        lines_df.agg(*agg_exprs).first,
        *(
            partial(
                store.replace,
                f"{entity}_records",
                lines_df.groupBy(key_col).agg(*agg_exprs),
            )
            for entity, key_col in ENTITY_KEYS.items()
        ),
    )
    overall_rate = (overall_stats.events + 0.5) / (overall_stats.lines + 1)
    model = store.notes["risk_model"] = {
        "overall_rate": overall_rate,
        "overall_log_quote": overall_stats.log_quote or 0.0,
        "intercept": math.log(overall_rate / (1 - overall_rate)),
        "weights": dict.fromkeys(FEATURES, 0.0),
    }
    if 0 < overall_stats.events < overall_stats.lines:
        train_df = _with_features(store, lines_df, leave_own_out=True).select(
            "label", array_to_vector(array(*FEATURES)).alias("features")
        )
        lr_model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        model["intercept"] = lr_model.intercept
        model["weights"] = dict(zip(FEATURES, lr_model.coefficients.toArray().tolist()))


def score_risk(store: Lake, lines_df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability as ``output_col``, and the supplier's ``usual_quoted_days``.

    Only a line's codes, order date, promised date and quantity are used, and any may be null.
    """
    model = store.notes["risk_model"]
    terms = (f"{weight!r}D * {feature}" for feature, weight in model["weights"].items())
    log_odds = " + ".join([f"{model['intercept']!r}D", *terms])
    return _with_features(store, lines_df, leave_own_out=False).selectExpr(
        *lines_df.columns,
        "usual_quoted_days",
        f"1 / (1 + exp(-({log_odds}))) AS {output_col}",
    )


def _with_features(store: Lake, lines_df: DataFrame, leave_own_out: bool) -> DataFrame:
    """Add the feature columns. Training uses leave-one-out encoding to prevent target leakage."""
    model = store.notes["risk_model"]
    own_events, own_lines = ("label", 1) if leave_own_out else (0, 0)
    events_sql = (
        f"coalesce(events - {own_events}, 0) + {PRIOR_LINES * model['overall_rate']!r}D"
    )
    smoothed_rate = F.expr(
        f"({events_sql}) / (coalesce(lines - {own_lines}, 0) + {PRIOR_LINES})"
    )
    for entity, key_col in ENTITY_KEYS.items():
        lines_df = (
            skew_join(lines_df, store[f"{entity}_records"], [key_col], "left")
            .withColumn(f"{entity}_rate", smoothed_rate)
            .withColumnRenamed("log_quote", f"{entity}_log_quote")
            .drop("lines", "events")
        )
    usual_quote = exp(coalesce("supplier_log_quote", lit(model["overall_log_quote"])))
    return lines_df.withColumn("usual_quoted_days", usual_quote).withColumns(
        {
            name: F.expr(f"coalesce({expr}, 0)::DOUBLE")
            for name, expr in FEATURES.items()
        }
    )
