"""Cluster suppliers by delivery behaviour so that reviews can be tailored to each segment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, col, count, lit

from dockledger.sources.scratch import checkpoint

BEHAVIOUR_FEATURES = {
    "on_time_rate": "is_on_time",
    "in_full_rate": "is_in_full",
    "avg_lead_time_days": "lead_time_days",
}

# K-means can converge to a poor local optimum. Try up to MAX_KMEANS_RUNS seeds, stopping once no
# cluster is empty and the within-cluster share of total variance is at most ACCEPTABLE_SPREAD.
MAX_KMEANS_RUNS = 8
ACCEPTABLE_SPREAD = 0.6


def aggregate_supplier_behaviour(lines_df: DataFrame, min_lines: int = 5) -> DataFrame:
    """Average the outcomes per ``supplier_key``, requiring ``min_lines`` lines with a lead time."""
    means = (
        avg(outcome_col).alias(name) for name, outcome_col in BEHAVIOUR_FEATURES.items()
    )
    return (
        lines_df.filter("lead_time_days IS NOT NULL")
        .groupBy("supplier_key")
        .agg(count("*").alias("lines"), *means)
        .filter(col("lines") >= min_lines)
        .drop("lines")
    )


def segment_suppliers(behaviour_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a ``segment`` using k-means on standardised features; 1 has the highest on-time rate."""
    behaviour_df = checkpoint(behaviour_df)
    stats = behaviour_df.selectExpr(
        "count(*) AS suppliers",
        *(
            f"struct(avg({name}), stddev_pop({name})) AS {name}"
            for name in BEHAVIOUR_FEATURES
        ),
    ).first()
    varying_stats = {name: stats[name] for name in BEHAVIOUR_FEATURES if stats[name][1]}
    if not varying_stats:
        return behaviour_df.withColumn("segment", lit(1))
    scaled_cols = [
        (col(name) - mean) / stddev for name, (mean, stddev) in varying_stats.items()
    ]
    features_df = behaviour_df.select(
        array_to_vector(array(*scaled_cols)).alias("features")
    )
    centres = _fit_centres(
        features_df, num_segments, total_spread=stats.suppliers * len(varying_stats)
    )
    distances = array(*(_squared_distance(scaled_cols, centre) for centre in centres))
    nearest_segment = array_position(distances, array_min(distances))
    return behaviour_df.withColumn("segment", nearest_segment.cast("int"))


def segment_centres(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's ``suppliers`` count and feature means, in the original units."""
    means = (avg(name).alias(name) for name in BEHAVIOUR_FEATURES)
    return segmented_df.groupBy("segment").agg(count("*").alias("suppliers"), *means)


def _fit_centres(
    features_df: DataFrame, k: int, total_spread: float
) -> list[list[float]]:
    runs = []
    for seed in range(MAX_KMEANS_RUNS):
        model = KMeans(k=k, seed=seed, initSteps=4, maxIter=100, tol=1e-3).fit(
            features_df
        )
        sizes, inertia = model.summary.clusterSizes, model.summary.trainingCost
        centres = [
            centre.tolist()
            for centre, size in zip(model.clusterCenters(), sizes)
            if size
        ]
        runs.append((k - len(centres), inertia, centres))
        if inertia == 0 or (
            len(centres) == k and inertia <= ACCEPTABLE_SPREAD * total_spread
        ):
            break
    return sorted(min(runs)[-1], reverse=True)


def _squared_distance(feature_cols: list[Column], centre: list[float]) -> Column:
    return sum(
        (feature - coordinate) ** 2 for feature, coordinate in zip(feature_cols, centre)
    )
