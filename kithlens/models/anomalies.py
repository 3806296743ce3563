"""Detect visitors with anomalous browsing behaviour, such as crawlers, scripts and hijacked accounts."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.analytics.activity import visits
from kithlens.analytics.contacts import contact_counts
from kithlens.functions.clock import period_of
from kithlens.models.training import DECIMALS
from kithlens.storage.folders import publishing
from kithlens.storage.scratch import keeps_only_result, materialize

# Proportions are smoothed towards 0.5, so that a visitor with only two accesses is not an outlier by chance.
FEATURE_EXPRS = {
    "volume": "ln(accesses)",
    "never returns": "ln((distinct_pages + 2) / (accesses - distinct_pages + 2))",
    "strangers": "ln((stranger_accesses + 2) / (accesses - stranger_accesses + 2))",
    "bursts": "ln(1 + peak_minute)",
    "around the clock": "ln((clock_hours + 2) / (26 - clock_hours))",
}

METRIC_COLUMNS = (
    "accesses",
    "distinct_pages",
    "stranger_accesses",
    "peak_minute",
    "clock_hours",
)
MODEL_SCHEMA = "mean array<double>, covariance array<array<double>>"

# Visitors beyond this Mahalanobis distance from the current fit are excluded from the next one.
TRIM_DISTANCE = 4.5
NUM_REFITS = 2

# Added to each feature's variance, so that it is nonzero even if the feature is constant across normal visitors.
VARIANCE_FLOOR = 1e-2


def visitor_traits(access_log: DataFrame, friendships: DataFrame) -> DataFrame:
    """Return ``person_id``, the raw browsing metrics and the ``traits`` feature array for each visitor."""
    page_metrics = (
        contact_counts(friendships, access_log)
        .filter("person_id IS NOT NULL AND accesses > 0")
        .groupBy("person_id")
        .agg(
            F.expr("sum(accesses) AS accesses"),
            F.expr("count(page_id) AS distinct_pages"),
            F.expr(
                "sum(if(declarations = 0 AND person_id != page_id, accesses, 0)) AS stranger_accesses"
            ),
        )
    )
    time_metrics = (
        visits(access_log, "person_id", "access_time")
        .groupBy("person_id", period_of("access_time", 60).alias("minute"))
        .count()
        .groupBy("person_id")
        .agg(
            F.expr("max(count) AS peak_minute"),
            F.expr(
                "bit_count(bit_or(1 << int(pmod(minute, 1440) div 60))) AS clock_hours"
            ),
        )
    )
    metrics = page_metrics.join(time_metrics, "person_id", "left").fillna(0)
    return metrics.selectExpr(
        "person_id",
        *METRIC_COLUMNS,
        f"array({', '.join(FEATURE_EXPRS.values())}) AS traits",
    )


@keeps_only_result
def unusual_visitors(
    access_log: DataFrame, friendships: DataFrame, model_path: str
) -> DataFrame:
    """Return each visitor's metrics with an anomaly ``score`` and the top contributing feature as ``reason``.

    Normal browsing is modelled by the mean and covariance of five features, refitted without outliers
    so that they cannot mask each other. The score is the Mahalanobis distance: about 2 for a typical
    visitor, and worth investigating above 6. The model is saved to ``model_path`` and reloaded for scoring.
    """
    spark = access_log.sparkSession
    visitors = materialize(visitor_traits(access_log, friendships))
    mean, covariance = _compute_mean_and_covariance(visitors)
    for _ in range(NUM_REFITS):
        mean, covariance = _compute_mean_and_covariance(
            _add_anomaly_scores(visitors, mean, covariance).filter(
                F.col("score") <= TRIM_DISTANCE
            )
        )
    with publishing(spark, model_path) as staging_path:
        model = spark.range(1, numPartitions=1).select(
            F.lit(mean.tolist()), F.lit(covariance.tolist())
        )
        model.toDF("mean", "covariance").write.json(staging_path)
    return score_visitors(visitors, model_path)


def score_visitors(visitors: DataFrame, model_path: str) -> DataFrame:
    """Score the output of ``visitor_traits`` against a saved model of normal browsing."""
    return _add_anomaly_scores(
        visitors, *_load_model(visitors.sparkSession, model_path)
    ).drop("traits")


def _load_model(spark: SparkSession, model_path: str) -> tuple[np.ndarray, np.ndarray]:
    model = spark.read.schema(MODEL_SCHEMA).json(model_path).first()
    return np.array(model.mean), np.array(model.covariance)


def _compute_mean_and_covariance(visitors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    num_features = len(FEATURE_EXPRS)
    mean_exprs = [f"avg(traits[{i}])" for i in range(num_features)]
    covariance_exprs = [
        f"covar_pop(traits[{i}], traits[{j}])"
        for i in range(num_features)
        for j in range(num_features)
    ]
    moments = np.array(
        [
            value or 0.0
            for value in visitors.selectExpr(*mean_exprs, *covariance_exprs).first()
        ]
    )
    return moments[:num_features], moments[num_features:].reshape(
        num_features, num_features
    ) + VARIANCE_FLOOR * np.eye(num_features)


def _add_anomaly_scores(
    visitors: DataFrame, mean: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Add ``score`` and ``reason``. The squared Mahalanobis distance is a sum with one term per feature."""
    deviations = [
        f"(traits[{i}] - ({feature_mean!r}D))"
        for i, feature_mean in enumerate(mean.tolist())
    ]
    terms = [
        f"{deviation} * ({' + '.join(f'{weight!r}D * {other}' for weight, other in zip(weights, deviations))})"
        for deviation, weights in zip(deviations, np.linalg.inv(covariance).tolist())
    ]
    squared_distance = " + ".join(f"terms[{i}]" for i in range(len(terms)))
    return visitors.withColumn("terms", F.expr(f"array({', '.join(terms)})")).select(
        *visitors.columns,
        F.expr(f"round(sqrt(greatest({squared_distance}, 0)), {DECIMALS}) AS score"),
        F.lit(list(FEATURE_EXPRS))[
            F.expr("int(array_position(terms, array_max(terms))) - 1")
        ].alias("reason"),
    )
