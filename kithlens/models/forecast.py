"""Next-day page traffic forecasting with a single autoregressive model shared by all pages."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import visits
from kithlens.functions.clock import DAY, day_of
from kithlens.models.training import fit_linear, save_model
from kithlens.storage.scratch import keeps_only_result, materialize

WEEK = 7
TRAINING_DAYS = 3
HISTORY_DAYS = WEEK + TRAINING_DAYS
REWEIGHTINGS = 3

# Features are computed from ``week``, the daily access counts for the seven days before the target day.
FEATURES = {
    "yesterday": "week[6]",
    "day_before": "week[5]",
    "typical": "sort_array(week)[3]",
    "without_peak": f"({' + '.join(f'week[{day}]' for day in range(WEEK))} - array_max(week)) / 6",
}


@keeps_only_result
def forecast_page_traffic(
    access_log: DataFrame, model_path: str, day: int = defaults.NOW // DAY - 1
) -> DataFrame:
    """Return ``page_id, actual, forecast`` on ``day`` for every page visited in the previous ten days.

    The model is trained to predict each of the last three of those days from the preceding week.
    Iteratively reweighted least squares minimises the absolute error, which makes the fit robust to
    short traffic spikes. The model is saved and reloaded for inference, and forecasts are rounded to
    whole access counts.
    """
    first_day = day - HISTORY_DAYS
    daily_counts_sql = ", ".join(
        f"count_if(day = {first_day + offset})" for offset in range(HISTORY_DAYS)
    )
    page_history = materialize(
        visits(access_log, "page_id")
        .filter(F.col("access_time").between(first_day * DAY, (day + 1) * DAY - 1))
        .withColumn("day", day_of("access_time"))
        .groupBy("page_id")
        .agg(
            F.expr(f"array({daily_counts_sql}) AS history"),
            F.expr(f"count_if(day = {day:d}) AS actual"),
        )
        .filter("array_max(history) > 0")
    )
    windows = page_history.selectExpr(
        "history", f"explode(sequence(1, {TRAINING_DAYS})) AS start"
    )
    train_df = windows.selectExpr(
        f"slice(history, start, {WEEK}) AS week", f"history[start + {WEEK - 1}] AS next"
    )
    save_model(
        page_history.sparkSession,
        _fit_lad_regression(_add_features(train_df)),
        model_path,
    )

    latest = _add_features(
        page_history.selectExpr(
            "page_id", "actual", f"slice(history, -{WEEK}, {WEEK}) AS week"
        )
    )
    forecasts = PipelineModel.load(model_path).transform(latest)
    return forecasts.selectExpr(
        "page_id", "actual", "rint(greatest(prediction, 0D)) AS forecast"
    )


def _add_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in FEATURES.items())
    )


def _fit_lad_regression(train_df: DataFrame) -> PipelineModel:
    predictions = train_df.withColumn("prediction", F.col("without_peak"))
    for _ in range(REWEIGHTINGS):
        model = fit_linear(
            predictions,
            list(FEATURES),
            "next",
            F.expr("1 / greatest(abs(next - prediction), 0.5D)"),
        )
        predictions = model.transform(train_df)
    return model
