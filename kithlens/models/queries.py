"""Entry points that train each model on a dataset folder with default parameters, saving to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.models import (
    anomalies,
    country,
    embeddings,
    forecast,
    hidden_friends,
    lost_interest,
)
from kithlens.sources.dataset import Dataset
from kithlens.storage.scratch import new_scratch_path


def predict_lost_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Train a churn model and return predicted risks and actual outcomes for the holdout set."""
    dataset = Dataset(spark, folder)
    return lost_interest.predict_lost_interest(
        dataset.access_log, dataset.friendships, new_scratch_path(spark)
    )


def predict_friendship_from_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model to predict friendships from browsing behaviour and score the holdout set."""
    dataset = Dataset(spark, folder)
    return hidden_friends.predict_friendship_from_visits(
        dataset.access_log,
        dataset.friendships,
        dataset.profiles,
        new_scratch_path(spark),
    )


def infer_country(spark: SparkSession, folder: str) -> DataFrame:
    """Infer countries by a vote among friends, including the holdout set for validation."""
    dataset = Dataset(spark, folder)
    return country.infer_country(dataset.profiles, dataset.friendships)


def forecast_page_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's forecast and actual traffic for the last full day."""
    return forecast.forecast_page_traffic(
        Dataset(spark, folder).access_log, new_scratch_path(spark)
    )


def person_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 32-dimensional graph embedding for each linked person, for use as model features."""
    return embeddings.person_embeddings(Dataset(spark, folder).friendships)


def unusual_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score and reason for each visitor, to flag bots and compromised accounts."""
    dataset = Dataset(spark, folder)
    return anomalies.unusual_visitors(
        dataset.access_log, dataset.friendships, new_scratch_path(spark)
    )


def score_lost_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Write each visitor's current churn risk and a backtest score, for use in a win-back campaign."""
    dataset = Dataset(spark, folder)
    tables = dataset.access_log, dataset.friendships, dataset.friendship_times
    return lost_interest.train_lost_interest(
        *tables, new_scratch_path(spark), new_scratch_path(spark)
    )
