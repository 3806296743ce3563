"""Churn prediction from each person's browsing activity and friendships up to a cutoff time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import last_access, visits
from kithlens.analytics.befriending import dated_friendships
from kithlens.functions.clock import DAY, HOUR, period_of
from kithlens.graph.links import declared_arcs
from kithlens.models.training import (
    fit_classifier,
    is_held_out,
    save_model,
    with_probability,
)
from kithlens.operators.skew import find_hot_keys, salted_join
from kithlens.storage.scratch import keeps_only_result, materialize, scratch_scope
from kithlens.storage.tables import read_replaced_table, replace_table

FEATURES = {
    "idle": "least(idle_days, 30)",
    "log_idle": "ln(1 + idle_days)",
    "log_idle_hours": "ln(1 + 24 * idle_days)",
    "log_tenure": "ln(1 + tenure_days)",
    "log_accesses": "ln(accesses)",
    "log_active_hours": "ln(active_hours)",
    "log_recent_hours": "ln(1 + recent_hours)",
    "log_visits_overdue": "ln(1 + idle_days * active_hours / (1 + tenure_days - idle_days))",
    "log_friends": "ln(1 + coalesce(friends, 0))",
    "active_friend_share": "coalesce((active_friends + 1) / (friends + 2), 0.5D)",
}


def build_person_features(
    access_log: DataFrame, friendships: DataFrame, cutoff: int
) -> DataFrame:
    """Return ``person_id`` and the features for every visitor as of ``cutoff``. Later accesses are ignored."""
    hourly_activity = (
        visits(access_log, "person_id")
        .filter(F.col("access_time") <= cutoff)
        .withColumn("age", F.expr(f"({cutoff:d} - double(access_time)) / {DAY}"))
        .groupBy("person_id", period_of("access_time", HOUR))
        .agg(F.count("*").alias("accesses"), F.min("age").alias("age"))
    )
    activity_stats = materialize(
        hourly_activity.groupBy("person_id").agg(
            F.expr("min(age) AS idle_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("sum(accesses) AS accesses"),
            F.expr("count(*) AS active_hours"),
            F.expr("count_if(age < 2) AS recent_hours"),
        )
    )
    edges = declared_arcs(friendships).toDF("person_id", "friend_id")
    active_people = activity_stats.filter("recent_hours > 0").selectExpr(
        "person_id AS friend_id", "true AS active"
    )
    friend_counts = (
        salted_join(
            edges.distinct(),
            active_people,
            "friend_id",
            "left",
            find_hot_keys(edges, "friend_id"),
        )
        .groupBy("person_id")
        .agg(F.count("*").alias("friends"), F.count("active").alias("active_friends"))
    )
    enriched = activity_stats.join(friend_counts, "person_id", "left")
    return enriched.selectExpr(
        "person_id", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def _train_churn_model(
    access_log: DataFrame, friendships: DataFrame, model_path: str, cutoff: int
) -> DataFrame:
    """Train and save a churn model. Return all features with the label ``lost`` (no access after ``cutoff``)."""
    labels = (
        visits(access_log, "person_id")
        .groupBy("person_id")
        .agg((F.max("access_time") <= cutoff).alias("lost"))
    )
    labelled = materialize(
        build_person_features(access_log, friendships, cutoff).join(labels, "person_id")
    )
    model = fit_classifier(
        labelled.filter(~is_held_out("person_id")), list(FEATURES), "lost"
    )
    save_model(labelled.sparkSession, model, model_path)
    return labelled


@keeps_only_result
def predict_lost_interest(
    access_log: DataFrame,
    friendships: DataFrame,
    model_path: str,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Train a classifier that predicts inactivity in the last ``days`` before ``now`` from earlier activity.

    Saves the model and returns ``person_id, lost, probability`` for the holdout set, scored with the
    saved model.
    """
    labelled = _train_churn_model(
        access_log, friendships, model_path, now - round(days * DAY)
    )
    scored = with_probability(labelled.filter(is_held_out("person_id")), model_path)
    return scored.select("person_id", "lost", "probability")


@keeps_only_result
def score_lost_interest(
    access_log: DataFrame,
    friendships: DataFrame,
    model_path: str,
    now: int = defaults.NOW,
) -> DataFrame:
    """Return ``person_id, probability``: each visitor's churn risk as of ``now``, scored with a saved model."""
    scored = with_probability(
        build_person_features(access_log, friendships, now), model_path
    )
    return scored.select("person_id", "probability")


@scratch_scope()
def train_lost_interest(
    access_log: DataFrame,
    friendships: DataFrame,
    friendship_times: DataFrame,
    model_path: str,
    table_path: str,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Train and save a model on point-in-time features as of ``days`` before ``now``, then write the risk table."""
    cutoff = now - round(days * DAY)
    known_edges = dated_friendships(friendships, friendship_times).filter(
        F.col("declared_time") <= cutoff
    )
    _train_churn_model(
        access_log.filter(F.col("access_time") <= now),
        materialize(known_edges),
        model_path,
        cutoff,
    )
    return write_risk_list(
        access_log, friendships, friendship_times, model_path, table_path, now, days
    )


@scratch_scope()
def write_risk_list(
    access_log: DataFrame,
    friendships: DataFrame,
    friendship_times: DataFrame,
    model_path: str,
    table_path: str,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Score every visitor as of ``now`` with a saved model, overwrite the risk table and return it.

    The columns are ``person_id, last_time, risk, past_risk``. ``past_risk`` is the score as of ``days``
    earlier, for backtesting against actual outcomes; it is null for visitors first seen after that.
    Friendships are included from their declaration time, and those without a timestamp are ignored.
    """
    dated_edges = materialize(dated_friendships(friendships, friendship_times))
    people = last_access(access_log.filter(F.col("access_time") <= now))
    for risk_col, as_of in (("risk", now), ("past_risk", now - round(days * DAY))):
        risks = score_lost_interest(
            access_log,
            dated_edges.filter(F.col("declared_time") <= as_of),
            model_path,
            as_of,
        )
        people = people.join(risks.toDF("person_id", risk_col), "person_id", "left")
    replace_table(people, table_path)
    return read_replaced_table(people.sparkSession, table_path)
