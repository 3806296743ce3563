"""Link prediction from browsing behaviour, used to detect undeclared friendships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.analytics.activity import visits
from kithlens.functions.clock import DAY
from kithlens.models.training import (
    fit_classifier,
    is_held_out,
    save_model,
    with_probability,
)
from kithlens.operators.skew import find_hot_ids, salted_join
from kithlens.storage.scratch import keeps_only_result, materialize

FEATURES = {
    "log_accesses": "ln(accesses)",
    "repeated": "double(accesses > 1)",
    "log_span": "ln(1 + span_days)",
    "log_returned": "ln(1 + returned)",
    "was_returned": "double(returned > 0)",
    "log_page_share": "ln(accesses / page.received)",
    "log_page_visitors": "ln(page.visitors)",
    "page_fame": "pow(ln(page.visitors), 2)",
    "log_owner_accesses": "ln(1 + page.made)",
    "log_person_share": "ln(accesses / person.made)",
    "log_person_pages": "ln(person.pages)",
    "same_country": "coalesce(double(person.country = page.country), 0.5D)",
    "same_hobby": "coalesce(double(person.hobby = page.hobby), 0D)",
}


def _aggregate_visit_pairs(access_log: DataFrame) -> DataFrame:
    """Count ``accesses`` and reciprocal accesses (``returned``) per visitor and page in a single shuffle.

    Self-visits are excluded.
    """
    canonical_visits = (
        visits(access_log)
        .filter("person_id != page_id")
        .selectExpr(
            "least(person_id, page_id) AS low",
            "greatest(person_id, page_id) AS high",
            "person_id < page_id AS upward",
            "double(access_time) AS time",
        )
    )
    pair_counts = canonical_visits.groupBy("low", "high").agg(
        F.expr("count_if(upward) AS up"),
        F.expr("count_if(NOT upward) AS down"),
        F.expr(f"coalesce((max(time) - min(time)) / {DAY}, 0) AS span_days"),
    )
    unpivot_sql = "stack(2, low, high, up, down, high, low, down, up) AS (person_id, page_id, accesses, returned)"
    return pair_counts.selectExpr(unpivot_sql, "span_days").filter("accesses > 0")


def build_pair_features(access_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``person_id, page_id`` and the features for every visited pair. Friendship data is not used."""
    pairs = materialize(_aggregate_visit_pairs(access_log))
    totals = (
        pairs.selectExpr(
            "stack(2, person_id, true, page_id, false) AS (id, visits)", "accesses"
        )
        .groupBy("id")
        .agg(
            F.expr("sum(if(visits, accesses, 0)) AS made"),
            F.expr("count_if(visits) AS pages"),
            F.expr("sum(if(visits, 0, accesses)) AS received"),
            F.expr("count_if(NOT visits) AS visitors"),
        )
    )
    attributes = profiles.groupBy(F.col("page_id").alias("id")).agg(
        F.expr("min(country_code) AS country"),
        F.expr("min(if(trim(hobby) != '', hash(lower(trim(hobby))), null)) AS hobby"),
    )
    people = materialize(
        totals.join(attributes, "id", "left").selectExpr(
            "id", "struct(* EXCEPT (id)) AS facts"
        )
    )
    hot_ids = find_hot_ids(pairs, "person_id", "page_id")
    enriched = salted_join(
        pairs, people.toDF("person_id", "person"), "person_id", hot=hot_ids
    )
    enriched = salted_join(
        enriched, people.toDF("page_id", "page"), "page_id", hot=hot_ids
    )
    return enriched.selectExpr(
        "person_id", "page_id", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


@keeps_only_result
def predict_friendship_from_visits(
    access_log: DataFrame, friendships: DataFrame, profiles: DataFrame, model_path: str
) -> DataFrame:
    """Train a classifier that predicts whether a visited page belongs to a declared friend.

    Saves the model and returns ``person_id, page_id, declared, probability`` for the holdout set, scored
    with the saved model. An undeclared pair with a high probability indicates a hidden friendship.
    """
    labels = friendships.selectExpr(
        "person_id", "friend_id AS page_id", "true AS declared"
    ).distinct()
    labelled = build_pair_features(access_log, profiles).join(
        labels, ["person_id", "page_id"], "left"
    )
    pairs = materialize(labelled.fillna({"declared": False}))
    model = fit_classifier(
        pairs.filter(~is_held_out("person_id")), list(FEATURES), "declared"
    )
    save_model(pairs.sparkSession, model, model_path)
    scored = with_probability(pairs.filter(is_held_out("person_id")), model_path)
    return scored.select("person_id", "page_id", "declared", "probability")
