"""Impute missing country codes by label propagation over the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.analytics.profiles import countries
from kithlens.functions.aggregates import best_by
from kithlens.graph.links import Adjacency
from kithlens.models.training import is_held_out
from kithlens.storage.scratch import keeps_only_result, materialize


@keeps_only_result
def infer_country(
    profiles: DataFrame, friendships: DataFrame, steps: int = 2
) -> DataFrame:
    """Return ``page_id, known_code, predicted_code`` for people who have no country or are in the holdout set.

    Each person's neighbours vote with their country code. After the first step, predicted codes also
    vote, at half the weight of a known code, which breaks ties and reaches people with no labelled
    neighbour. People who receive no votes fall back to the most common country.
    """
    people = materialize(countries(profiles, "id", "code"))
    is_training = F.isnotnull("code") & ~is_held_out("id")
    labelled = people.filter(is_training)
    graph = Adjacency.of_links(friendships)

    def count_votes(voters: DataFrame, weight: int) -> DataFrame:
        return (
            graph.send(voters)
            .groupBy("id", "code")
            .agg((F.count("*") * weight).alias("votes"))
        )

    def predict_codes(vote_counts: DataFrame) -> DataFrame:
        return (
            vote_counts.groupBy("id")
            .agg(best_by("code", "votes").alias("code"))
            .join(labelled, "id", "left_anti")
        )

    seed_votes = materialize(count_votes(labelled, 2))
    predictions = predict_codes(seed_votes)
    for _ in range(steps - 1):
        predictions = predict_codes(
            seed_votes.union(count_votes(predictions, 1))
            .groupBy("id", "code")
            .agg(F.sum("votes").alias("votes"))
        )

    most_common = (
        labelled.groupBy("code").count().agg(best_by("code", "count")).scalar()
    )
    targets = (
        people.filter(~is_training)
        .toDF("id", "known_code")
        .join(predictions, "id", "left")
    )
    predicted_code = F.coalesce("code", most_common).alias("predicted_code")
    return targets.select(F.col("id").alias("page_id"), "known_code", predicted_code)
