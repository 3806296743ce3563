"""Graph embeddings: a low-dimensional vector per person, such that friends have similar vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.graph.links import Adjacency
from kithlens.operators.skew import salted_aggregate
from kithlens.session import estimate_task_count
from kithlens.storage.scratch import keeps_only_result

# Target number of aggregation buffers per task, with one sum per person and dimension.
SUMS_PER_TASK = 32_000_000


@keeps_only_result
def person_embeddings(
    friendships: DataFrame, dimensions: int = 32, steps: int = 3
) -> DataFrame:
    """Return ``person_id, embedding``: a unit vector per linked person, for use with cosine similarity.

    Uses iterated random projection (Chen et al., 2019): each vector is initialised from a hash of the
    person's id, then repeatedly replaced by the normalised sum of itself and its neighbours' vectors.
    Dividing by the log of the sender's degree keeps high-degree nodes close to their followers without
    collapsing all embeddings together. The cost is linear in the number of edges, and no model has to
    fit in one machine's memory.

    Vectors are aggregated on the receiver side. They are shuffled as arrays into a few large partitions,
    so duplicates within a partition are adjacent and compress to little more than one copy. The initial
    vectors are computed from the sender's id and do not need to be shuffled.
    """
    graph = Adjacency.of_links(friendships)
    num_tasks = estimate_task_count(
        friendships.sparkSession, graph.lists.count() * dimensions, SUMS_PER_TASK
    )
    hot_keys = graph.swamping(num_tasks)
    dim_cols = [f"x{dim}" for dim in range(dimensions)]

    def build_initial_exprs(id_col: str) -> list[str]:
        return [f"xxhash64('{dim}', {id_col}) / pow(2, 63)" for dim in dim_cols]

    element_exprs = [f"vector[{dim}]" for dim in range(dimensions)]
    vectors = graph.degrees().selectExpr("id", "1 / ln(2 + degree) AS pull")
    for step in range(steps):
        message_exprs = zip(
            dim_cols,
            element_exprs if step else build_initial_exprs("sender"),
            strict=True,
        )
        aggregations = {
            dim: (F.sum, F.expr(f"{value} * pull")) for dim, value in message_exprs
        }
        aggregations["pull"] = (F.max, F.expr("if(own, pull, 0)"))
        sums = salted_aggregate(
            graph.exchange(vectors), "id", aggregations, num_tasks, hot_keys
        )
        with_norm = sums.withColumn(
            "length",
            F.expr(f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)})"),
        )
        normalised_sql = ", ".join(f"float({dim} / length)" for dim in dim_cols)
        vectors = with_norm.selectExpr(
            "id", "pull", f"array({normalised_sql}) AS vector"
        )
    vector_sql = (
        "vector" if steps > 0 else f"array({', '.join(build_initial_exprs('id'))})"
    )
    return vectors.selectExpr(
        "id AS person_id", f"cast({vector_sql} AS array<double>) AS embedding"
    )
