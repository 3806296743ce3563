"""PageRank over the directed friendship graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.graph.links import Adjacency, declared_arcs, everyone
from kithlens.storage.scratch import RollingState, keeps_only_result

CHECKPOINT_INTERVAL = 6
EXTRAPOLATE_AFTER_CHECKPOINT = 3

# Largest residual a vertex may leave unsent, as a fraction of the convergence threshold.
MAX_RESIDUAL_FRACTION = 1 / 8


@keeps_only_result
def fame_rank(
    friendships: DataFrame,
    profiles: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return PageRank as ``person_id, score``, normalized to mean 1 and within ``tolerance`` of the exact scores.

    The iteration solves ``score = base + damping * received``. Any positive ``base`` gives the same
    normalized scores, so the mass of dangling vertices is added to it only at checkpoints. If no score
    changes by more than ``e * base`` in a step, the relative error of every score is at most ``e``, so
    termination is based on an error bound rather than an iteration count.

    Only deltas are sent: each vertex tracks the amount ``given`` to each neighbour and the total ``received``.
    Deltas are quantized, and the residual is carried over until it reaches one quantum. Converged vertices thus
    stop sending, however large the top scores are. Residuals count as changes, so the error bound still holds.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    graph = Adjacency.of_arcs(
        declared_arcs(friendships), everyone(friendships, profiles)
    )
    state = RollingState()
    max_relative_error = tolerance / (2 + tolerance)
    vertices = graph.degrees().selectExpr(
        "id", "degree", "0D AS given", "0D AS received"
    )
    base = 1 - damping
    for checkpoint_number in count(1):
        previous_vertices = vertices
        score = F.lit(base) + damping * F.col("received")
        for step in range(CHECKPOINT_INTERVAL):
            is_first_step = (checkpoint_number, step) == (1, 0)
            vertices = _propagate_scores(
                graph,
                vertices,
                F.lit(1.0) if is_first_step else score,
                MAX_RESIDUAL_FRACTION * base * max_relative_error,
            )
        if checkpoint_number == EXTRAPOLATE_AFTER_CHECKPOINT:
            vertices = _extrapolate_scores(
                vertices, previous_vertices, damping**CHECKPOINT_INTERVAL
            )
        vertices = state.advance(vertices)
        scores = vertices.withColumn("score", score)
        max_residual_expr = "max(if(degree = 0, 0, abs(score - degree * given)))"
        mean_score, dangling_mass, max_residual = scores.selectExpr(
            "avg(score)", "avg(if(degree = 0, score, 0))", max_residual_expr
        ).first()
        if mean_score is None or max_residual <= base * max_relative_error:
            return scores.select(
                F.col("id").alias("person_id"),
                (F.col("score") / (mean_score or 1.0)).alias("score"),
            )
        base = max((1 - damping) * mean_score + damping * dangling_mass, 1 - damping)


def _propagate_scores(
    graph: Adjacency, vertices: DataFrame, score: Column, residual_limit: float
) -> DataFrame:
    """Send score deltas, leaving at most ``residual_limit`` unsent. Power-of-two quanta make the sums compress well."""
    delta = score / F.col("degree") - F.col("given")
    quantum = F.pow(2, F.floor(F.log2(residual_limit / F.col("degree"))))
    with_deltas = vertices.withColumn(
        "change", F.when(F.col("degree") > 0, delta - delta % quantum).otherwise(0.0)
    )
    return (
        graph.exchange(with_deltas, senders="change != 0")
        .groupBy("id")
        .agg(
            F.expr("max(if(own, degree, 0)) AS degree"),
            F.expr("sum(if(own, given + change, 0)) AS given"),
            F.expr("sum(if(own, received, change)) AS received"),
        )
    )


def _extrapolate_scores(
    vertices: DataFrame, previous_vertices: DataFrame, decay: float
) -> DataFrame:
    """Cancel the slowest error term, which comes from rank sinks and shrank by ``decay`` (Haveliwala et al., 2003).

    ``given`` and ``received`` are extrapolated by the same factor, so they remain consistent.
    The factor is rounded to a multiple of 1/64 to keep the values quantized.
    """
    columns = ("given", "received")
    factor = round(64 * decay / (1 - decay)) / 64
    joined = vertices.join(
        previous_vertices.select("id", F.struct(*columns).alias("earlier")), "id"
    )
    extrapolated_cols = [
        F.expr(f"{name} + {factor!r}D * ({name} - earlier.{name}) AS {name}")
        for name in columns
    ]
    return joined.select("id", "degree", *extrapolated_cols)
