"""Pipeline stages that turn raw documents into a packing plan for training sequences.

Each stage takes a session, the previous stage's output and the dataset directory. All but the last
only filter rows and preserve any extra columns. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kithlens.llm.decontamination import decontaminate
from kithlens.llm.exact_dedup import drop_exact_duplicates
from kithlens.llm.language_id import keep_known_languages, learn_profiles
from kithlens.llm.queries import read_table, sequence_plan
from kithlens.llm.simhash import drop_near_duplicates
from kithlens.storage.scratch import RollingState, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_known_languages(
    spark: SparkSession, documents: DataFrame, dataset: str
) -> DataFrame:
    """Fit language profiles on rows with a ``lang``, then drop texts that are null, have no letters or match no profile."""
    return keep_known_languages(documents, learn_profiles(documents))


def without_exact_copies(
    spark: SparkSession, documents: DataFrame, dataset: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(documents)


def without_near_copies(
    spark: SparkSession, documents: DataFrame, dataset: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of fingerprints linked by a Hamming distance of at most 4."""
    return drop_near_duplicates(documents, shingle_words=4, max_distance=4)


def without_benchmark_passages(
    spark: SparkSession, documents: DataFrame, dataset: str
) -> DataFrame:
    """Drop rows whose text overlaps the dataset's benchmark. Null and empty texts are kept."""
    return decontaminate(documents, read_table(spark, dataset, "benchmark"))


def packed(spark: SparkSession, documents: DataFrame, dataset: str) -> DataFrame:
    """Pack every piece of every document into a sequence. Null or empty text yields only the end token."""
    return sequence_plan(documents)


def run_stages(
    spark: SparkSession, dataset: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on a dataset's documents, checkpointing each result to Parquet for the next stage.

    Scratch space only ever holds one stage's input, intermediate data and output.
    """
    documents = read_table(spark, dataset)
    state = RollingState()
    for _, stage in stages:
        with scratch_scope():
            documents = state.advance(stage(spark, documents, dataset))
    return documents
