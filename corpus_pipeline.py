"""Pipeline from raw documents to packed training sequences. The stages are described in ``kithlens.llm.stages``."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.llm import stages

STAGES = [
    ("language_id", stages.in_known_languages),
    ("exact_dedup", stages.without_exact_copies),
    ("simhash_near_dedup", stages.without_near_copies),
    ("benchmark_decontamination", stages.without_benchmark_passages),
    ("best_fit_packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a dataset directory and return the sequence packing plan."""
    return stages.run_stages(spark, sf_dir, STAGES)
