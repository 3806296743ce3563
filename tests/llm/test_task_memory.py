"""Test that a task's peak memory usage does not grow with the number of input texts."""

import random
import tracemalloc
from pathlib import Path

import pyarrow as pa

from kithlens.llm import queries, texts, tokenization
from tests.llm.corpora import prose


def test_tokenizer_peak_memory_does_not_scale_with_batch_size():
    tokenizer_json = Path(
        tokenization.resolve_tokenizer_path(queries.TOKENIZER)
    ).read_text(encoding="utf-8")
    chunk = pa.array([prose(random.Random(12), 20_000)])

    def measure_peak_bytes(num_chunks):
        encoder = tokenization._CachedWordEncoder(tokenizer_json)
        baseline_bytes = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            peak_arrow_bytes = max(
                pa.total_allocated_bytes() - baseline_bytes
                for _ in encoder.encode([chunk] * num_chunks)
            )
            return peak_arrow_bytes + tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(64) < 1.5 * measure_peak_bytes(8)


def test_arrow_batch_limit_bounds_bytes_without_splitting_texts(spark):
    def measure_batch_sizes(batches):
        return (
            pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})
            for batch in batches
        )

    long_texts_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    with texts.limit_arrow_batch_size(spark):
        batch_sizes = [
            row.size
            for row in long_texts_df.mapInArrow(
                measure_batch_sizes, "size bigint"
            ).collect()
        ]
    assert sum(batch_sizes) == 200 * 100_000
    assert all(
        size % 100_000 == 0 and size <= texts.BATCH_BYTES + 100_000
        for size in batch_sizes
    )
