"""Count text features, such as words or byte n-grams, and sum per-feature values over each text.

A feature table grows with the corpus, so it is never broadcast in full. A bounded number of its most
frequent rows are broadcast, which serves most lookups map-side. The remaining features are looked up
with a join, which has no hot keys because each of them is rarer than every broadcast feature.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kithlens.llm.texts import iter_chunks, partial_sum_by_keys
from kithlens.storage.scratch import materialize

HEAD_ROWS = 1 << 19
MAX_HEAD_FEATURE_LENGTH = 64
FEATURE_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class FeatureExtractor:
    """Extractor for one feature type. ``extract`` yields each occurrence's text index and key, in text order."""

    key_type: pa.DataType
    extract: Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]

    @property
    def sql_type(self) -> str:
        """The Spark SQL type of the feature key."""
        return from_arrow_type(self.key_type).simpleString()


def count_features(texts: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Count the features in rows of ``text, trains`` and return ``feature, occurrences, trained``.

    ``occurrences`` is the count over all rows, and ``trained`` the count over rows where ``trains`` is true.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for is_train in (False, True):
                for chunk in iter_chunks(
                    [batch.filter(pc.equal(batch["trains"], is_train))],
                    FEATURE_CHUNK_BYTES,
                ):
                    for _, keys in extractor.extract(chunk["text"]):
                        feature, count = keys.value_counts().flatten()
                        yield pa.table(
                            {
                                "feature": feature,
                                "occurrences": count,
                                "trained": count.to_numpy() * is_train,
                            }
                        )

    schema = f"feature {extractor.sql_type}, occurrences bigint, trained bigint"
    partial_counts = texts.select("text", "trains").mapInArrow(
        lambda batches: partial_sum_by_keys(count_batches(batches), ["feature"]), schema
    )
    # Counts are already pre-aggregated within each task, so shuffle them without another map-side aggregation.
    totals = [F.sum(name).alias(name) for name in ("occurrences", "trained")]
    return partial_counts.repartition("feature").groupBy("feature").agg(*totals)


def sum_over_features(
    texts: DataFrame,
    extractor: FeatureExtractor,
    feature_table: DataFrame,
    head_rows: int = HEAD_ROWS,
) -> DataFrame:
    """For each ``row, text``, return ``row, size`` and the sum of each value column over the text's features.

    ``feature_table`` has ``feature, occurrences`` and the value columns, and must cover every feature in
    the texts. The result does not depend on ``head_rows``, apart from floating-point rounding.
    """
    value_cols = feature_table.drop("feature", "occurrences").columns
    has_integer_keys = pa.types.is_integer(extractor.key_type)
    broadcastable = (
        feature_table
        if has_integer_keys
        else feature_table.where(F.length("feature") <= MAX_HEAD_FEATURE_LENGTH)
    )
    head_bc = texts.sparkSession.sparkContext.broadcast(
        _select_most_frequent(broadcastable, head_rows).drop("occurrences").toArrow()
    )

    def sum_head_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(head_bc.value["feature"].to_numpy())
        columns = {
            name: np.append(head_bc.value[name].to_numpy(), 0.0) for name in value_cols
        }
        return (
            _lookup_and_sum_features(chunk, extractor, index, columns)
            for chunk in iter_chunks(batches, FEATURE_CHUNK_BYTES)
        )

    row_type = texts.schema["row"].dataType.simpleString()
    value_fields = "".join(f", {name} double" for name in value_cols)
    schema = (
        f"row {row_type}, size bigint, rare array<{extractor.sql_type}>{value_fields}"
    )
    head_sums = texts.select("row", "text").mapInArrow(sum_head_features, schema)
    head_sums = materialize(
        head_sums.withColumn("serial", F.monotonically_increasing_id())
    )
    rare_features = head_sums.select("serial", F.explode("rare").alias("feature")).join(
        feature_table, "feature"
    )
    rare_sums = rare_features.groupBy("serial").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = (f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in value_cols)
    return head_sums.join(rare_sums, "serial", "left").selectExpr(
        "row", "size", *totals
    )


def _select_most_frequent(feature_table: DataFrame, row_budget: int) -> DataFrame:
    """Return at most ``row_budget`` of the most frequent rows.

    To avoid a global sort, counts are grouped into a few hundred log-scale buckets, taken from the highest down.
    """
    bucket_col = F.floor(8 * F.log2("occurrences")).alias("magnitude")
    for bucket, num_rows in sorted(
        feature_table.groupBy(bucket_col).count().collect(), reverse=True
    ):
        row_budget -= num_rows
        if row_budget < 0:
            return feature_table.where(bucket_col > bucket)
    return feature_table


def _lookup_and_sum_features(
    chunk: pa.RecordBatch,
    extractor: FeatureExtractor,
    index: pd.Index,
    columns: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """For each text, sum the values of the features found in ``index`` and list the missing ones as ``rare``.

    Each array in ``columns`` must end with a zero, which missing features (index -1) resolve to.
    """
    sums = {name: np.zeros(len(chunk)) for name in columns}
    sizes, rare_sizes = np.zeros((2, len(chunk)), np.int64)
    rare_keys = []
    for text_idx, keys in extractor.extract(chunk["text"]):
        encoded = keys.dictionary_encode()
        lookup_idx = index.get_indexer(encoded.dictionary.to_numpy(False))
        codes = encoded.indices.to_numpy()
        offsets = np.searchsorted(text_idx, np.arange(len(chunk) + 1))
        non_empty = np.flatnonzero(np.diff(offsets))
        for name, column in columns.items():
            sums[name][non_empty] += np.add.reduceat(
                column[lookup_idx].take(codes), offsets[non_empty]
            )
        misses = np.flatnonzero((lookup_idx < 0).take(codes))
        rare_keys.append(keys.take(misses))
        sizes += np.diff(offsets)
        rare_sizes += np.bincount(text_idx[misses], minlength=len(chunk))
    rare_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(rare_sizes)), pa.concat_arrays(rare_keys)
    )
    return pa.record_batch(
        {"row": chunk["row"], "size": sizes, "rare": rare_lists, **sums}
    )
