"""Likelihood scoring with language models trained on a subset of the same table.

``trains`` selects the training rows; rows where it is null are only scored. To score one corpus with
a model trained on another, union the two. Every input row is returned with its ``keys`` and scores.
A null text is treated as empty, and its end-of-text marker is still scored. Duplicate rows are not
removed before training.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.llm.context_tree import END_OF_TEXT, byte_contexts, code_lengths
from kithlens.llm.features import (
    HEAD_ROWS,
    FeatureExtractor,
    count_features,
    sum_over_features,
)
from kithlens.llm.texts import (
    split_words,
    concat_padded_bytes,
    is_white_space,
    valid_utf8_text,
)
from kithlens.storage.scratch import materialize

Keys = Sequence[str | Column]


def context_tree_scores(
    documents: DataFrame,
    trains: Column,
    keys: Keys = ("doc_id",),
    depth: int = 4,
    head_rows: int = HEAD_ROWS,
) -> DataFrame:
    """Compute ``n_bytes, score, bits_per_byte`` using context-tree weighting over the previous ``depth`` bytes.

    Texts are encoded as UTF-8, with A-Z lowercased and an end-of-text byte appended. ``score`` is the
    log10 probability of those bytes. Without training data, each byte costs eight bits.
    """
    texts = _prepare_texts(documents, trains, keys)
    extractor = byte_contexts(depth)
    code_length_table = materialize(
        code_lengths(materialize(count_features(texts, extractor)), depth)
    )
    totals = sum_over_features(texts, extractor, code_length_table, head_rows)
    return totals.selectExpr(
        "row.*",
        "size AS n_bytes",
        "-bits * log10(2) AS score",
        "bits / size AS bits_per_byte",
    )


def unigram_scores(
    documents: DataFrame,
    trains: Column,
    keys: Keys = ("doc_id",),
    head_rows: int = HEAD_ROWS,
) -> DataFrame:
    """Compute ``n_tokens, n_known, train_tokens, base_score`` using a baseline unigram model with add-one smoothing.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    ``base_score`` is the log10 probability of the tokens. Out-of-vocabulary tokens share one extra
    vocabulary entry.
    """
    texts = _prepare_texts(documents, trains, keys)
    extractor = FeatureExtractor(pa.binary(), _extract_tokens)
    counts = materialize(count_features(texts, extractor))
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    weights = counts.selectExpr(
        "feature",
        "occurrences",
        "log10(trained + 1) AS weight",
        "double(trained > 0) AS known",
    )
    return sum_over_features(texts, extractor, weights, head_rows).select(
        "row.*",
        F.col("size").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("weight") - F.col("size") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _prepare_texts(documents: DataFrame, trains: Column, keys: Keys) -> DataFrame:
    is_training_row = F.coalesce(trains, F.lit(False))
    return documents.select(
        F.struct(*keys).alias("row"),
        valid_utf8_text().alias("text"),
        is_training_row.alias("trains"),
    )


def _extract_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    data, offsets = concat_padded_bytes(pc.ascii_lower(texts), b" ", b" " + END_OF_TEXT)
    is_word_byte = ~is_white_space(data)
    words = split_words(
        data, offsets, is_word_byte, is_word_byte & ~np.roll(is_word_byte, 1)
    )
    yield words.value_parent_indices().to_numpy(), words.values.cast(pa.binary())
