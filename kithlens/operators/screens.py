"""Bloom filter pre-filtering, which removes rows with no possible join match before a shuffle.

A Bloom filter of the other side's join keys is broadcast to every task. Its size is bounded, so it is
always safe to broadcast. The false positive rate rises as the filter saturates, at tens of millions of
keys, but join results are unaffected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter. Each key sets three bits in a single word.
FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, on: str | Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``keys_df``. Join key types must be identical."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in ([on] if isinstance(on, str) else on))})"
    word_index = F.expr(f"{hash_sql} & {FILTER_WORDS - 1}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_contain).select(*df.columns), joined.filter(
        ~might_contain
    ).select(*df.columns)


def apply_bloom_filter(
    df: DataFrame, on: str | Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus any false positives."""
    return split_by_bloom_filter(df, on, keys_df)[0]
