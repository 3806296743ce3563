"""Filter full documents using keep/drop decisions computed on ids and hashes.

Most documents are unaffected, and a Bloom filter lets them bypass the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.llm.texts import text_or_empty
from kithlens.operators.screens import split_by_bloom_filter
from kithlens.storage.scratch import materialize


def text_hash(column: str = "text") -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text_or_empty(column))


def drop_duplicate_rows(documents: DataFrame, group_members: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` retained after deduplication, with all their columns.

    ``group_members`` has ``doc_id, text_hash, group_size, kept`` for every row. Among rows with the
    same id and text, at most one is kept.
    """
    duplicates_by_key = group_members.filter("group_size > 1").groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    )
    keep_flags = materialize(duplicates_by_key.agg(F.bool_or("kept").alias("kept")))
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    candidates, unaffected = split_by_bloom_filter(
        rows, "doc_id", keep_flags.select("key.doc_id")
    )
    keyed = candidates.select(
        "row", F.struct("doc_id", text_hash("row.text").alias("text_hash")).alias("key")
    )
    deduplicated = (
        keyed.dropDuplicates(["key"])
        .join(keep_flags, "key", "left")
        .filter("kept IS NOT FALSE")
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))
