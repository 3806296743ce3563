"""Exact deduplication: texts are grouped by a 128-bit hash and verified byte by byte."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.llm.screening import text_hash, drop_duplicate_rows
from kithlens.llm.texts import text_or_empty
from kithlens.operators.screens import apply_bloom_filter
from kithlens.operators.skew import salted_join
from kithlens.storage.scratch import materialize

ID_ORDERS = {"smallest": "doc_id", "largest": "~doc_id"}


def exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group rows with identical text and return ``doc_id, keep_id, group_size, kept`` for every row.

    ``keep`` selects the row with the ``smallest`` or ``largest`` id in each group. ``extra_columns`` are
    computed from ``text`` in the same scan. Only texts whose hash may be duplicated are shuffled for
    comparison, and they are deduplicated map-side first.

    Null text is treated as empty. A row with a null id is kept only if its group has no non-null id.
    Duplicate rows are all counted and returned, but exactly one row per group is marked ``kept``.
    """
    if keep not in ID_ORDERS:
        raise ValueError(f"keep must be one of {sorted(ID_ORDERS)}, not {keep!r}")
    extra_columns = dict(extra_columns or {})
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumns({"content": F.unhex(F.md5("text")), **extra_columns})
    hashed_rows = _materialize_without_text(texts)
    collisions = materialize(_find_hash_collisions(texts, hashed_rows))
    if not collisions.isEmpty():
        non_colliding = salted_join(
            hashed_rows, collisions, "content", "left_anti"
        ).drop("serial")
        hashed_rows = _materialize_without_text(
            non_colliding.unionByName(_resolve_hash_collisions(texts, collisions))
        )

    sort_key = F.expr(
        f"struct(doc_id IS NULL AS is_unnamed, {ID_ORDERS[keep]} AS place, doc_id, serial)"
    )
    groups = hashed_rows.groupBy("content").agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    return salted_join(hashed_rows, groups, "content").selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "serial = winner.serial AS kept",
        *extra_columns,
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Deduplicate ``documents`` by text, keeping all columns of the row selected by ``exact_duplicates``."""
    return drop_duplicate_rows(
        documents, exact_duplicates(documents, keep, {"text_hash": text_hash()})
    )


def _materialize_without_text(df: DataFrame) -> DataFrame:
    return materialize(
        df.drop("text").withColumn("serial", F.monotonically_increasing_id())
    )


def _find_hash_collisions(texts: DataFrame, hashed_rows: DataFrame) -> DataFrame:
    """Return the hashes shared by more than one distinct byte sequence."""

    def find_duplicate_hashes(df: DataFrame) -> DataFrame:
        return df.groupBy("content").count().filter("count > 1").select("content")

    candidates = apply_bloom_filter(
        texts.select("content", "text"), "content", find_duplicate_hashes(hashed_rows)
    )
    return find_duplicate_hashes(candidates.distinct())


def _resolve_hash_collisions(texts: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the rows with colliding hashes, appending a unique id for each distinct text to ``content``."""
    candidates = apply_bloom_filter(texts, "content", collisions)
    variants = (
        candidates.select("content", "text").distinct().join(collisions, "content")
    )
    variants = materialize(
        variants.withColumn("variant", F.monotonically_increasing_id())
    )
    with_ids = salted_join(candidates, variants, "content", also_on=["text"])
    return with_ids.withColumn(
        "content", F.expr("concat(content, binary(string(variant)))")
    ).drop("text", "variant")
