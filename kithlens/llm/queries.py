"""Predefined queries that run each corpus operator on a dataset directory with standard parameters.

The directory contains the ``documents``, ``pages`` and ``benchmark`` tables, each as ``<name>.parquet``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.llm import exact_dedup, simhash
from kithlens.llm.decontamination import flag_contamination
from kithlens.llm.language_id import identify_languages, learn_profiles
from kithlens.llm.license_scan import scan_licenses, train_license_model
from kithlens.llm.lm_scoring import context_tree_scores, unigram_scores
from kithlens.llm.packing import pack
from kithlens.llm.screening import text_hash
from kithlens.llm.secret_scan import BASE_RULES, scan_secrets
from kithlens.llm.sharding import assign_shards, shard_of
from kithlens.llm.texts import limit_arrow_batch_size, text_or_empty
from kithlens.llm.tokenization import token_pieces, resolve_tokenizer_path
from kithlens.llm.warc import read_warc, resolve_revisits, write_warc
from kithlens.session import run_concurrently
from kithlens.storage.scratch import keeps_only_result, new_scratch_path

NUM_SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1

EXACT_DUPLICATES_SQL = (
    resources.files(__package__) / "sql" / "exact_duplicates.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, dataset: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(f"{dataset}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's language using profiles trained on four of five folds."""
    documents = read_table(spark, dataset)
    is_held_out = in_fold(0, 5)
    predictions = identify_languages(
        documents, learn_profiles(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(
                    ":", *(secret[field] for field in span_fields)
                ),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    span_fields = ("kind", "start", "end")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, dataset), new_scratch_path(spark)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect the license declared in each document, if any."""
    documents = read_table(spark, dataset)
    licenses = scan_licenses(documents, train_license_model(documents))
    return licenses.withColumn("families", F.array_join("families", ","))


def near_duplicates(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(
        read_table(spark, dataset), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "group_size",
        "kept",
    )


def exact_duplicates(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return exact_dedup.exact_duplicates(
        read_table(spark, dataset), "largest", {"text_sha256": F.sha2("text", 256)}
    )


def contaminated_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag the documents that contain a benchmark passage."""
    return flag_contamination(
        read_table(spark, dataset), read_table(spark, dataset, "benchmark")
    )


def archived_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    warc_path = new_scratch_path(spark)
    write_warc(read_table(spark, dataset, "pages"), warc_path, revisit_from_bytes=0)
    assert_no_gap = F.expr(
        "assert_true(gap_reason IS NULL, concat(file, ' at byte ', offset, ': ', gap_reason)) IS NULL"
    )
    metadata_columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    records = (
        read_warc(spark, warc_path)
        .filter(assert_no_gap)
        .select(*metadata_columns, "record_id", "refers_to_record")
    )
    resolved = resolve_revisits(records, "page_id", "refers_to").select(
        *metadata_columns, "refers_to"
    )
    return resolved.withColumn(
        "payload_digest", F.substring_index("payload_digest", ":", -1)
    )


def document_shards(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after growing to nine."""
    document_stats = read_table(spark, dataset).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(document_stats, NUM_SHARDS).withColumn(
        "grown_shard", shard_of("doc_id", NUM_SHARDS + 1)
    )


def document_likelihoods(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document with unigram and context-tree weighting models trained on six of seven folds."""
    documents = read_table(spark, dataset)
    is_held_out = in_fold(2, 7)
    keys = [F.struct("doc_id", text_hash().alias("text_hash")).alias("key")]
    word_scores, byte_scores = run_concurrently(
        spark,
        lambda: keeps_only_result(unigram_scores)(documents, ~is_held_out, keys),
        lambda: keeps_only_result(context_tree_scores)(documents, ~is_held_out, keys),
    )
    joined = word_scores.join(byte_scores.dropDuplicates(["key"]), "key").withColumn(
        "doc_id", F.col("key.doc_id")
    )
    score_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    ]
    return joined.select("doc_id", is_held_out.alias("held_out"), *score_columns)


def sequence_plan(documents: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = token_pieces(
        documents, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    with limit_arrow_batch_size(documents.sparkSession):
        return pack(
            pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
        ).pieces


def packed_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ``sequence_plan`` for all documents in the dataset."""
    return sequence_plan(read_table(spark, dataset))
