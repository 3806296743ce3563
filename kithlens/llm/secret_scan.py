"""Incremental secret scanning.

Each version of a text is a blob, content-addressed by its SHA-256. A ledger records which blobs were
scanned with which rule versions, along with the match offsets; it never stores the secrets themselves.
Each run scans only the (blob, rule version) pairs missing from the ledger, then joins the findings
back to every row with that blob.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.llm.texts import valid_utf8_text, text_or_empty
from kithlens.operators.screens import apply_bloom_filter, split_by_bloom_filter
from kithlens.operators.skew import salted_join
from kithlens.storage.scratch import materialize
from kithlens.storage.tables import CommitLog

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"
FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret.

    Reports the capture ``group`` of each leftmost, non-overlapping match if it has at least ``min_length``
    characters. With ``whole_match``, the span covers the entire match, for example a name and its value.

    The pattern must be valid in both Python and RE2, which prefilters texts to the few that match.
    Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        prefix = "whole " if self.whole_match else ""
        definition = f"{prefix}{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each secret, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        valid_matches = (
            match
            for match in matches
            if match.end(self.group) - match.start(self.group) >= self.min_length
        )
        return [
            match.span(0 if self.whole_match else self.group) for match in valid_matches
        ]


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in standard formats: PEM, JSON Web Tokens, HTTP headers and URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-[^-])*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule(
        "authorization", r"(?i)authorization: *(?:bearer|basic) +([\w.~+/-]{12,}=*)", 1
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]{3,})@", 1),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def scan_secrets(
    documents: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keys``, such as path and revision, with the ``secrets`` found in its ``text``.

    ``secrets`` is an array of ``kind, start, end``, sorted by start and then by rule order. The ledger is
    updated first, and its findings for other rule versions are ignored. A null text is treated as empty
    and has no secrets. Rows with null or duplicate keys are all returned, each with its own findings.
    """
    blob_hash = F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")
    blob_refs = materialize(documents.select(F.struct(*keys).alias("path"), blob_hash))
    ledger = CommitLog(documents.sparkSession, ledger_path)
    _scan_new_blobs(
        documents.select(blob_hash, valid_utf8_text().alias("text")),
        blob_refs,
        ledger,
        rules,
    )

    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    )
    findings = (
        ledger.scan(LEDGER_SCHEMA)
        .selectExpr("blob", "inline(findings)")
        .withColumn("place", rule_position)
    )
    sorted_expr = "sort_array(collect_list(struct(start, place, end, substring_index(rule, '@', 1) AS kind)))"
    secrets = F.expr(
        f"transform({sorted_expr}, s -> struct(s.kind AS kind, s.start AS start, s.end AS end)) AS secrets"
    )
    secrets_by_blob = findings.filter("place > 0").groupBy("blob").agg(secrets)
    return salted_join(blob_refs, secrets_by_blob, "blob", "left").selectExpr(
        "path.*", "coalesce(secrets, array()) AS secrets"
    )


def _scan_new_blobs(
    texts: DataFrame, blob_refs: DataFrame, ledger: CommitLog, rules: Sequence[Rule]
) -> None:
    """Scan each blob that is missing a rule version and commit one ledger row for it.

    New blobs that have no duplicates bypass the shuffle.
    """
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    scanned = (
        ledger.scan(LEDGER_SCHEMA)
        .groupBy("blob")
        .agg(F.expr("flatten(collect_list(rules)) AS seen"))
    )
    blobs = blob_refs.groupBy("blob").count().join(scanned, "blob", "left")
    missing_versions = F.array_except(
        rule_versions, F.coalesce("seen", F.array())
    ).alias("rules")
    blobs = materialize(
        blobs.select(
            "blob",
            missing_versions,
            F.expr("count > 1 OR seen IS NOT NULL AS is_familiar"),
        )
    )
    pending = blobs.filter("size(rules) > 0").select("blob", "rules")
    if pending.isEmpty():
        return
    maybe_seen_texts, new_texts = split_by_bloom_filter(
        texts, "blob", blobs.filter("is_familiar")
    )
    pending_texts = apply_bloom_filter(maybe_seen_texts, "blob", pending)
    texts_to_scan = new_texts.withColumn("rules", rule_versions).unionByName(
        pending_texts.dropDuplicates(["blob"]).join(pending, "blob")
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_batch(batch, rules) for batch in batches)

    with ledger.commit() as staging_path:
        texts_to_scan.mapInArrow(scan_batches, LEDGER_SCHEMA).write.parquet(
            staging_path
        )


def _scan_batch(batch: pa.RecordBatch, rules: Sequence[Rule]) -> pa.RecordBatch:
    findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(batch))]
    requested_versions = batch["rules"].flatten()
    parent_indices = batch["rules"].value_parent_indices()
    for rule in dict.fromkeys(rules):
        version = rule.version
        row_indices = parent_indices.filter(pc.equal(requested_versions, version))
        texts = (
            batch["text"]
            if len(row_indices) == len(batch)
            else batch["text"].take(row_indices)
        )
        has_match = pc.match_substring_regex(texts, rule.pattern)
        for row_index, text in zip(
            row_indices.filter(has_match).to_pylist(),
            texts.filter(has_match),
            strict=True,
        ):
            findings[row_index] += [
                (version, *span) for span in rule.spans(text.as_py())
            ]
    return pa.record_batch(
        {
            "blob": batch["blob"],
            "rules": batch["rules"],
            "findings": pa.array(findings, FINDINGS_TYPE),
        }
    )
