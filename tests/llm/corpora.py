"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithlens.storage.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": ["th", "er", "in", "on", "ble", "ing", "wh", "st", "ea"],
    "bb": ["sch", "ung", "ei", "ü", "keit", "ch", "ß", "tz", "au"],
    "cc": ["ко", "ва", "ни", "ст", "ё", "про", "ль", "жи", "ы"],
}

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row key serial count content kept score fingerprint label text_hash blob words size length lane first place "
    "n_items group_size paragraph trains _word a.b"
).split()


def prose(rng, num_words, language="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_df(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_document_rows(rows):
    """Expand ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples into rows matching ``DOCUMENT_SCHEMA``."""
    return [
        (row[0], row[1], (*row, None)[2], "web", row[1] and len(row[1]) or None)
        for row in rows
    ]


def documents(spark, rows):
    """Build a documents DataFrame from three partitions, adding a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    df = create_df(spark, make_document_rows(rows), DOCUMENT_SCHEMA).repartition(3)
    return materialize(
        df.selectExpr(
            "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        )
    )


def make_edge_case_rows(seed=0):
    """Return ``(doc_id, text, lang)`` rows with nulls, blanks, duplicate texts, rows and IDs, Unicode and long text."""
    rng = random.Random(seed)
    rows = [
        (doc_id, prose(rng, rng.randint(20, 200), lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 12)
    ]
    return rows + [
        rows[0],
        (1, prose(rng, 50), "aa"),
        (None, prose(rng, 50), "aa"),
        (None, rows[2][1], "cc"),
        (None, None, None),
        (-(2**63), rows[3][1], "aa"),
        (2**63 - 1, rows[3][1], None),
        (100, None, "aa"),
        (101, "", "bb"),
        (102, " \t\r\n\x0b\x0c ", None),
        (103, "12 + 34 = 46 …", "aa"),
        (104, "Word", "aa"),
        (
            105,
            "ÉCOLE École école İ ǅ J̌ é 😀 日本語 \x00 <|endoftext|> it's we'RE",
            None,
        ),
        (106, prose(rng, 350_000), "aa"),
    ]
