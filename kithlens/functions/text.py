"""Column expressions for parsing and formatting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is an optional sign followed by ASCII digits. A plain cast would also accept padding.
# The patterns reject overlong numbers up front because a cast that overflows is very slow.
INTEGER_PATTERNS = {
    "int": r"\A[+-]?0*[0-9]{1,10}\z",
    "bigint": r"\A[+-]?0*[0-9]{1,19}\z",
}


def parse_field(text: Column, sql_type: str) -> Column:
    """Parse a raw field as ``string``, ``int`` or ``bigint``. Return null if it is empty, malformed or out of range."""
    if sql_type == "string":
        return F.nullif(text, F.lit(""))
    return F.when(text.rlike(INTEGER_PATTERNS[sql_type]), text.try_cast(sql_type))


def as_text(column: str) -> Column:
    """Cast a value to a string for a report, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def format_two_decimals(column: str) -> Column:
    """Format a number to two decimal places, dropping one trailing zero: 5.0, 5.1, 5.01."""
    return F.regexp_replace(
        F.col(column).cast("decimal(22,2)").cast("string"), "0$", ""
    )


def normalize_label(column: str) -> Column:
    """Trim and lowercase a category label, mapping null or blank values to ``unknown``."""
    return F.coalesce(F.nullif(F.lower(F.trim(column)), F.lit("")), F.lit("unknown"))
