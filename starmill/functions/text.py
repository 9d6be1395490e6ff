"""Name and text normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

from starmill.functions import ColumnOrName, as_column

# Spark has no Unicode normalization function, but it bundles ICU for collation support.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, or return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into a single space, and trim the result."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_code(code: ColumnOrName) -> Column:
    """Normalize an ID's whitespace and uppercase its ASCII letters. Return null if the result is empty."""
    return empty_to_null(ascii_upper(collapse_whitespace(code)))


def valid_email(email: ColumnOrName) -> Column:
    """Return the email if it has exactly one @ and non-empty local and domain parts, otherwise null."""
    email = as_column(email)
    return when(email.rlike(r"\A[^@]++@[^@]++\z"), email)


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC. Spark allows this in projections and filters, but not in grouping keys."""
    return _normalise(as_column(text), "compose")


def normalize_spelling(text: ColumnOrName) -> Column:
    """Build a match key for name variants by lowercasing and stripping accents and non-alphanumeric characters."""
    return regexp_replace(
        lower(_normalise(as_column(text), "decompose")), r"[^\p{L}\p{N}]+", ""
    )


def _normalise(text: Column, method: str) -> Column:
    has_non_ascii = octet_length(text) > length(text)
    return when(
        has_non_ascii, java_method(lit(_NORMALIZER), lit(method), text, lit(False))
    ).otherwise(text)
