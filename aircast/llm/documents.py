"""Column expressions for a DataFrame of documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so that Python code can decode it."""
    return make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return a composite key that identifies a document even if ids are duplicated or null.

    The key sorts by id with nulls last. Only rows with the same id and the same text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def word_count() -> Column:
    """Return the number of whitespace-separated words in the text."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+"))
