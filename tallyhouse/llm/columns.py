"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DOC_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def document_order() -> Column:
    """Return the document sort key: ``doc_id``, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
