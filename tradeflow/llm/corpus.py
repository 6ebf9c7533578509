"""Shared helpers for corpus operators: text normalisation, word counts, row keys and sampling."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace, the same six characters that `bytes.split()` uses.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitised_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words in `text`."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key(*extra_cols: str) -> Column:
    """Build a join key from the id and a hash of text and `extra_cols`, as ids may be null or repeat."""
    key = struct(doc_id(), xxhash64(sanitised_text(), *extra_cols))
    # Match the nullable fields of a stored key, so joins avoid a cast and the extra shuffle it causes.
    return key.cast("struct<doc_id: long, content: long>").alias("row_key")


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows with the smallest hashes of the unique `key`. Scans `df` twice.

    A prefilter passes only about twice `limit` rows to the sort, regardless of the number of tasks.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    key_hash = xxhash64(key)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(limit)
    )


def fetch_documents(docs: DataFrame, selected_df: DataFrame, key: Column) -> DataFrame:
    """Join each row of `selected_df` to one row of `docs` on `row_key`, as a `document` struct.

    Operators select rows using narrow tables, so the texts are shuffled only once, for this join.
    Documents are deduplicated by key first.
    """
    keyed_docs = docs.select(key, struct("*").alias("document"))
    return (
        keyed_docs.groupBy("row_key")
        .agg(first("document").alias("document"))
        .join(selected_df, "row_key")
    )
