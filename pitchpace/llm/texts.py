"""Column expressions for the texts, words and rows of a document table."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    translate,
)

# A word is a run of non-whitespace characters. Spark's \S excludes only ASCII whitespace.
WORD_PATTERN = r"\S+"

# Start- and end-of-text markers. The language models lowercase A-Z, so no word can equal them.
START, END = "<S>", "</S>"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_as_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns.

    Select ``row.*`` to unpack it.
    """
    return struct("*").alias("row")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
