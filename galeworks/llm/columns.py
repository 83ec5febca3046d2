"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

# In Java, \S is anything but a space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def sanitize_text(name: str = "text") -> Column:
    """Return the text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even with repeated or nested references."""
    return transform(array(value), lambda x: func(x))[0]


def bigram_hashes(tokens: Column) -> Column:
    """Return a 64-bit hash of each pair of adjacent tokens."""
    num_bigrams = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, num_bigrams),
        F.slice(tokens, 2, num_bigrams),
        lambda a, b: xxhash64(a, b),
    )


def digest(*columns: Column | str) -> Column:
    """Hash ``columns`` into a non-null 128-bit key that also reflects which of them are null."""
    parts = [part for column in columns for part in (isnull(column), column)]
    return struct(
        xxhash64(lit(0), *parts).alias("high"), xxhash64(lit(1), *parts).alias("low")
    )
