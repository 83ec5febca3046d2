"""Synthetic documents and helpers for the corpus tests."""

import random
import re
import string

from pyspark.sql.functions import lit

from galeworks.schemas import LONG, STRING, record
from tests.support import make_df

DOCUMENT_SCHEMA = record(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
# Tokenizer edge cases: null or empty text, unusual whitespace, non-BMP and combining characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "\x00",
    "ÉCOLE École",
    "a\xa0b c",
    "😀 é",
]
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "_key",
        "_MATCH",
        "_task",
        "_salt",
        "_places",
        "_words",
        "_matches",
        "key",
        "count",
        "line",
    ),
    *(
        "site",
        "node",
        "label",
        "rank",
        "owner",
        "unit",
        "origin",
        "weight",
        "row",
        "a.b",
        "c`d",
    ),
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, *rows):
    """Create a documents DataFrame with IDs from 0. Each row is a text or a dict of columns."""
    row_dicts = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        *({"doc_id": i, **row} for i, row in enumerate(row_dicts))
    )


def with_conflicting_columns(df, *extra_names):
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_words(
    seed,
    count,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "wen", "dar"),
):
    """Return a reproducible list of ``count`` synthetic words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def uses_python_udf(df):
    """Return whether the DataFrame's physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
