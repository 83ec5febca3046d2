"""Naive Bayes text classifier for alert severity.

Word counts are stored in a DataFrame, so the vocabulary is unbounded and rare events are retained.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from galeworks.alerts.records import get_first_records
from galeworks.functions.severity import SEVERITIES
from galeworks.operators.skew import salted_join
from galeworks.schemas import ALERT_KEY
from galeworks.session import checkpoint_dataframe

_TEXT_COLUMNS = (
    "event",
    "headline",
    "description",
    "instruction",
    "urgency",
    "certainty",
    "response",
)
# Sum log-likelihoods as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 10**6


def _words() -> Column:
    """Tokenize the text columns into distinct words, each prefixed with its column name."""

    def tokenize_column(name: str) -> Column:
        text = lower(coalesce(name, lit("")))
        words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return concat(*map(tokenize_column, _TEXT_COLUMNS))


def _compute_word_weights(
    train_df: DataFrame, word_totals: dict[str, int], smoothing: float
) -> DataFrame:
    """Compute each word's log-likelihood ratio against the corpus, with one column per severity.

    Each severity gets ``smoothing`` pseudo-counts, distributed by overall word frequency (Dirichlet
    smoothing). Unlike add-one smoothing, this does not dilute rare classes as the vocabulary grows.
    """
    tokens_df = train_df.select("severity", explode("words").alias("word"))
    severity_counts = (
        count_if(col("severity") == name).alias(name) for name in word_totals
    )
    counts_df = tokens_df.groupBy("word").agg(count("*").alias("n"), *severity_counts)
    overall_frequency = col("n") / sum(word_totals.values())

    def log_ratio(severity: str) -> Column:
        ratio = (col(severity) / overall_frequency + smoothing) / (
            word_totals[severity] + smoothing
        )
        return F.round(log(ratio) * _FIXED_POINT_SCALE).cast("long").alias(severity)

    return counts_df.select("word", *map(log_ratio, word_totals))


def predict_alert_severity(
    records: DataFrame, split_ts: Column, smoothing: float = 100.0
) -> DataFrame:
    """Train on alerts first seen before ``split_ts`` and predict the severity of later alerts.

    Alerts are deduplicated to their first record, so repeated polls add no weight.
    """
    deduplicated_df = get_first_records(
        records, ALERT_KEY, "arrival_ts", "severity", *_TEXT_COLUMNS
    )
    is_before_split = col("arrival_ts") < split_ts
    alerts_df = checkpoint_dataframe(
        deduplicated_df.select(
            "alert_id",
            "severity",
            is_before_split.alias("past"),
            _words().alias("words"),
        )
    )
    train_df = alerts_df.filter(col("past") & col("severity").isin(*SEVERITIES))
    test_df = alerts_df.filter("NOT past")

    class_stats = (
        train_df.groupBy("severity").agg(count("*"), F.sum(size("words"))).collect()
    )
    if not class_stats:
        return test_df.selectExpr(
            "alert_id", "severity", "string(NULL) AS predicted_severity"
        )
    word_totals = {severity: word_count for severity, _, word_count in class_stats}
    tokens_df = test_df.select(
        "alert_id", "severity", explode_outer("words").alias("word")
    )
    weights_df = _compute_word_weights(train_df, word_totals, smoothing)
    weighted_df = salted_join(
        tokens_df, weights_df, ["word"], "alert_id", "left"
    ).fillna(0)

    def score_class(severity: str, alert_count: int) -> Column:
        score = F.sum(severity) + round(math.log(alert_count) * _FIXED_POINT_SCALE)
        return struct(score.alias("score"), lit(severity).alias("name"))

    prediction = array_max(
        array(*(score_class(name, alert_count) for name, alert_count, _ in class_stats))
    )["name"]
    return weighted_df.groupBy("alert_id", "severity").agg(
        prediction.alias("predicted_severity")
    )
