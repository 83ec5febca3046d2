"""Group the WARC records of each fetch into one row, regardless of their archive location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from galeworks.llm.frames import join_lookup, stored
from galeworks.operators.skew import salted_join

_RESPONSE_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_TYPES = ("request", "metadata")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each ``record_id`` that is one or two hops from a response to its ``capture_id``."""
    is_response = col("record_type").isin(*_RESPONSE_TYPES)
    references = records.select("record_id", explode("concurrent_to").alias("other"))
    edges = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (via, record_id)"
    )
    responses = records.filter(is_response).select(col("record_id").alias("via"))

    def propagate_capture_ids(assignments: DataFrame) -> DataFrame:
        neighbours = salted_join(
            edges, assignments.toDF("via", "capture_id"), ["via"], "record_id"
        )
        return neighbours.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )

    first_hop = stored(
        propagate_capture_ids(responses.select("via", "via")), "capture-links"
    )
    return first_hop.union(
        propagate_capture_ids(first_hop).join(first_hop, "record_id", "left_anti")
    )


def assemble_captures(records: DataFrame, records_per_row: int = 1_000) -> DataFrame:
    """Group WARC records into one row per capture.

    The output columns are ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. All input columns
    are nested in the output, so drop unneeded ones first. A request or metadata record is assigned
    to the response, revisit or resource it is linked to in either direction, preferring a direct
    link to one through an intermediate record. Ties go to the smallest id. An unmatched record
    becomes its own capture.

    Records of other types or with a null id are dropped, and the rest are deduplicated by id.
    Captures with more than ``records_per_row`` records are split across rows, numbered by ``part``.
    """
    is_valid = isnotnull("record_id") & col("record_type").isin(
        *_RESPONSE_TYPES, *_RELATED_RECORD_TYPES
    )
    records = stored(
        records.filter(is_valid).dropDuplicates(["record_id"]), "warc-records"
    )
    nested_records = records.select(
        "record_id", "record_type", struct("*").alias("record")
    )
    is_response = col("record_type").isin(*_RESPONSE_TYPES)
    capture_id = coalesce(when(~is_response, col("capture_id")), "record_id")
    assigned_records = join_lookup(
        nested_records, col("record_id"), _resolve_capture_ids(records)
    )
    assigned_records = assigned_records.withColumn("capture_id", capture_id)

    part_count = ceil(count("*") / records_per_row).alias("parts")
    oversized_captures = (
        assigned_records.groupBy("capture_id").agg(part_count).filter("parts > 1")
    )
    part = when(~is_response, pmod(xxhash64("record_id"), col("parts")))
    grouped = join_lookup(
        assigned_records, col("capture_id"), oversized_captures
    ).groupBy("capture_id", coalesce(part, lit(0)).alias("part"))

    def collect_records(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("record"))))

    return grouped.agg(
        get(collect_records(is_response), 0).alias("response"),
        collect_records(col("record_type") == "request").alias("requests"),
        collect_records(col("record_type") == "metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the ``original`` capture that each revisit refers to; null if there is none."""
    captures = stored(captures, "captures")
    refers_to = col("response.refers_to")
    referenced_ids = captures.select(refers_to.alias("capture_id")).dropna().distinct()
    originals = captures.filter("part = 0").select(
        "capture_id", struct("*").alias("original")
    )
    return join_lookup(
        captures,
        refers_to,
        join_lookup(originals, col("capture_id"), referenced_ids, "inner"),
    )
