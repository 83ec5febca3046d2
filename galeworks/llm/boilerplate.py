"""Remove boilerplate lines, such as menus and footers, that repeat across a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    transform,
    try_parse_url,
    when,
)

from galeworks.llm.columns import WORD_PATTERN, digest, let
from galeworks.llm.frames import join_lookup
from galeworks.operators.rows import unique_column_name


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def _explode_lines(pages: DataFrame, host: Column) -> DataFrame:
    """Explode pages into one row per line that contains a word.

    Each row has the line index in ``place`` and digests in ``site``, ``page`` and ``line``.
    """
    keyed_pages = pages.select(
        digest(host).alias("site"), digest(host, "text").alias("page"), "text"
    )
    lines = keyed_pages.select(
        "site", "page", posexplode(split("text", "\n")).alias("place", "line")
    )
    return lines.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "line", digest("site", "line")
    )


def _find_boilerplate_lines(
    pages: DataFrame, host: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the digests of boilerplate lines. Both counts aggregate map-side before the shuffle."""
    site_texts = pages.select(digest(host).alias("site"), "text")
    page_counts = site_texts.groupBy("site").agg(count("*").alias("site_pages"))
    lines = site_texts.select(
        "site", explode(array_distinct(split("text", "\n"))).alias("line")
    )
    line_counts = lines.groupBy("site", digest("site", "line").alias("line")).count()
    candidates = join_lookup(
        line_counts.filter(col("count") >= min_pages), col("site"), page_counts, "inner"
    )
    return candidates.filter(col("count") / col("site_pages") > max_ratio).select(
        "line"
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    count_as: str | None = "n_dropped_lines",
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all
    their text. Lines are split on line feeds and compared exactly. Lines with no words, or exactly
    at the ratio, are kept. Every row counts as a page, including duplicate and empty ones, and rows
    without a host are grouped as one site. Null text stays null, and a page containing only
    boilerplate is kept with empty text. Unless None, ``count_as`` names an added column with the
    number of lines removed.

    Lines are shuffled only as digests, and a host's lines are never all routed to one task.
    """
    positions_column = unique_column_name(pages, "_places")
    boilerplate_lines = _find_boilerplate_lines(pages, host, max_ratio, min_pages)
    matched_lines = join_lookup(
        _explode_lines(pages, host), col("line"), boilerplate_lines, "inner"
    )
    positions_by_page = matched_lines.groupBy("page").agg(
        collect_set("place").alias(positions_column)
    )
    pages_with_positions = join_lookup(pages, digest(host, "text"), positions_by_page)

    def rebuild_text(lines: Column) -> Column:
        content_positions = array_except(
            sequence(lit(0), size(lines) - 1), positions_column
        )
        return array_join(
            transform(content_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = let(split("text", "\n"), rebuild_text)
    output_columns = {
        "text": when(isnull(positions_column), col("text")).otherwise(cleaned_text)
    }
    if count_as:
        output_columns[count_as] = coalesce(array_size(positions_column), lit(0)).cast(
            "long"
        )
    return pages_with_positions.withColumns(output_columns).drop(positions_column)
