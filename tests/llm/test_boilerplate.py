"""Tests for removing boilerplate lines by per-site document frequency."""

from pyspark.sql.functions import col

from galeworks.llm.boilerplate import drop_boilerplate, url_host
from tests.llm.support import documents, with_conflicting_columns
from tests.support import records, values


def run_boilerplate_removal(spark, pages, **kwargs):
    docs = documents(
        spark, *({"source": source, "text": text} for source, text in pages)
    )
    docs = with_conflicting_columns(docs, "n_dropped_lines")
    rows = records(drop_boilerplate(docs, col("source"), **kwargs), "doc_id")
    assert all(row["line"] == row["_places"] == "mine" for row in rows)
    return [(row["text"], row["n_dropped_lines"]) for row in rows]


def test_drops_line_only_on_sites_where_it_exceeds_max_ratio(spark):
    pages = {
        ("a", "menu\nhalf\n\none\nmenu"): ("half\n\none", 2),
        ("a", "half\n\nmenu\n"): ("half\n\n", 1),
        ("a", "menu"): ("", 1),
        ("a", "Menu\n\nmenu \nown\nown\nown"): ("Menu\n\nmenu \nown\nown\nown", 0),
        ("b", "menu\ntwo"): ("menu\ntwo", 0),
        ("b", None): (None, 0),
        ("b", ""): ("", 0),
        ("c", "only page"): ("only page", 0),
    }
    assert run_boilerplate_removal(spark, pages, max_ratio=0.5, min_pages=2) == [
        *pages.values()
    ]


def test_null_hosts_form_one_site_and_duplicate_rows_count_as_pages(spark):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    pages = [*[(None, "same")] * 3, (None, f"{long_text}\nsame"), ("", "same")]
    assert run_boilerplate_removal(spark, pages) == [
        *[("", 1)] * 3,
        (long_text, 1),
        ("same", 0),
    ]


def test_url_host_returns_lowercase_host_or_null(spark):
    urls = spark.sql("VALUES ('https://WWW.Example.org:8/a?b'), ('no url'), (NULL)")
    assert values(urls, url_host("col1")) == [(None,), (None,), ("www.example.org",)]
