"""DuckDB SQL fragments for the ``sql`` modules, which define each query's expected result.

Tests compare the Spark queries against these reference queries; no job runs them. All timestamps
are timezone-naive UTC.
"""

from __future__ import annotations

from collections.abc import Iterable

from galeworks.schemas import AVG_COLUMN_BY_MEASURE, STORED_ALERT_SCHEMA

ALERT_TIMESTAMP_COLUMNS = ("sent", "effective", "expires", "insert_time")
IS_SERIOUS = "severity IN ('Moderate', 'Severe', 'Extreme')"
SEVERITY_LEVEL = """CASE severity WHEN 'Extreme' THEN 4 WHEN 'Severe' THEN 3 WHEN 'Moderate' THEN 2
           WHEN 'Minor' THEN 1 ELSE 0 END"""
AVERAGE_COLUMNS = ", ".join(
    f"avg({measure}) AS {name}" for measure, name in AVG_COLUMN_BY_MEASURE.items()
)
LAST_ARRIVAL_FIRST = "arrival_ts DESC, msg_partition DESC, msg_offset DESC"

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results."""
    return separator.join(template.replace("{0}", name) for name in names)


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"timezone('UTC', {timestamp})"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses a timestamp string with a UTC offset."""
    parsed = to_utc(f"try_cast({text} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}{_OFFSET_PATTERN}') THEN {parsed} END"


def parse_fetched_at_sql(text: str) -> str:
    """Return SQL that parses a ``fetched_at`` string as a timestamp."""
    pattern = _DATETIME_PATTERN + r"(\.\d{6})?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP)
               WHEN regexp_full_match({text}, '{pattern}{_OFFSET_PATTERN}')
               THEN {to_utc(f"try_cast({text} AS TIMESTAMPTZ)")} END"""


def json_object(text: str) -> str:
    """Return SQL that casts ``text`` to JSON, yielding null unless it is an object."""
    return (
        f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN try_cast({text} AS JSON) END"
    )


def json_object_rows(table: str, column: str) -> str:
    """Return a subquery of the rows whose ``column`` is a JSON object, parsed into ``doc``."""
    return (
        f"(SELECT *, {json_object(column)} AS doc FROM {table} WHERE doc IS NOT NULL)"
    )


def json_text(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts the value at a JSON path as text."""
    return f"json_extract_string({doc}, '$.{path}')"


def json_string(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts the string at a JSON path, yielding null for other types."""
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN {json_text(path, doc)} END"


def json_number(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts the number at a JSON path, yielding null for other types."""
    return f"""CASE WHEN json_type({doc}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               THEN try_cast({json_text(path, doc)} AS DOUBLE) END"""


def great_circle_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between two rows with ``lat`` and ``lon``."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * pow(sin(radians({right}.lon - {left}.lon) / 2), 2))))"""


def alert_columns(
    prefix: str = "", names: Iterable[str] = tuple(STORED_ALERT_SCHEMA.names)
) -> str:
    """Return a select list for the alert table, or for the row image named in ``prefix``."""
    return ", ".join(
        f"{to_utc(prefix + name) if name in ALERT_TIMESTAMP_COLUMNS else prefix + name} AS {name}"
        for name in names
    )


def qualify_last_per_key(keys: str, order_by: str = "seq DESC") -> str:
    """Return a QUALIFY clause that deduplicates on ``keys``, keeping the top row by ``order_by``."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"
