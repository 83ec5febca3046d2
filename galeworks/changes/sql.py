"""DuckDB SQL equivalents of the change data capture queries."""

from galeworks.alerts.sql import ENRICHED_ALERTS
from galeworks.functions.sql import (
    ALERT_TIMESTAMP_COLUMNS,
    LAST_ARRIVAL_FIRST,
    IS_SERIOUS,
    alert_columns,
    format_each,
    json_number,
    json_string,
    qualify_last_per_key,
    json_object_rows,
    to_utc,
)
from galeworks.schemas import ENRICHED_ALERT_SCHEMA, STORED_ALERT_SCHEMA


def _image_field_sql(name: str) -> str:
    string_expr = json_string(name, "fields")
    typed_exprs = {
        "severity_level": f"try_cast({json_number(name, 'fields')} AS INT)",
        "is_active": f"IF(json_type(fields, '$.{name}') = 'BOOLEAN', fields.{name}::BOOLEAN, NULL)",
        "alert_duration_hours": json_number(name, "fields"),
        **dict.fromkeys(
            ALERT_TIMESTAMP_COLUMNS, f"try_strptime({string_expr}, '%Y-%m-%d %H:%M:%S')"
        ),
    }
    return f"{typed_exprs.get(name, string_expr)} AS {name}"


# The 18 typed columns extracted from the JSON row image in ``fields``.
IMAGE_FIELDS = ", ".join(map(_image_field_sql, STORED_ALERT_SCHEMA.names))
ALERT_ROW = f"struct_pack({', '.join(STORED_ALERT_SCHEMA.names)})"
SNAPSHOT_POSITION = "(SELECT max(snapshot_pos) FROM alert_snapshot)"
POST_SNAPSHOT_ENTRIES = f"""(SELECT DISTINCT * FROM alert_binlog
    WHERE op IN ('c', 'u', 'd') AND coalesce(log_pos > {SNAPSHOT_POSITION}, true))"""
VALID_MESSAGES = f"""(
    SELECT *, {json_string("op")} AS op,
           IF(op = 'd', {json_string("before.alert_id")}, {json_string("after.alert_id")})
               AS alert_id
    FROM {json_object_rows("changelog_messages", "msg_value")}
    WHERE op IN ('c', 'u', 'd') AND alert_id IS NOT NULL)"""
_ROW_AFTER_COLUMNS = "alert_id, " + alert_columns(
    "row_after.", STORED_ALERT_SCHEMA.names[1:]
)


def replayed_table_sql(predicate: str = "true") -> str:
    """Return SQL that replays the log entries matching ``predicate`` onto the alert snapshot."""
    return f"""
        WITH decisive AS (FROM {POST_SNAPSHOT_ENTRIES} WHERE {predicate} {qualify_last_per_key("alert_id", "log_pos DESC")})
        SELECT {_ROW_AFTER_COLUMNS} FROM decisive WHERE op <> 'd'
        UNION ALL
        SELECT {alert_columns()} FROM alert_snapshot ANTI JOIN decisive USING (alert_id)"""


VERSION_DIFFERENCES = f"""
WITH old AS (SELECT {alert_columns()} FROM alert_snapshot),
new AS (SELECT {alert_columns()} FROM stored_alerts)
SELECT IF(alert_id IN (SELECT alert_id FROM new), 'u', 'd') AS op, 'before' AS image, *
FROM (FROM old EXCEPT FROM new)
UNION ALL
SELECT IF(alert_id IN (SELECT alert_id FROM old), 'u', 'c'), 'after', *
FROM (FROM new EXCEPT FROM old)
"""

UPSERT_CHANGES = f"""
WITH changes AS (
    SELECT seq, new, lag(new) OVER (PARTITION BY new.alert_id ORDER BY seq) AS old
    FROM (SELECT DISTINCT seq, struct_pack({", ".join(ENRICHED_ALERT_SCHEMA.names)}) AS new
          FROM ({ENRICHED_ALERTS}) WHERE alert_id IS NOT NULL AND {IS_SERIOUS})
    QUALIFY old IS DISTINCT FROM new
)
SELECT seq, IF(old IS NULL, 'c', 'u') AS op, 'after' AS image, new.* FROM changes
UNION ALL SELECT seq, 'u', 'before', old.* FROM changes WHERE old IS NOT NULL
"""

CHANGELOG_IMAGES = f"""
SELECT msg_partition, msg_offset, {to_utc("arrival_ts")} AS arrival_ts, op, image, {IMAGE_FIELDS}
FROM (SELECT *, {json_string("op")} AS op, json_extract(doc, '$.' || image) AS fields
      FROM {json_object_rows("changelog_messages", "msg_value")},
           unnest(['before', 'after']) AS images(image))
WHERE op IN ('c', 'u', 'd') AND json_type(fields) = 'OBJECT'
"""

REJOINED_CHANGES = f"""
WITH halves AS (
    SELECT *, row_number() OVER arrival AS place, lag(doc) OVER arrival AS prior
    FROM {VALID_MESSAGES}
    WINDOW arrival AS (PARTITION BY alert_id ORDER BY arrival_ts, msg_partition, msg_offset)
), marked AS (
    SELECT *, coalesce(op = 'c' AND {json_string("op", "prior")} = 'd' AND
        {json_string("before.insert_time", "prior")} = {json_string("after.insert_time")}, false
    ) AS joined, IF(joined, prior, doc) AS opening FROM halves
), changes AS (
    FROM marked QUALIFY NOT lead(joined, 1, false) OVER (PARTITION BY alert_id ORDER BY place)
)
SELECT alert_id, row_number() OVER (PARTITION BY alert_id ORDER BY place) AS change_no,
       IF(joined, 'u', op) AS op, msg_partition, msg_offset, IF(joined, 2, 1) AS message_count,
       {json_string("before.city", "opening")} AS old_city, {json_string("after.city")} AS new_city,
       {json_string("before.severity", "opening")} AS old_severity,
       {json_string("after.severity")} AS new_severity
FROM changes
"""

COMPACTED_CHANGELOG = f"""
SELECT alert_id, op, msg_partition, msg_offset, {to_utc("arrival_ts")} AS arrival_ts, msg_value,
       count(*) OVER (PARTITION BY alert_id) - 1 AS superseded
FROM {VALID_MESSAGES} {qualify_last_per_key("alert_id", LAST_ARRIVAL_FIRST)}
"""

TABLE_AS_OF = replayed_table_sql(
    f"{to_utc('committed_at')} <= TIMESTAMP '2023-12-31 00:00:00'"
)

VERSION_HISTORY = f"""
WITH steps AS (
    SELECT NULL AS log_pos, NULL AS valid_from, 'c' AS op, {alert_columns()} FROM alert_snapshot
    UNION ALL SELECT log_pos, {to_utc("committed_at")}, op, {_ROW_AFTER_COLUMNS} FROM {POST_SNAPSHOT_ENTRIES}
), ended AS (
    SELECT count(*) FILTER (op <> 'd') OVER log AS version_no, valid_from,
           lead(valid_from) OVER log AS valid_to, lead(op) OVER log AS ended_by,
           ended_by IS NULL AS is_current, * EXCLUDE (log_pos, valid_from)
    FROM steps WINDOW log AS (PARTITION BY alert_id ORDER BY log_pos NULLS FIRST)
)
SELECT * EXCLUDE (op) FROM ended WHERE op <> 'd'
"""

_CHANGED_COLUMNS = format_each(
    "IF(row_before.{0} IS DISTINCT FROM row_after.{0}, '{0}', NULL)",
    STORED_ALERT_SCHEMA.names,
)
UPDATE_CAUSES = f"""
WITH updates AS (
    SELECT DISTINCT log_pos, alert_id, list_sort(list_distinct([{_CHANGED_COLUMNS}])) AS changed
    FROM alert_binlog WHERE op = 'u' AND row_before IS NOT NULL AND row_after IS NOT NULL
)
SELECT column_name, count(log_pos) AS update_count,
       count(*) FILTER (len(changed) = 1) AS sole_count, count(DISTINCT alert_id) AS alert_count
FROM unnest({STORED_ALERT_SCHEMA.names}) AS columns(column_name)
LEFT JOIN updates ON list_contains(changed, column_name) GROUP BY column_name
"""

_BEFORE_IMAGE_MISMATCH = format_each(
    "row_before.{0} IS DISTINCT FROM state.{0}", STORED_ALERT_SCHEMA.names, " OR "
)
CONTINUITY_PROBLEMS = f"""
WITH steps AS (
    SELECT *, lag(log_pos) OVER log AS previous_pos,
           coalesce(lag(op) OVER log <> 'd', dumped IS NOT NULL) AS present,
           IF(previous_pos IS NULL, dumped, lag(row_after) OVER log) AS state
    FROM {POST_SNAPSHOT_ENTRIES}
    LEFT JOIN (SELECT alert_id, {ALERT_ROW} AS dumped FROM alert_snapshot) USING (alert_id)
    WINDOW log AS (PARTITION BY alert_id ORDER BY log_pos)
)
SELECT log_pos, alert_id, op,
       CASE WHEN op = 'c' AND present THEN 'row_exists'
            WHEN op <> 'c' AND NOT present THEN 'row_missing'
            WHEN op <> 'c' AND ({_BEFORE_IMAGE_MISMATCH}) THEN 'image_differs' END AS problem, previous_pos
FROM steps WHERE problem IS NOT NULL
"""
