"""Keyed table definitions and row validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from galeworks import schemas
from galeworks.schemas import DOUBLE, LONG, STRING, only, record


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    Attributes:
        name: The table's name in a folder or database.
        schema: The columns exposed to readers.
        keys: The non-null primary key columns. A table without a primary key is append-only.
        limits: The maximum length in characters, by string column.
        stamped: A column that the database populates with the row's initial insert time.
        arranged_by: A timestamp or numeric column that increases as data arrives, letting lookups
            skip old files. For a timestamp, files are partitioned by its UTC date.
        bookkeeping: Internal columns, visible only to the job that maintains the table.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    stamped: str | None = None
    arranged_by: str | None = None
    bookkeeping: StructType = field(default_factory=StructType)

    def validate(
        self, df: DataFrame, column_mapping: Mapping[str, str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into valid and rejected rows, adding a ``reasons`` array to the latter.

        ``column_mapping`` maps the table's column names to those of ``df`` where they differ.
        """
        column_mapping = column_mapping or {}
        violations = {}
        for key in self.keys:
            column = column_mapping.get(key, key)
            violations[f"{column}_null"] = f"{column} IS NULL"
        for table_column, max_length in self.limits.items():
            column = column_mapping.get(table_column, table_column)
            violations[f"{column}_too_long"] = (
                f"(char_length({column}) > {max_length}) IS TRUE"
            )
        is_invalid = expr(" OR ".join(violations.values()))
        reasons_sql = ", ".join(
            f"IF({condition}, '{reason}', NULL)"
            for reason, condition in violations.items()
        )
        reasons_col = expr(f"array_compact(array({reasons_sql}))")
        return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
            "reasons", reasons_col
        )


# The sums and counts used to compute a window's averages, and the stream that aggregated them.
WINDOW_TOTALS_SCHEMA = record(
    **{f"sum_{measure}": DOUBLE for measure in schemas.AVG_COLUMN_BY_MEASURE},
    **{f"count_{measure}": LONG for measure in schemas.AVG_COLUMN_BY_MEASURE},
    gathered_by=STRING,
)

# Downstream consumers depend on this table name, although the default window is one day.
AVERAGES_SPEC = TableSpec(
    name="weather_avg_per_minute",
    schema=schemas.WINDOW_AVERAGE_SCHEMA,
    keys=("window_start", "city"),
    limits={"city": 100},
    arranged_by="window_start",
    bookkeeping=record(WINDOW_TOTALS_SCHEMA, row_count=LONG),
)

# Each alert stores the arrival position of its latest write and the arrival time of its first.
# Both are null for the table's initial rows, so those rows sort before every write.
ALERTS_SPEC = TableSpec(
    name="weather_active_alerts",
    schema=schemas.STORED_ALERT_SCHEMA,
    keys=("alert_id",),
    limits={
        "alert_id": 255,
        "event": 100,
        "city": 50,
        "severity": 50,
        "urgency": 50,
        "certainty": 50,
        "response": 50,
    },
    stamped="insert_time",
    bookkeeping=record(
        only(schemas.MESSAGE_SCHEMA, schemas.ARRIVAL_ORDER),
        first_arrival=schemas.TIMESTAMP,
    ),
)
