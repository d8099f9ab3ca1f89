"""SQL fragments shared by the `*_sql` modules.

Those modules define reference queries for the jobs' default arguments, in plain DuckDB SQL over views named after the
source tables. They favour clarity over speed, and the tests compare each job's output against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from presswatch.schemas import (
    BARRELS,
    CHILLER_FIELDS,
    POLL_FEATURES,
    POLL_FIELDS,
    READINGS,
    SENSORS,
    SHOT_KEY,
)

AS_OF = "TIMESTAMPTZ '2024-07-15 18:00:00+00'"
SHOT_KEY_SQL = ", ".join(SHOT_KEY)


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render `template` per column and join the results. `{c}` is the column name and `{i}` its 1-based index."""
    return separator.join(
        template.replace("{c}", c).replace("{i}", str(i))
        for i, c in enumerate(columns, start=1)
    )


def parse_double(expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or returns null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def time(expr: str) -> str:
    """Build an expression that parses a timestamp in the exact format `YYYY-MM-DD HH:MM:SS`, or returns null."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed}::TIMESTAMPTZ END"


def in_last_days(column: str, days: int, lower_bound_op: str = ">") -> str:
    """Build a predicate that checks whether `column` falls within the `days` days before `AS_OF`."""
    return f"{column} {lower_bound_op} {AS_OF} - INTERVAL {days} DAY AND {column} < {AS_OF}"


def qualify_first_row(partition_by: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row of each window partition."""
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def recent_shots(days: int) -> str:
    """Build a subquery for deduplicated shots from the `days` days before `AS_OF`."""
    return f"(SELECT * FROM {SHOTS} WHERE {in_last_days('shot_time', days)} {qualify_first_row(SHOT_KEY_SQL, 'row_id')})"


def with_runs(relation: str, machine_key: str) -> str:
    """Build a subquery that sessionises shots into production runs, adding `run_no`, `run_start` and `run_size`."""
    machine_window = f"(PARTITION BY {machine_key} ORDER BY shot_time)"
    run_window = f"(PARTITION BY {machine_key}, run_no)"
    return f"""(
    SELECT *, min(shot_time) OVER {run_window} AS run_start, count(*) OVER {run_window} AS run_size
    FROM (SELECT *, count(*) FILTER (WHERE pause > 900000000) OVER {machine_window} AS run_no
          FROM (SELECT *, epoch_us(shot_time) - epoch_us(lag(shot_time) OVER {machine_window}) AS pause
                FROM {relation} WHERE shot_time IS NOT NULL)))"""


def z_score(column: str, partition_by: str) -> str:
    """Build an expression for a column's z-score within each partition. Constant partitions yield 0."""
    over = f"OVER (PARTITION BY {partition_by})"
    return (
        f"CASE WHEN min({column}) {over} = max({column}) {over} THEN {column} * 0 "
        f"ELSE ({column} - avg({column}) {over}) / stddev_pop({column}) {over} END"
    )


_FINITE_OR_NULL = "CASE WHEN isfinite({c}) THEN {c} END AS {c}"
_PIVOT_FIELD = "max(field_value) FILTER (WHERE field_name = '{c}') AS {c}"

ALL_ROWS = (
    f"(SELECT * REPLACE ({format_columns(_FINITE_OR_NULL, READINGS)}) FROM raw_shots)"
)
SHOTS = f"(SELECT * FROM {ALL_ROWS} WHERE idx IS DISTINCT FROM 'idx')"

POINTS = f"""(SELECT * FROM press_points WHERE measurement = 'press_cycle'
    {qualify_first_row("factory, point_time, field_name", "point_id DESC")})"""
POLLS = f"(SELECT factory, point_time, {format_columns(_PIVOT_FIELD, POLL_FIELDS)} FROM {POINTS} GROUP BY ALL)"
TYPED_POLL = f"{time('idx')} AS shot_time, {format_columns(parse_double('{c}') + ' AS {c}', POLL_FEATURES)}"
MEASUREMENTS = f"""(
    SELECT factory, shot_time, point_time, {format_columns("{c}", POLL_FEATURES)}
    FROM (SELECT factory, point_time, {TYPED_POLL}
          FROM (SELECT * FROM {POLLS} WHERE {in_last_days("point_time", 50)} AND all_mold_number IS DISTINCT FROM 'NaN'
                {qualify_first_row("factory, idx", "point_time")}))
    WHERE COLUMNS(*) IS NOT NULL)"""

CHILLERS = f"""(
    SELECT * REPLACE ({format_columns(_FINITE_OR_NULL, CHILLER_FIELDS)})
    FROM (SELECT factory, machine_name, point_time, {format_columns(_PIVOT_FIELD, CHILLER_FIELDS)}
          FROM (SELECT * FROM peripheral_points WHERE measurement = 'chiller'
                {qualify_first_row("factory, machine_name, point_time, field_name", "point_id DESC")})
          GROUP BY ALL))"""

RECORDS = f"""(
    SELECT factory, machine_name, record_key, {time("record_key")} AS record_time,
           {format_columns(parse_double("text_{i}") + " AS {c}", BARRELS)}
    FROM (SELECT *, {format_columns("list_filter(entries, lambda e: e.field_name = '{c}')[1].field_value AS text_{i}", BARRELS)}
          FROM temperature_records {qualify_first_row("factory, machine_name, record_key", "record_id")}))"""

DOCUMENTS = f"""(
    SELECT message_id, factory,
           {format_columns("(doc ->> '{c}') AS {c}", ("idx", "machine_name", "additional_info_1", "additional_info_2"))},
           try_cast(doc ->> 'shot_number' AS BIGINT) AS shot_number,
           CASE json_type(doc -> 'shot_time')
               WHEN 'OBJECT' THEN epoch_ms(try_cast(doc ->> '$.shot_time."$date"' AS BIGINT))::TIMESTAMPTZ
               WHEN 'UBIGINT' THEN to_timestamp((doc ->> 'shot_time')::BIGINT)
               WHEN 'VARCHAR' THEN {time("(doc ->> 'shot_time')")} END AS shot_time,
           {format_columns(parse_double("(doc ->> '{c}')") + " AS {c}", SENSORS)}
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload -> 'fullDocument' END AS doc
          FROM (SELECT DISTINCT message_id, factory,
                       CASE WHEN json_valid(message) THEN message ->> 'payload' END AS payload
                FROM shot_changes))
    WHERE json_type(doc) = 'OBJECT' AND (doc ->> 'idx') IS DISTINCT FROM 'idx')"""

LATEST_MODEL_VERSIONS = f"""(SELECT * FROM model_versions
    {qualify_first_row("factory, model_name", "inserted_time DESC, version_id DESC")})"""
