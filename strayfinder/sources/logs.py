"""Read and validate the two raw logs: the web server access log and the course site page-view log.

The parsers preserve every input line, adding typed fields and a ``reason`` column that is null for valid lines
and otherwise names the failed validation rule. Malformed lines never fail a job or get silently dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    size,
    split,
    when,
)

from strayfinder.functions.numbers import bytes_to_mb
from strayfinder.functions.requests import strip_page_number
from strayfinder.functions.times import parse_iso_date, parse_log_timestamp

# ip ident login [time] "request" status size "referrer" "agent"
_ACCESS_LINE_PATTERN = r'\A[^ ]++ [^ ]++ [^ ]++ \[[\w/: +-]*+\] "[^"]*+" (?:{status}) (?:{size}) "[^"]*+" "[^"]*+"\z'
_STATUS_PATTERN = r"\d{3}|-"
_SIZE_PATTERN = r"\d{1,18}|-"
_ANY_FIELD_PATTERN = r"[^ ]*+"
_ID_PATTERN = r"\A\d{0,18}\z"

ACCESS_EVENT_SCHEMA = (
    "ip STRING, ts TIMESTAMP_NTZ, request_method STRING, status INT, size_mb DOUBLE, destination STRING, "
    "request_agent STRING"
)
PAGE_VIEW_COLUMNS = ("view_date", "endpoint", "user_id", "cohort_id", "source_ip")


def read_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all text files in a directory into a single ``line`` column."""
    return spark.read.schema("line STRING").text(str(log_dir))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Parse each access log ``line`` and add a rejection ``reason``. Maps ``-`` to null and converts times to UTC."""
    line = col("line")

    def matches_format(status_pattern: str, size_pattern: str) -> Column:
        return line.rlike(
            _ACCESS_LINE_PATTERN.format(status=status_pattern, size=size_pattern)
        )

    # Only the first three fields can contain embedded quotes, so index the quote-delimited tokens from the end.
    split_df = _with_pushdown_barrier(
        lines,
        "_pieces",
        when(matches_format(_STATUS_PATTERN, _SIZE_PATTERN), split(line, '"')),
    )
    raw_timestamp = F.expr(
        "'[' || rtrim(substring_index(element_at(_pieces, -7), '[', -1))"
    )
    timestamped_df = _with_pushdown_barrier(
        _with_pushdown_barrier(split_df, "_time", raw_timestamp),
        "ts",
        parse_log_timestamp("_time"),
    )
    field_exprs = {
        "ip": "nullif(substring_index(line, ' ', 1), '-')",
        "request_method": "nullif(element_at(_pieces, -6), '-')",
        "status": "int(nullif(substring_index(trim(element_at(_pieces, -5)), ' ', 1), '-'))",
        "size_bytes": "bigint(nullif(substring_index(trim(element_at(_pieces, -5)), ' ', -1), '-'))",
        "destination": "nullif(element_at(_pieces, -4), '-')",
        "request_agent": "nullif(element_at(_pieces, -2), '-')",
    }
    rejection_reason = (
        when(isnotnull("_pieces"), "time is not a real time with a valid offset")
        .when(line == "", "empty line")
        .when(
            matches_format(_STATUS_PATTERN, _ANY_FIELD_PATTERN),
            "size is not 1 to 18 digits",
        )
        .when(
            matches_format(_ANY_FIELD_PATTERN, _ANY_FIELD_PATTERN),
            "status is not three digits",
        )
        .otherwise("fields do not follow the layout")
    )
    parsed_df = timestamped_df.withColumns(
        {name: F.expr(sql) for name, sql in field_exprs.items()}
    )
    return parsed_df.withColumn("reason", when(isnull("ts"), rejection_reason)).drop(
        "_pieces", "_time"
    )


def clean_access_events(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return valid lines as events, with page numbers stripped from requests and sizes converted to megabytes."""
    return accepted(parsed_df).select(
        *passthrough_cols,
        "ip",
        "ts",
        strip_page_number(col("request_method")).alias("request_method"),
        "status",
        bytes_to_mb(col("size_bytes")).alias("size_mb"),
        "destination",
        "request_agent",
    )


def parse_page_view_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``date time endpoint user_id cohort_id source_ip`` line and add a rejection ``reason``.

    Each individual space or tab is a delimiter. Empty fields become null, and the time of day is dropped.
    """
    split_df = _with_pushdown_barrier(
        lines, "_fields", split(replace("line", lit("\t"), lit(" ")), " ")
    )
    dated_df = _with_pushdown_barrier(
        split_df, "view_date", parse_iso_date(get("_fields", 0))
    )
    rejection_reason = (
        when(col("line") == "", "empty line")
        .when(size("_fields") != 6, "not exactly six fields")
        .when(isnull("view_date"), "date is not a real yyyy-MM-dd date")
        .when(~get("_fields", 3).rlike(_ID_PATTERN), "user id is not 1 to 18 digits")
        .when(~get("_fields", 4).rlike(_ID_PATTERN), "cohort id is not 1 to 18 digits")
    )
    return dated_df.withColumns(
        {
            "endpoint": _get_field(2),
            "user_id": _get_field(3).try_cast("bigint"),
            "cohort_id": _get_field(4).try_cast("bigint"),
            "source_ip": _get_field(5),
            "reason": rejection_reason,
        }
    ).drop("_fields")


def clean_page_views(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines as page-view records."""
    return accepted(parsed_df).select(*PAGE_VIEW_COLUMNS)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter("reason IS NULL").drop("reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with their raw text, rejection reason and ``line_id``, if present."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *[name for name in ("line_id", "line", "reason") if name in parsed_df.columns]
    )


def _get_field(index: int) -> Column:
    return F.expr(f"nullif(get(_fields, {index}), '')")


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that predicate pushdown cannot duplicate its evaluation."""
    return df.withColumn(name, explode_outer(array(expr)))
