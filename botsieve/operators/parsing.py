"""Parse raw payloads and log lines into typed events, and serialize events back to JSON lines.

The parsers pass any other columns through unchanged.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions import json_text, positional
from botsieve.functions.times import checked_timestamp
from botsieve.shipping import ship_library

EVENT_COLUMNS = ["unix_time", "category_id", "ip", "type"]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters do not recompute them."""
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def decode_value(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its decoded string ``value``. Invalid UTF-8 bytes become U+FFFD."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return records.withColumn("value", text).drop("payload", "record_key")


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, an array of positional values that is empty for null or malformed lines."""
    return with_columns_evaluated_once(
        lines, fields=F.coalesce(positional.field_values("value"), F.array())
    )


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Drop lines whose ``fields`` array is empty."""
    return parsed.filter("size(fields) > 0")


def to_typed_events(
    parsed: DataFrame, on_bad_number: Literal["drop", "fail"] = "drop"
) -> DataFrame:
    """Replace ``value`` and ``fields`` with the four typed event columns.

    A line whose time or category is not an in-range integer is dropped or fails the job, depending
    on ``on_bad_number``.
    """
    is_valid = F.expr("unix_time IS NOT NULL AND category_id IS NOT NULL")
    if on_bad_number == "fail":
        message = F.concat(
            F.lit("bad number in log line: "), F.array_join("fields", ",")
        )
        is_valid = F.assert_true(is_valid, message).isNull()
    elif on_bad_number != "drop":
        raise ValueError(
            f"on_bad_number must be 'drop' or 'fail', got {on_bad_number!r}"
        )
    typed = with_columns_evaluated_once(parsed, **positional.event_columns("fields"))
    return typed.filter(is_valid).drop("value", "fields")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch or stream of log lines into events, dropping invalid lines."""
    return to_typed_events(drop_malformed(parse_fields(lines)))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse a batch or stream of topic records into events."""
    return parse_lines(decode_value(records))


def parse_records_or_null(records: DataFrame) -> DataFrame:
    """Like :func:`parse_records`, but keep invalid records with null event columns."""
    typed = with_columns_evaluated_once(
        parse_fields(decode_value(records)), **positional.event_columns("fields")
    )
    is_valid = F.expr("unix_time IS NOT NULL AND category_id IS NOT NULL")
    event_cols = {name: F.when(is_valid, F.col(name)) for name in EVENT_COLUMNS}
    return typed.withColumns(event_cols).drop("value", "fields")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines :func:`parse_lines` drops, each with its first failure ``reason``."""
    event_cols = positional.event_columns("fields")
    malformed_reason = F.when(
        positional.has_four_tokens("value"), "bad_field"
    ).otherwise("too_few_fields")
    reason = (
        F.when(F.size("fields") == 0, malformed_reason)
        .when(event_cols["unix_time"].isNull(), "bad_time")
        .when(event_cols["category_id"].isNull(), "bad_category")
    )
    validated = parse_fields(lines).withColumn("reason", reason)
    return validated.filter("reason IS NOT NULL").drop("fields")


def parse_json_events(lines: DataFrame) -> DataFrame:
    """Parse lines as strict JSON, extracting the event fields by name.

    ``parser_result`` records how the positional parser's output compares for the same line:
    ``same``, ``different`` or ``dropped``.
    """
    is_canonical = positional.is_canonical("value")
    canonical_events = parse_lines(lines.filter(is_canonical)).withColumn(
        "parser_result", F.lit("same")
    )
    return canonical_events.unionByName(_compare_parsers(lines.filter(~is_canonical)))


def _compare_parsers(lines: DataFrame) -> DataFrame:
    text, members = F.col("_text"), F.col("_members")
    stripped = with_columns_evaluated_once(
        lines, _text=F.regexp_replace("value", r"\A\[|[,\]]\z", "")
    )
    objects = with_columns_evaluated_once(
        stripped, _members=json_text.read_members(text, EVENT_COLUMNS)
    )
    ship_library(lines.sparkSession)
    validated = with_columns_evaluated_once(
        objects, _read=json_text.is_single_object(text, members)
    )
    # Fall back to the Python parser only for lines that the built-in parser rejects.
    projected_json = json_text.project_members(
        F.expr("if(_read, NULL, _text)"), EVENT_COLUMNS
    )
    fallback = json_text.read_members(projected_json, EVENT_COLUMNS)
    events = with_columns_evaluated_once(
        with_columns_evaluated_once(
            validated, _members=F.when(F.col("_read"), members).otherwise(fallback)
        ),
        unix_time=checked_timestamp(
            json_text.member_of_type(members.unix_time, "BIGINT")
        ),
        category_id=json_text.member_of_type(members.category_id, "BIGINT").try_cast(
            "int"
        ),
        ip=json_text.member_of_type(members.ip, "STRING"),
        type=json_text.member_of_type(members.type, "STRING"),
    )
    events = events.dropna(subset=EVENT_COLUMNS).drop("_text", "_members", "_read")
    positional_cols = positional.event_columns("fields")
    positional_event = F.struct(
        *(positional_cols[name].alias(name) for name in EVENT_COLUMNS)
    )
    result = (
        F.when(positional_event == F.struct(*EVENT_COLUMNS), "same")
        .when(
            positional_cols["unix_time"].isNull()
            | positional_cols["category_id"].isNull(),
            "dropped",
        )
        .otherwise("different")
    )
    return (
        parse_fields(events).withColumn("parser_result", result).drop("value", "fields")
    )


def to_json_lines(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON ``value``, with fields in wire order and time in Unix seconds."""
    line = json_text.json_object(
        {
            "unix_time": F.unix_seconds("unix_time"),
            "category_id": F.col("category_id"),
            "ip": json_text.json_string(F.col("ip")),
            "type": json_text.json_string(F.col("type")),
        }
    )
    return events.select(line.alias("value"))
