import json
import random

import pytest
from pyspark.errors import SparkRuntimeException

from botsieve import schemas
from botsieve.operators import parsing
from botsieve.plans import logs, topic
from tests import brute_force
from tests.traffic import (
    EDGE_CASE_LINES,
    assert_rows,
    frame,
    log_line,
    odd_events,
    odd_tables,
    collect_rows,
)

LINE = '{"unix_time": 1000, "category_id": 9, "ip": "10.0.0.1", "type": "click"}'
EVENT = (1000, 9, "10.0.0.1", "click")


@pytest.fixture(scope="module")
def damaged_lines() -> list[str]:
    """Generate fuzzed input by inserting, replacing or removing a few characters in valid lines."""
    rng = random.Random(0)
    lines = set(EDGE_CASE_LINES)
    while len(lines) < 6000:
        line = rng.choice([LINE, f"[{LINE},", f"{LINE}]"])
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(line) + 1)
            insertion = rng.choice(
                [*'[]{}",: \t\\-+.0e9ué\x0c\x85', "", "", "null", '"x": 1, ']
            )
            line = line[:pos] + insertion + line[pos + rng.randrange(2) :]
        lines.add(line)
    return sorted(lines)


def numbered(spark, lines):
    return frame(spark, enumerate(lines), "n BIGINT, value STRING")


def test_parser_ignores_framing_field_names_and_extra_fields(spark):
    lines = [LINE, f"[{LINE},", f"{LINE}]", LINE[:-1] + ', "x": 1}']
    lines.append("a:1000,b:9,c:10.0.0.1,d:click:")
    assert_rows(parsing.parse_lines(numbered(spark, lines)).drop("n"), [EVENT] * 5)


def test_values_are_parsed_by_position_as_text(spark):
    line = '{"category_id": 9, "unix_time": 1000, "ip": null, "type": "ad click"}'
    assert_rows(
        parsing.parse_lines(numbered(spark, [line])), [(0, 9, 1000, "null", "adclick")]
    )


def test_malformed_and_null_lines_are_dropped(spark):
    lines = [None, "", "a:1,b:2,c:3", f",{LINE}", LINE.replace("click", "")]
    lines += [LINE.replace("click", "a,b"), LINE.replace("10.0.0.1", "2001:db8::1")]
    assert_rows(
        parsing.drop_malformed(parsing.parse_fields(numbered(spark, lines))), []
    )


def test_invalid_number_is_dropped_or_fails_job(spark):
    parsed_df = parsing.parse_fields(
        numbered(spark, [LINE, LINE.replace("1000", "1000.5")])
    )
    assert_rows(parsing.to_typed_events(parsed_df), [(0, *EVENT)])
    assert_rows(
        parsing.to_typed_events(parsed_df.filter("n = 0"), "fail"), [(0, *EVENT)]
    )
    with pytest.raises(SparkRuntimeException, match="bad number in log line: 1000.5"):
        parsing.to_typed_events(parsed_df, "fail").collect()
    with pytest.raises(ValueError, match="on_bad_number"):
        parsing.to_typed_events(parsed_df, "ignore")


def test_every_line_is_either_parsed_or_rejected(spark, damaged_lines):
    lines_df = numbered(spark, damaged_lines)
    expected = list(enumerate(map(brute_force.read_by_position, damaged_lines)))
    assert_rows(
        parsing.parse_lines(lines_df),
        [(n, *r) for n, r in expected if isinstance(r, tuple)],
    )
    rejects = [(n, r) for n, r in expected if isinstance(r, str)]
    assert_rows(parsing.find_rejected_lines(lines_df).drop("value"), rejects)
    assert len({reason for _, reason in rejects}) == 4


def expected_json_rows(keyed_lines):
    for *key, line in keyed_lines:
        if event := brute_force.parse_json_event(line):
            positional_result = brute_force.read_by_position(line)
            comparison = "same" if positional_result == event else "different"
            status = "dropped" if isinstance(positional_result, str) else comparison
            yield (*key, *event, status)


def test_json_parsing_is_as_strict_as_python_json(spark, damaged_lines):
    expected = list(expected_json_rows(enumerate(damaged_lines)))
    assert {row[-1] for row in expected} == {"same", "different", "dropped"}
    assert_rows(parsing.parse_json_events(numbered(spark, damaged_lines)), expected)


def test_json_ingest_handles_edge_case_logs(spark, odd_dir):
    assert_rows(
        logs.log_json_ingest(spark, odd_dir),
        expected_json_rows(odd_tables()["log_lines"]),
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic cases: an invalid byte, truncated sequences, an overlong encoding and a surrogate.
    invalid_sequences = [
        b"\xff",
        b"a\xe2\x82b",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
    ]
    records = [
        (0, 0, 0, None, LINE.encode().replace(b"click", seq))
        for seq in invalid_sequences
    ]
    events_df = parsing.parse_records(frame(spark, records, schemas.TOPIC_RECORD))
    assert_rows(
        events_df.select("type"),
        [(seq.decode(errors="replace"),) for seq in invalid_sequences],
    )


def test_decoding_keeps_every_record(spark, odd_dir):
    expected = [
        (*metadata, None if payload is None else payload.decode(errors="replace"))
        for *metadata, _, payload in odd_tables()["topic_records"]
    ]
    assert_rows(topic.decode_value(spark, odd_dir), expected)


def test_exported_lines_match_python_json(spark, odd_dir):
    assert_rows(
        logs.log_export_job(spark, odd_dir), [(log_line(e),) for e in odd_events()]
    )


def test_export_preserves_unicode_characters(spark):
    code_points = [
        *range(0x300),
        0x2028,
        0xD7FF,
        0xE000,
        0xFEFF,
        0xFFFF,
        0x10000,
        0x10FFFF,
    ]
    text = "".join(map(chr, code_points))
    [(line,)] = collect_rows(
        parsing.to_json_lines(frame(spark, [(-1.5, 1, "$1", text)], schemas.EVENT))
    )
    assert line == json.dumps(
        {"unix_time": -2, "category_id": 1, "ip": "$1", "type": text}
    )


def test_valid_events_round_trip_through_json_lines(spark):
    events = [
        (second, second % 7, f"10.0.0.{second % 5}", "view")
        for second in range(-20, 20)
    ]
    lines_df = parsing.to_json_lines(frame(spark, events, schemas.EVENT))
    assert_rows(parsing.parse_lines(lines_df), events)
