"""Small test datasets and helpers. All traffic, including malformed lines, is synthetic.

Timestamps are epoch seconds, both in rows passed to Spark and in rows collected from it.
"""

import json
import random
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from botsieve.sources.captures import TABLE_SCHEMAS
from botsieve.sources.replay import read_parquet_stream

# Midnight UTC, so nearby rows cross every kind of window, hour and segment boundary.
T0 = 1741651200

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


class Event(NamedTuple):
    received_at: float
    unix_time: int | None
    category_id: int | None
    ip: str | None
    type: str | None


def burst(
    ip: str | None,
    count: int,
    offset: int,
    arrives: float | None = None,
    category: int | None = 1,
    kind: str | None = "click",
) -> list[Event]:
    """Return ``count`` identical events with an event time ``offset`` seconds after ``T0``.

    ``arrives`` is the arrival time in seconds after ``T0`` and defaults to ``offset``.
    """
    return [
        Event(
            T0 + (offset if arrives is None else arrives),
            T0 + offset,
            category,
            ip,
            kind,
        )
    ] * count


def log_line(event: Event) -> str:
    return json.dumps({name: getattr(event, name) for name in Event._fields[1:]})


def to_topic_records(events: Iterable[Event]) -> list[tuple]:
    """Convert events to topic records with JSON log lines as payloads."""
    return [
        (0, n, e.received_at, None, log_line(e).encode()) for n, e in enumerate(events)
    ]


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    rows, columns = list(rows), {}
    for index, field in enumerate(schema.split(", ")):
        name, sql_type = field.split()
        values = [row[index] for row in rows]
        if sql_type == "TIMESTAMP":
            values = [
                None if value is None else int(value * 1_000_000) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = []
    for column in df.toArrow().columns:
        if pa.types.is_timestamp(column.type):
            micros = column.cast(pa.int64()).to_pylist()
            columns.append(
                [None if value is None else value / 1_000_000 for value in micros]
            )
        else:
            columns.append(column.to_pylist())
    return list(zip(*columns, strict=True))


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual = Counter(collect_rows(df))
    expected = Counter(map(tuple, expected_rows))
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}\nmissing: {expected - actual}"


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all capture tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class ManualStream:
    """A Parquet streaming source that tests append batches to on demand."""

    def __init__(self, spark: SparkSession, base_dir: Path, schema: str):
        self.folder = base_dir / f"inbox-{uuid.uuid4().hex}"
        self.folder.mkdir()
        self.schema = schema
        self.stream = read_parquet_stream(spark, str(self.folder), schema)

    def deliver(self, rows: Iterable[tuple]) -> DataFrame:
        staging_path = self.folder / "_arriving"
        pq.write_table(arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"{uuid.uuid4().hex}.parquet")
        return self.stream


_VALID_LINE = (
    '{"unix_time": 1741651200, "category_id": 7, "ip": "10.0.0.1", "type": "view"}'
)
EDGE_CASE_LINES = [
    _VALID_LINE,
    f"[{_VALID_LINE},",
    f"{_VALID_LINE}]",
    f"[{_VALID_LINE}]",
    f"[[{_VALID_LINE}",
    f"{_VALID_LINE},,",
    f",{_VALID_LINE}",
    f" \t{_VALID_LINE}\t ,",
    _VALID_LINE + _VALID_LINE,
    f"{_VALID_LINE}, {_VALID_LINE},",
    f"{_VALID_LINE} x",
    f"{_VALID_LINE}}}",
    _VALID_LINE[:-1],
    _VALID_LINE[:40],
    _VALID_LINE.replace('"', "'"),
    _VALID_LINE.replace(": ", ":\t"),
    _VALID_LINE.replace("ip", "IP"),
    *(
        _VALID_LINE.replace("1741651200", time)
        for time in ("-1", "+5", "007", "-0", "1.0", "1e3", '"5"')
    ),
    *(
        _VALID_LINE.replace("1741651200", time)
        for time in ("-62135596800", "-62135596801", "9" * 30)
    ),
    *(
        _VALID_LINE.replace("1741651200", time)
        for time in ("253402300799", "253402300800", "")
    ),
    _VALID_LINE.replace("1741651200", "\N{ARABIC-INDIC DIGIT ONE}"),
    *(
        _VALID_LINE.replace(" 7,", f" {n},")
        for n in (2**31 - 1, 2**31, -(2**31), "null", "true", "[7]")
    ),
    *(_VALID_LINE.replace('"10.0.0.1"', ip) for ip in ('"2001:db8::1"', '""', '"a b"')),
    *(_VALID_LINE.replace('"10.0.0.1"', ip) for ip in ("null", "5", "{}")),
    *(
        _VALID_LINE.replace("view", kind)
        for kind in (r"vu\u00e9", r"\ud83d\ude00", r"\u12")
    ),
    *(
        _VALID_LINE.replace("view", kind)
        for kind in ("click:", ":x", "a,b", "}", "é\U0001f600\u2028")
    ),
    *(_VALID_LINE.replace("view", kind) for kind in (r"\"", r"\x", "a\tb")),
    *(
        f'{_VALID_LINE[:-1]}, "x": {extra}}}'
        for extra in ("1", '{"y": 1}', "NaN", "01", '"\t"')
    ),
    *(
        _VALID_LINE[:-1] + suffix
        for suffix in (', "ip": "b"}', ', "ip": null}', ",}", ', "x"}')
    ),
    '{"unix_time": "x", ' + _VALID_LINE[1:],
    _VALID_LINE[:-1] + ', "x": 1' * 5000 + "}",
    _VALID_LINE.replace("view", "v" * 50_000),
    *(
        f'{_VALID_LINE[:-1]}, "x": {oversized}}}'
        for oversized in ("7" * 1200, "1e999", "[" * 1100 + "]" * 1100)
    ),
    *(
        f'{_VALID_LINE[:-1]}, "x": {"[" * 1100}{malformed}{"]" * 1100}}}'
        for malformed in ("1,", "[", "{]", "[]1")
    ),
    f'{_VALID_LINE[:-1]}, "{"n" * 60_000}": 1}}',
    '{"ip": {"a":1,"a":2}, "unix_time": 1, "category_id": 5, "ip": "b", "type": "c"}',
    r'{"ip": {"a":"]","a":2}, "unix_time": 1, "category_id": 5, "ip": "\"[", "type": "\u00e9"}',
    '{"category_id": 7, "unix_time": 5, "ip": "10.0.0.1", "type": "view"}',
    "t:5,c:7,i:10.0.0.1,k:view",
    ":5,:7,:10.0.0.1,:view,,",
    "a:1,,,b:2",
    "a:1,b:2,c:3,,,",
    "WARN queue full",
    "",
    "[",
    "[]",
    "null",
]

_EDGE_CASE_IPS = [
    "",
    " 10.1.0.1",
    "010.1.0.1",
    "10.1.0.256",
    "2001:db8::1",
    "\uffee",
    "\U0001f600",
]
EDGE_CASE_TYPES = [
    "",
    "CLICK",
    " view",
    'a"b\\c/',
    "\b\f\n\r\t\x00\x1f\x7f",
    "é\uffee",
    "\U0001f600",
]


@cache
def odd_events() -> list[Event]:
    """Generate random bursts around ``T0`` with counts near the threshold, plus boundary cases."""
    rng = random.Random(1)
    ips = [
        f"10.{net}.0.{host}" for net in (1, 2) for host in (1, 2, 10)
    ] + _EDGE_CASE_IPS
    events = []
    for _ in range(260):
        ip = rng.choice(ips)
        start = rng.randrange(-2000, 2000)
        delay = rng.choice([0, 0, 0, 0, 3, 18, 28, 90, 700])
        for _ in range(rng.choice([1, 1, 2, 5, 12, 19, 20, 21, 30])):
            event_time = T0 + start + rng.randrange(4)
            kind = rng.choice(["click"] * 12 + ["view"] * 6 + EDGE_CASE_TYPES + [None])
            arrival_time = event_time + delay + rng.randrange(28) / 4
            events.append(
                Event(arrival_time, event_time, rng.choice([*range(9), None]), ip, kind)
            )
    # Events in the first batch are never late, even with pre-1970 timestamps.
    # The same event time is late in subsequent batches.
    events += burst("reset", 21, -T0 - 3, arrives=-2500) + burst(
        "reset", 2, -T0 - 3, arrives=-50
    )
    events += burst("reset", 1, -T0 + 4, arrives=-2499) + burst(
        "ahead", 1, 1500, arrives=1200
    )
    events += burst(None, 25, 0) + [Event(T0 + 9000, None, 1, "10.1.0.1", "click")] * 25
    events += burst("straddler", 19, -1) + burst("straddler", 19, 0)
    for gap in (595, 600, 601, 605):
        events += burst(f"back-{gap}", 21, -300) + burst(f"back-{gap}", 21, gap - 300)
        events += burst(f"seen-{gap}", 21, -300) + burst(f"seen-{gap}", 1, gap - 300)
        events += burst(f"viewer-{gap}", 1, -300, kind="view")
        events += burst(f"viewer-{gap}", 2, gap - 300)
    for offset in range(-40, 40, 10):
        events += (
            burst("steady", 7, offset)
            + burst("10.3.0.1", 11, offset)
            + burst("10.3.0.2", 9, offset)
        )
    events += burst("steady", 13, 30, arrives=1900)
    for pair in range(4):
        for offset in range(100 * pair, 100 * pair + 30, 10):
            events += burst(f"10.4.0.{pair + 8}", 20, offset) + burst(
                f"10.4.0.{pair + 9}", 20, offset
            )
    events += burst("stamped-ahead", 1, -900) + burst("stamped-ahead", 21, -800)
    events += burst("stamped-ahead", 1, 0)
    events += burst("on-the-edge", 1, -1) + burst("on-the-edge", 1, 0)
    rng.shuffle(events)
    return events


@cache
def odd_registry() -> list[tuple]:
    consecutive_ip_entries = [
        (f"10.9.{n // 256}.{n % 256}", n, T0 - n) for n in range(250, 530)
    ]
    return [
        *consecutive_ip_entries,
        ("0.0.0.0", 20, 0),
        ("255.255.255.255", None, -5),
        ("", None, T0),
        ("10.1.0.1", 99, 1741608000 - 601),
        ("10.3.0.1", 25, 1741608000 - 601),
        ("10.3.0.2", None, 1741608000 - 600),
        ("10.4.0.8", 30, 1741608000 - 700),
        ("2001:db8::1", 21, T0 - 2400),
        ("stamped-ahead", 40, T0 + 10**6),
        ("on-the-edge", None, T0 - 600),
    ]


@cache
def odd_changes() -> list[tuple]:
    rng = random.Random(2)
    ips = ["10.1.0.1"] * 6 + ["10.2.0.1", "", "steady", "10.9.1.0", "never-seen", None]
    changes = [
        (
            change_id,
            T0 + rng.choice([rng.randrange(-8, 8), rng.randrange(-1600, 1600)]) * 2.5,
            rng.choice(["put", "put", "put", "del", "del", "PUT", "touch"]),
            rng.choice(ips),
            rng.choice([None, 1, 50]),
        )
        for change_id in range(300)
    ]
    return changes + rng.sample(changes, 60)


@cache
def odd_arrivals() -> list[tuple]:
    """Generate change arrivals: immediate, on a slot boundary, expired, duplicated or missing."""
    rng = random.Random(6)
    arrivals = [
        (change_id, changed_at + rng.choice([0, 0, 0, 2.5, 30, 597.5, 600, 900]))
        for change_id, changed_at, *_ in odd_changes()
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return [*arrivals, (-1, T0)]


def _edge_case_records(lines: list[str], events: list[Event]) -> list[tuple]:
    rng = random.Random(3)
    malformed = [
        None,
        b"\xff\xfe\x00",
        _VALID_LINE.encode() + b"\r\n",
        _VALID_LINE.encode() + b",\n",
    ]
    payloads = [
        (e.received_at, line.encode()) for e, line in zip(events, lines, strict=True)
    ]
    payloads += [
        (T0 + 2100, payload)
        for payload in [*map(str.encode, EDGE_CASE_LINES), *malformed]
    ]
    offsets, records = [2**32 - 500, 0, 4090], []
    for arrival_time, payload in payloads[20:] + payloads[40:50]:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 60 + [2, 5000, 2**30])
        records.append(
            (
                partition,
                offsets[partition],
                arrival_time,
                rng.choice([None, b"k"]),
                payload,
            )
        )
    return records + rng.sample(records, 50)


def _edge_case_hashes() -> list[tuple]:
    rng = random.Random(4)
    values = [
        "5",
        "5",
        "7",
        "007",
        "9" * 18,
        "9" * 19,
        "",
        " 5",
        "5.0",
        "-5",
        "5\n",
        "x",
    ]
    return [
        (f"{prefix}{ip}", field, rng.choice(values))
        for ip in ["", "a:b", ":", *map(str, range(60))]
        for prefix in ("bots:", "dbots:", "Bots:", "xbots:", "bots")
        for field in ("count", "requests", "added_time", "Added_time")
        if rng.random() < 0.6 and (prefix, ip) != ("bots", ":")
    ]


@cache
def odd_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    events = odd_events()
    lines = [f"{log_line(event)}," for event in events]
    files = {
        "whole.json": [f"[{lines[0]}", *lines[1:-1], f"{lines[-1][:-1]}]"],
        "_odd name=%.json": EDGE_CASE_LINES,
        "single.json": [f"[{_VALID_LINE}]"],
        "blank.json": [""],
    }
    records = _edge_case_records(lines, events)
    commits = [
        (rng.choice(["a", "A", ""]), partition, rng.choice([arrival_time, T0]), offset)
        for partition, offset, arrival_time, _, _ in rng.sample(records, 80)
    ]
    source_ips = sorted({event.ip for event in events} - {None})
    return {
        "ad_events": events,
        "log_lines": [
            (name, 3 * n + 2, line)
            for name, text in files.items()
            for n, line in enumerate(text)
        ],
        "topic_records": records,
        "offset_commits": [
            *commits,
            *commits[:9],
            ("early", 0, 0, 1),
            ("lost", 9, T0, 5),
        ],
        "bot_registry": odd_registry(),
        "registry_changes": odd_changes(),
        "change_arrivals": odd_arrivals(),
        "registry_hashes": _edge_case_hashes(),
        "ip_labels": [
            (ip, rng.choice([True, False, None]), rng.random() < 0.3)
            for ip in [*source_ips, "silent"]
        ],
    }
