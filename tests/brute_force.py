"""Brute-force reference implementations of the rules, processing one line or batch at a time."""

import json
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from botsieve import Expiry, Rule
from tests.traffic import Event

_VALID_SECONDS = range(-62135596800, 253402300800)
_VALID_CATEGORIES = range(-(2**31), 2**31)


def read_by_position(line: str) -> tuple | str:
    """Parse a line by field position, returning the event or the rejection reason."""
    stripped = "".join(character for character in line if character not in '[]{}" ')
    tokens = [token.rstrip(":").split(":") for token in stripped.rstrip(",").split(",")]
    if len(tokens) < 4:
        return "too_few_fields"
    if {len(parts) for parts in tokens} != {2}:
        return "bad_field"
    unix_time, category, ip, event_type = (value for _, value in tokens[:4])
    checks = (
        ("bad_time", unix_time, _VALID_SECONDS),
        ("bad_category", category, _VALID_CATEGORIES),
    )
    for reason, text, valid_range in checks:
        if not re.fullmatch("[+-]?[0-9]+", text) or int(text) not in valid_range:
            return reason
    return int(unix_time), int(category), ip, event_type


def parse_json_event(line: str) -> tuple | None:
    """Parse a line with Python's JSON parser, returning the event or None if it is invalid."""
    text = line.removeprefix("[")
    try:
        record = json.loads(
            text[:-1] if text.endswith((",", "]")) else text, parse_constant=int
        )
        event = tuple(record[name] for name in Event._fields[1:])
    except (ValueError, KeyError, TypeError):
        return None
    has_valid_types = [type(value) for value in event] == [int, int, str, str]
    return (
        event
        if has_valid_types
        and event[0] in _VALID_SECONDS
        and event[1] in _VALID_CATEGORIES
        else None
    )


def filter_countable(events: Iterable[Event]) -> list[Event]:
    return [
        event
        for event in events
        if event.ip is not None and event.unix_time is not None
    ]


def window_counts(events: Iterable[Event]) -> Counter:
    return Counter(
        (event.ip, event.unix_time // 10 * 10) for event in filter_countable(events)
    )


def max_requests_per_ip(events: Iterable[Event]) -> dict[str, int]:
    max_counts = defaultdict(int)
    for (ip, _), count in window_counts(events).items():
        max_counts[ip] = max(max_counts[ip], count)
    return dict(max_counts)


class DetectionResult(NamedTuple):
    tagged: list[tuple]
    registry: list[tuple]
    journal: list[tuple]


def detect(
    events: Iterable[Event],
    entries: Iterable[tuple],
    rule: Rule,
    changes: Iterable[tuple] = (),
) -> DetectionResult:
    """Simulate the detector one batch at a time. The last field of a change is its arrival time."""
    batches = defaultdict(list)
    for event in filter_countable(events):
        batches[
            int(event.received_at // rule.batch_seconds + 1) * rule.batch_seconds
        ].append(event)
    registry = {ip: (requests, added_at) for ip, requests, added_at in entries}
    pending = deque(sorted(changes, key=lambda change: (change[-1], change[0])))
    counts = Counter()
    watermark = float("-inf")
    tagged = []
    journal = []
    for clock, batch in sorted(batches.items()):
        previous_registry, causes, max_counts = dict(registry), {}, Counter()
        while pending and pending[0][-1] < clock:
            _, changed_at, operation, ip, requests, _ = pending.popleft()
            if ip is not None and operation == "put":
                registry[ip], causes[ip] = (requests, int(changed_at // 1)), operation
            elif operation == "del" and registry.pop(ip, None):
                causes[ip] = operation
        for event in batch:
            window_end = (
                event.unix_time // rule.window_seconds + 1
            ) * rule.window_seconds
            if window_end > watermark:
                counts[event.ip, window_end] += 1
                max_counts[event.ip] = max(
                    max_counts[event.ip], counts[event.ip, window_end]
                )
        for ip, count in max_counts.items():
            if count >= rule.threshold + rule.strict:
                registry[ip], causes[ip] = (count, clock), "detected"
        expiry_candidates = (
            set(registry)
            if rule.expiry == Expiry.SWEEP
            else {event.ip for event in batch}
        )
        for ip in expiry_candidates & set(registry):
            if clock - registry[ip][1] > rule.ttl_seconds:
                del registry[ip]
                causes[ip] = "expired"
        tagged += [
            (e.ip, e.category_id, e.unix_time, e.type, e.ip in registry) for e in batch
        ]
        changed_ips = (
            ip for ip in causes if registry.get(ip) != previous_registry.get(ip)
        )
        journal += [
            (clock, ip, causes[ip], *registry.get(ip, (None, None)))
            for ip in changed_ips
        ]
        if rule.lateness_seconds is not None:
            watermark = max(
                watermark, *(e.unix_time - rule.lateness_seconds for e in batch)
            )
    return DetectionResult(
        tagged, [(ip, *entry) for ip, entry in registry.items()], journal
    )


def area_under_curve(
    bot_scores: Sequence[float], human_scores: Sequence[float]
) -> float:
    u_statistic = sum(
        (bot > human) + (bot == human) / 2
        for bot in bot_scores
        for human in human_scores
    )
    return u_statistic / (len(bot_scores) * len(human_scores))
