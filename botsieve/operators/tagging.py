"""Tag events with ``is_bot``. Each operator returns one row per event, with a non-null flag."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to
from botsieve.operators.detection import get_listed_seconds
from botsieve.operators.joins import lookup_join, sparse_lookup_join
from botsieve.rules import WINDOWED, Rule
from botsieve.session import materialize

TAGGED_COLUMNS = ["ip", "category_id", "unix_time", "type", "is_bot"]

_PAGE_SHIFT = 9
_PAGE_BITS = 2**_PAGE_SHIFT


class ClockSpan(NamedTuple):
    """The first and last ``clock`` values of a range of batches."""

    first: int
    last: int

    @property
    def is_one_batch(self) -> bool:
        """Whether the span is a single batch with no intermediate states, as in every live trigger."""
        return self.first == self.last


def get_clock_span(df: DataFrame) -> ClockSpan | None:
    """Return the range of ``clock`` values in ``df``, or ``None`` if it is empty."""
    first, last = df.agg(F.min("clock"), F.max("clock")).collect()[0]
    return None if first is None else ClockSpan(first, last)


def with_listed_flag(
    df: DataFrame, registry: DataFrame, name: str = "is_bot"
) -> DataFrame:
    """Flag whether each row's IP is in the registry, ignoring entry age and timestamps."""
    listed_ips = registry.select("ip", F.lit(True).alias(name))
    return lookup_join(df, listed_ips, ["ip"]).withColumn(name, F.col(name).isNotNull())


def tag_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Flag the events whose IP is in the registry."""
    return with_listed_flag(events, registry).select(*TAGGED_COLUMNS)


def with_listed_flag_at_clock(
    df: DataFrame, bitmap: DataFrame, rule: Rule = WINDOWED, name: str = "is_bot"
) -> DataFrame:
    """Flag whether each row's IP is listed at its ``clock``, using :func:`build_listing_bitmap` output."""
    bit_index = f"CAST((clock DIV {rule.batch_seconds}) & {_PAGE_BITS - 1} AS INT)"
    is_listed = F.expr(
        f"getbit(words[shiftright({bit_index}, 6)], {bit_index} & 63) <=> 1"
    )
    joined = lookup_join(
        df.withColumn("page", _bitmap_page(rule)), bitmap, ["ip", "page"]
    )
    return joined.select(*df.columns, is_listed.alias(name))


def _bitmap_page(rule: Rule) -> Column:
    return F.expr(f"shiftright(clock DIV {rule.batch_seconds}, {_PAGE_SHIFT})")


def build_listing_bitmap(
    periods: DataFrame, rule: Rule = WINDOWED, needed_by: DataFrame | None = None
) -> DataFrame:
    """Encode ``(ip, listed_from, listed_until)`` periods as a paged bitmap with one bit per batch.

    This turns a range join into an equi-join with one small row per key, so lookup cost does not
    depend on how often an IP is listed and unlisted. For long periods, pass the rows to be tagged
    as ``needed_by`` to build only the pages they reference.
    """

    def build_word(start: int) -> Column:
        start_mask = f"shiftleft(-1L, CAST(greatest(first - {start}, 0) AS INT))"
        end_mask = (
            f"shiftrightunsigned(-1L, CAST(greatest({start + 63} - last, 0) AS INT))"
        )
        overlaps = f"first <= {start + 63} AND last >= {start}"
        return F.expr(f"bit_or(if({overlaps}, {start_mask} & {end_mask}, 0))")

    first_batch = F.ceil(F.col("listed_from") / rule.batch_seconds)
    last_batch = F.floor(F.col("listed_until") / rule.batch_seconds)
    pages = F.sequence(
        F.shiftright(first_batch, _PAGE_SHIFT), F.shiftright(last_batch, _PAGE_SHIFT)
    )
    page_start = F.col("page") * _PAGE_BITS
    paged = periods.withColumn("page", F.explode(pages))
    if needed_by is not None:
        required_pages = needed_by.select(
            "ip", _bitmap_page(rule).alias("page")
        ).distinct()
        paged = paged.join(required_pages, ["ip", "page"], "left_semi")
    return (
        paged.withColumns(
            {"first": first_batch - page_start, "last": last_batch - page_start}
        )
        .groupBy("ip", "page")
        .agg(F.array(*map(build_word, range(0, _PAGE_BITS, 64))).alias("words"))
    )


def detections_to_listing_periods(
    detections: DataFrame, rule: Rule = WINDOWED
) -> DataFrame:
    """Convert ``(ip, clock)`` detections to listing periods, which may overlap."""
    return (
        detections.groupBy("ip", floor_to("clock", rule.ttl_seconds).alias("piece"))
        .agg(
            F.min("clock").alias("listed_from"),
            (F.max("clock") + rule.ttl_seconds).alias("listed_until"),
        )
        .drop("piece")
    )


def tag_by_event_time(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Flag whether each event's IP was listed as of the event time.

    The result is independent of arrival order. ``detected_at`` is the time of the detection that
    caused the flag.

    Once a window's count violates the rule, every later event in it is a detection, and all earlier
    events share the detection ``carried`` over from a previous window. The lookup table therefore
    needs only one row per IP and window.
    """
    is_detection = F.col("detected_at") == F.col("second")
    listed_windows = (
        get_listed_seconds(events, rule)
        .groupBy("ip", floor_to("second", rule.window_seconds).alias("window"))
        .agg(
            F.min(F.when(is_detection, F.col("second"))).alias("offends_from"),
            F.max(F.when(~is_detection, F.col("detected_at"))).alias("carried"),
        )
    )
    event_second = F.unix_seconds("unix_time")
    prior_detection = F.col("carried")
    detected_at = F.coalesce(
        F.when(event_second >= F.col("offends_from"), event_second),
        F.when(event_second - prior_detection <= rule.ttl_seconds, prior_detection),
    )
    windowed_events = events.withColumn(
        "window", floor_to(event_second, rule.window_seconds)
    )
    return (
        sparse_lookup_join(
            windowed_events, materialize(listed_windows), ["ip", "window"]
        )
        .withColumn("detected_at", F.timestamp_seconds(detected_at))
        .withColumn("is_bot", F.col("detected_at").isNotNull())
        .select(*TAGGED_COLUMNS, "detected_at")
    )
