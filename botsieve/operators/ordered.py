"""Skew-resistant window operations that avoid sorting all of a key's rows in one task.

A plain window function sends all rows of a key to a single task, which fails when one IP or one
topic partition holds a third of the data. These operators split the sort order into segments.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.times import HOUR
from botsieve.operators.joins import lookup_join
from botsieve.session import materialize, get_shuffle_partitions

_SEGMENT_SECONDS = 12 * HOUR
_COPIES_PER_CHUNK = 10_000
_RANK_SEGMENTS_PER_LOG_UNIT = 4096


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    segments: Sequence[Column],
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, excluding the current row.

    ``segments`` split the sort order into ranges, from coarse to fine. They must be non-decreasing
    in ``order``, and neither they nor the keys may be null. Each segment is sorted independently,
    and only one summary row per segment is propagated to later segments. With no preceding rows, a
    sum is 0 and a maximum is null. To get the previous row, take the maximum of a struct that
    starts with the order columns. With multiple segment levels, the finest summaries are
    materialized eagerly so that the coarser levels do not each recompute ``rows``.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    segment_cols = {
        f"_segment{depth}": segment for depth, segment in enumerate(segments)
    }
    value_cols = {
        name: F.col(v) if isinstance(v, str) else v
        for name, v in (sums | maxima).items()
    }
    segmented = rows.withColumns(segment_cols | value_cols)
    scanned = _prefix_scan(
        segmented,
        keys,
        list(segment_cols),
        order,
        [*sums],
        [*maxima],
        store=len(segment_cols) > 1,
    )
    return scanned.select(*rows.columns, *value_cols)


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    segment_cols: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str],
    maxima: Sequence[str],
    store: bool = False,
) -> DataFrame:
    """Replace each of the named columns with its sum or maximum over the preceding rows."""
    partition_cols = [*keys, *segment_cols]
    preceding = Window.partitionBy(*partition_cols).orderBy(*order)
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    local_scan = rows.withColumns(
        {name: F.coalesce(F.sum(name).over(preceding), F.lit(0)) for name in sums}
        | {name: F.max(name).over(preceding) for name in maxima}
    )
    if not segment_cols:
        return local_scan
    summaries = rows.groupBy(*partition_cols).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    if store:
        summaries = materialize(summaries)
    prefixes = _prefix_scan(
        summaries, keys, segment_cols[:-1], segment_cols[-1:], sums, maxima
    )
    prefixes = prefixes.withColumnsRenamed(
        {name: f"_carried_{name}" for name in [*sums, *maxima]}
    )
    combined = {name: F.col(name) + F.col(f"_carried_{name}") for name in sums}
    combined |= {name: F.greatest(name, f"_carried_{name}") for name in maxima}
    return (
        local_scan.join(prefixes, partition_cols)
        .withColumns(combined)
        .select(*rows.columns)
    )


def with_rank(rows: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add each row's rank by descending ``score_col``, as in SQL ``RANK``. Scores must be finite.

    The input is scanned several times, so it should be materialized or cheap to compute.
    """
    log_score = F.signum(score_col) * F.log1p(F.abs(score_col))
    score_counts = with_preceding_aggregates(
        rows.groupBy(score_col).count(),
        keys=[],
        segments=[F.floor(-log_score * _RANK_SEGMENTS_PER_LOG_UNIT)],
        order=[F.desc(score_col)],
        sums={"higher": "count"},
    )
    ranks = score_counts.select(score_col, (F.col("higher") + 1).alias(output_col))
    return lookup_join(rows, ranks, [score_col], "inner").select(
        *rows.columns, output_col
    )


def in_time_segments(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    look_back: int = 0,
    look_ahead: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Repartition rows by key and time ``segment``, for window functions with bounded frames.

    Rows near a segment boundary are replicated to the adjacent segment with ``own`` set to false.
    Every row with ``own`` set to true then shares a segment with all rows up to ``look_back``
    seconds before it and ``look_ahead`` seconds after it. ``tasks`` sets the number of partitions,
    which Spark chooses by default.
    """

    def segment_at(offset: int) -> Column:
        return F.floor((F.col(time) + offset) / _SEGMENT_SECONDS)

    segments = F.explode(F.sequence(segment_at(-look_ahead), segment_at(look_back)))
    replicated = rows.withColumn("segment", segments)
    key_cols = [*keys, "segment"]
    partitioned = (
        replicated.repartition(tasks, *key_cols)
        if tasks
        else replicated.repartition(*key_cols)
    )
    return partitioned.withColumn("own", F.col("segment") == segment_at(0))


def with_session_number(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, output_col: str
) -> DataFrame:
    """Sessionize each key's ``(first, last)`` intervals, numbering the sessions from 1.

    A gap longer than ``max_gap`` starts a new session. A key's intervals are sorted in one task,
    so pre-aggregate them to one per ``max_gap`` of time. Their count is then bounded by elapsed
    time, regardless of traffic volume.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.coalesce(F.col("first") - previous_end > max_gap, F.lit(True))
    session_number = F.count_if("_opens").over(window)
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn(output_col, session_number)
        .drop("_opens")
    )


def explode_copies(rows: DataFrame, output_col: str) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from ``before + 1``.

    Rows with a large copy count are split into chunks and repartitioned before being exploded.
    """
    ranges = rows.withColumns(
        {"_from": F.col("before") + 1, "_to": F.col("before") + F.col("copies")}
    )
    needs_chunking = F.col("copies") > _COPIES_PER_CHUNK
    chunks = (
        ranges.filter(needs_chunking)
        .withColumn(
            "_from", F.explode(F.sequence("_from", "_to", F.lit(_COPIES_PER_CHUNK)))
        )
        .withColumn("_to", F.least("_to", F.col("_from") + (_COPIES_PER_CHUNK - 1)))
        .repartition(get_shuffle_partitions(rows), *rows.columns, "_from")
    )
    return (
        ranges.filter(~needs_chunking)
        .unionByName(chunks)
        .withColumn(output_col, F.explode(F.sequence("_from", "_to")))
        .drop("before", "copies", "_from", "_to")
    )
