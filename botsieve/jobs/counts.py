"""An incrementally maintained table of window counts."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.times import HOUR, slot_start
from botsieve.operators.counting import window_counts
from botsieve.rules import WINDOWED, Rule
from botsieve.sources.folded import KeyedTable
from botsieve.sources.folders import Folder, ScratchSpace

_SCHEMA = "window_start TIMESTAMP, ip STRING, requests BIGINT, loads BIGINT, last_load TIMESTAMP"
_KEY = ["window_start", "ip"]
_LOADS_PER_COMPACTION = 8


def split_into_loads(
    events: DataFrame, load_seconds: int = 6 * HOUR
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the start epoch second and events of each non-empty arrival slot, in time order."""
    slots = events.select(slot_start("received_at", load_seconds)).distinct()
    for start in sorted(row[0] for row in slots.collect()):
        lower, upper = (
            F.timestamp_seconds(F.lit(s)) for s in (start, start + load_seconds)
        )
        yield start, events.filter(
            (F.col("received_at") >= lower) & (F.col("received_at") < upper)
        )


class IncrementalCounts:
    """Window counts accumulated across loads, so that late events update earlier windows.

    Each load reads only the affected hourly partitions and writes only the affected windows.
    """

    def __init__(self, spark: SparkSession, path: str, rule: Rule = WINDOWED):
        self._spark = spark
        self._path = path
        partition = slot_start("window_start", HOUR)
        self._table = KeyedTable(
            spark, path, _SCHEMA, _KEY, partition, _LOADS_PER_COMPACTION
        )
        self._rule = rule

    def merge_load(self, start: int, events: DataFrame) -> None:
        """Merge the load starting at epoch second ``start``, skipping it if already merged.

        New loads must be merged in chronological order.
        """
        commit_marker = Folder(self._spark, f"{self._path}/loads/{start}")
        if commit_marker.exists():
            return
        latest = self._table.newest()
        if latest is not None and start < latest:
            raise ValueError(
                f"load {start} is older than load {latest}, which is already merged"
            )
        with ScratchSpace(self._spark) as scratch:
            counts = scratch.keep(window_counts(events, self._rule))
            existing = self._table.look_up(counts.select(*_KEY), before=start)
            merged = (
                counts.join(
                    existing.selectExpr(*_KEY, "requests AS old", "loads"), _KEY, "left"
                )
                .withColumn("requests", F.expr("requests + coalesce(old, 0)"))
                .withColumn("loads", F.expr("coalesce(loads, 0) + 1"))
                .withColumn("last_load", F.timestamp_seconds(F.lit(start)))
            )
            self._table.merge(merged, start)
        commit_marker.create()

    def read(self) -> DataFrame:
        return self._table.read()
