"""Live detection on processing time, where every trigger is one batch."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsieve.rules import WINDOWED, Rule
from botsieve.sources.replay import Replay
from botsieve.sources.stored import Sink
from botsieve.sources.topic import read_topic_folder
from botsieve.streaming.base import TRIGGER_SECONDS, StreamJob, await_trigger
from botsieve.streaming.detector import TopicDetector


class LiveDetector(TopicDetector):
    """A detector for raw topic records that timestamps and expires entries by processing time.

    A trigger's clock is its start time, rounded up to the next whole second. Spark checkpoints the
    start time, so a retried trigger sees the same timestamp and produces the same flags.
    """

    held_batches = 0
    # Two triggers may start in the same second, but each is still a separate batch.
    in_order = False

    def __init__(
        self,
        spark: SparkSession,
        output: str | Sink,
        work: str,
        rule: Rule = WINDOWED,
        registry: str | None = None,
        mirror: Sink | None = None,
        record_keys: bool = False,
    ):
        rule = replace(rule, batch_seconds=1)
        super().__init__(spark, output, work, rule, registry, mirror, record_keys)

    def events_in(self, stream: DataFrame) -> DataFrame:
        return super().events_in(
            stream.withColumn("received_at", F.current_timestamp())
        )


@contextmanager
def serving(
    stream: DataFrame, *jobs: StreamJob, every_seconds: int | None = TRIGGER_SECONDS
) -> Iterator[list[StreamingQuery]]:
    """Run jobs concurrently on one source and stop them all when the context exits."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(stream, every_seconds))
        yield queries
    finally:
        for query in queries:
            query.stop()


def simulate_live_run(
    replay: Replay,
    base_dir: str,
    *jobs: StreamJob,
    every_seconds: int = TRIGGER_SECONDS,
) -> None:
    """Run new jobs without a broker: subscribe them, then feed one replay delivery per trigger."""
    with replay.opened(f"{base_dir}/topic") as inbox:
        stream = read_topic_folder(
            replay.spark, inbox.folder.path, bookmark=f"{base_dir}/bookmark"
        )
        with serving(stream, *jobs, every_seconds=every_seconds) as queries:
            for trigger_id, _ in enumerate(iter(inbox.deliver_next, False)):
                for query in queries:
                    await_trigger(query, trigger_id)
