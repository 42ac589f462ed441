"""Score IPs from their first events, before a count-based rule could detect them."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from botsieve.functions.times import MIN_TIME_SENTINEL
from botsieve.models import features
from botsieve.models.classifier import Classifier
from botsieve.operators.counting import ARRIVAL_ORDER, countable_events
from botsieve.shipping import ship_library
from botsieve.sources.stored import AppendTable
from botsieve.streaming.base import BatchwiseJob, Trigger

# Pass events to Python as bytes and non-null numbers to avoid pandas type coercion.
_ENCODE_EXPRS = [
    "binary(ip) AS ip",
    f"coalesce(unix_micros(received_at), {MIN_TIME_SENTINEL}) AS received_at",
    "unix_micros(unix_time) AS unix_time",
    f"coalesce(category_id, {MIN_TIME_SENTINEL}) AS category_id",
    "binary(type) AS type",
]
_DECODE_EXPRS = [
    "string(ip) AS ip",
    f"timestamp_micros(nullif(received_at, {MIN_TIME_SENTINEL})) AS received_at",
    "timestamp_micros(unix_time) AS unix_time",
    f"int(nullif(category_id, {MIN_TIME_SENTINEL})) AS category_id",
    "string(type) AS type",
]
_EVENT_ARROW_SCHEMA = pa.schema(
    {
        "ip": pa.binary(),
        "received_at": pa.int64(),
        "unix_time": pa.int64(),
        "category_id": pa.int64(),
        "type": pa.binary(),
    }
)
_ADDRESS_ARROW_SCHEMA = pa.schema({"ip": pa.binary()})


class EarlyScoringJob(BatchwiseJob):
    """Appends one score per IP as soon as its first ``length`` events have arrived.

    ``model`` is the path passed to :func:`botsieve.models.classifier.train_opening_model`. Spark's
    state store buffers an IP's events until it is scored, then keeps only the IP. A Python call
    costs far more than processing one IP's events, so state is grouped into hash ``buckets``, and a
    trigger touches only the buckets it has events for. Allow one bucket per few thousand IPs, and
    do not change the bucket count for the lifetime of a checkpoint.
    """

    cached = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        model: str,
        length: int = 10,
        buckets: int = 4096,
    ):
        schema = "ip STRING, scored_at TIMESTAMP, score DOUBLE"
        super().__init__(spark, AppendTable(spark, output, schema), work)
        self.length = length
        self.buckets = buckets
        self._classifier = Classifier(model, list(features.OPENING_FEATURES))

    def prepare(self, stream: DataFrame) -> DataFrame:
        ship_library(self.spark)
        events = countable_events(stream).selectExpr(*_ENCODE_EXPRS)
        return (
            events.mapInArrow(
                partial(_prefilter_first_events, length=self.length), events.schema
            )
            .withColumn("bucket", F.pmod(F.xxhash64("ip"), self.buckets))
            .groupBy("bucket")
            .applyInPandasWithState(
                partial(_update_first_events_state, self.length),
                outputStructType=events.schema,
                stateStructType="waiting BINARY, scored BINARY",
                outputMode="update",
                timeoutConf="NoTimeout",
            )
        )

    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        first_events = features.opening_events(
            batch_df.selectExpr(*_DECODE_EXPRS), self.length
        )
        scores = self._classifier.score(
            features.opening_features(first_events, self.length)
        )
        self.output.write(
            scores.withColumnRenamed("completed_at", "scored_at"), trigger.id
        )


def _prefilter_first_events(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Keep only the first ``length`` events per IP in each Arrow batch to reduce shuffle size."""
    for batch in batches:
        yield _take_first_events(batch, length)[0]


def _take_first_events(
    events: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each IP's first events, up to ``length``, and a mask of rows whose IP has that many."""
    ip_indices = events["ip"].dictionary_encode().indices
    sort_keys = [(name, "ascending") for name in ("address", *ARRIVAL_ORDER)]
    indexed_events = events.append_column("address", ip_indices)
    order = pc.sort_indices(
        indexed_events, sort_keys, null_placement="at_start"
    ).to_numpy()
    counts = np.bincount(ip_indices.to_numpy())
    within_limit = (
        np.arange(len(events)) - np.repeat(counts.cumsum() - counts, counts) < length
    )
    return (
        events.take(order[within_limit]),
        np.repeat(counts >= length, counts)[within_limit],
    )


def _update_first_events_state(
    length: int, bucket: tuple[int], arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Buffer a bucket's new events and emit each IP's first ``length`` once it has that many."""
    pending, scored_ips = map(
        _deserialize_batch,
        state.getOption or (None, None),
        (_EVENT_ARROW_SCHEMA, _ADDRESS_ARROW_SCHEMA),
    )
    is_complete = np.zeros(len(pending), dtype=bool)
    for pdf in arrived:
        events = pa.record_batch(
            [pdf[name].to_numpy() for name in _EVENT_ARROW_SCHEMA.names],
            schema=_EVENT_ARROW_SCHEMA,
        )
        unscored = events.filter(pc.invert(pc.is_in(events["ip"], scored_ips["ip"])))
        pending, is_complete = _take_first_events(
            pa.concat_batches([pending, unscored]), length
        )
    completed = pending.filter(is_complete)
    pending = pending.filter(~is_complete)
    newly_scored_ips = pa.record_batch(
        [completed["ip"].unique()], schema=_ADDRESS_ARROW_SCHEMA
    )
    scored_ips = pa.concat_batches([scored_ips, newly_scored_ips])
    state.update(
        (pending.serialize().to_pybytes(), scored_ips.serialize().to_pybytes())
    )
    if len(completed):
        yield completed.to_pandas(use_threads=False)


def _deserialize_batch(saved: bytes | None, schema: pa.Schema) -> pa.RecordBatch:
    if saved is None:
        return pa.RecordBatch.from_pylist([], schema)
    return pa.ipc.read_record_batch(pa.py_buffer(saved), schema)
