"""Utilities for applying Python functions to text in size-bounded Arrow batches."""

import gc
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from botsieve.session import get_shuffle_partitions
from botsieve.shipping import ship_library

Built = TypeVar("Built")
Batches = Iterable[pa.RecordBatch]

# Small enough that intermediate arrays using several bytes per character fit in the CPU cache.
_SLICE_BYTES = 2**18

# By default Spark sends tens of megabytes of text per batch, and both the JVM and Python hold
# several off-heap copies. This limit applies unless the user has configured one.
_BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitised_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    )


def partition_count(df: DataFrame, rows_per_partition: int) -> int:
    """Return the partition count for the target size, at least the shuffle partition count."""
    return max(get_shuffle_partitions(df), math.ceil(df.count() / rows_per_partition))


def text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(batches: Batches, max_bytes: int = _SLICE_BYTES) -> Batches:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], max_bytes)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Iterable],
    dtype: pa.DataType,
    column="text",
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list of texts and returns one value per text."""
    operator = _init_operator(df.sparkSession)

    @F.arrow_udf(from_arrow_type(dtype))
    def apply(texts: pa.Array) -> pa.Array:
        _reset_worker_memory(operator)
        chunks = [
            pa.array(func(texts[rows].to_pylist()), dtype)
            for rows in text_slices(texts)
        ]
        return pa.chunked_array(chunks, dtype).combine_chunks()

    return apply(sanitised_text(column))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields a list of columns per output batch."""
    operator = _init_operator(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        _reset_worker_memory(operator)
        return (pa.record_batch(columns, schema=schema) for columns in func(batches))

    return df.mapInArrow(apply, from_arrow_schema(schema))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets for a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array, split at ``offsets``."""
    bounds = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class WorkerResource(Generic[Built]):
    """An expensive resource, built once per Python worker and reused across a job's tasks."""

    build: Callable[[], Built] = field(compare=False)
    job: uuid.UUID = field(default_factory=uuid.uuid4)

    def get(self) -> Built:
        return _get_or_build(self)


@lru_cache(maxsize=1)
def _get_or_build(recipe: WorkerResource[Built]) -> Built:
    return recipe.build()


@lru_cache(maxsize=1)
def _reset_worker_memory(operator: uuid.UUID) -> None:
    """Release the previous operator's memory. Cached so that it runs once per operator change.

    The system allocator lets Arrow and NumPy reuse each other's memory and return it to the OS.
    """
    _get_or_build.cache_clear()
    gc.collect()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def _init_operator(spark: SparkSession) -> uuid.UUID:
    """Ship the library, set the default Arrow batch size and return a new operator ID.

    The batch size is read at execution time, so it is set for the whole session.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return uuid.uuid4()
