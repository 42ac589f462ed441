"""Store token ids as Arrow stream files of fixed-length sequences that trainers can memory-map.

The output directory holds ``shards/*.arrows`` and a Parquet ``manifest`` with each shard's
``file``, ``first_token`` (its offset in the corpus), ``n_tokens`` and ``n_sequences``. Documents
are packed contiguously within a shard, and each row is one sequence:

* ``input_ids``: a fixed-size list of unsigned token ids, 16-bit if the vocabulary allows;
* ``attention_mask``: a fixed-size list of booleans, false for the zero padding in the last row;
* ``doc_ids`` and ``doc_ends``: the documents that end in the row and their exclusive end offsets.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.batches import (
    Batches,
    to_binary_array,
    select_id_and_text,
    map_batches,
    partition_count,
    split_batches,
)
from botsieve.llm.encoding import DocumentEncoder
from botsieve.llm.word_memo import BYTES_PER_CALL
from botsieve.operators.ordered import with_preceding_aggregates
from botsieve.sources.folders import Folder, ManagedFolder, ScratchSpace

_TOKENS_PER_BATCH = 2**19
_SHARDS_PER_SEGMENT = 4096

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    shards: int | None = None,
    documents_per_shard: int = 250_000,
) -> None:
    """Tokenize the documents and write them to a new directory in ``doc_id`` order.

    Documents are range-partitioned by id into about ``shards`` partitions, by default derived from
    ``documents_per_shard``, and each task streams its partition to one file. Every task attempt
    uses a unique file name and the manifest lists only committed attempts, so partial output from
    a lost executor is never read.

    Each document ends with ``eos_token_id``; a null or empty text yields only that token. Null ids
    sort first, ties are broken by text, and duplicate rows are preserved. PyArrow must be able to
    open ``path`` on executors.
    """
    spark = documents.sparkSession
    shards_dir = ManagedFolder(spark, path).child("shards")
    shards_dir.create()
    shards_url = shards_dir.url
    encoder_resource = DocumentEncoder.per_worker(tokenizer_path, eos_token_id)

    def write_shard(batches: Batches) -> Iterator[list]:
        batches = split_batches(batches, BYTES_PER_CALL)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = encoder_resource.get()
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.arrows"
        fs, directory = FileSystem.from_uri(shards_url)
        with fs.open_output_stream(f"{directory}/{file_name}") as file:
            writer = _ShardWriter(file, encoder.dtype, sequence_length)
            for batch in chain([first_batch], batches):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
            writer.close()
        yield [
            [shard_id],
            [file_name],
            [writer.n_tokens],
            [-(-writer.n_tokens // sequence_length)],
        ]

    partitioned_df = select_id_and_text(documents).repartitionByRange(
        shards or partition_count(documents, documents_per_shard), "doc_id"
    )
    with ScratchSpace(spark) as scratch:
        manifest_df = with_preceding_aggregates(
            scratch.keep(
                map_batches(
                    partitioned_df.sortWithinPartitions("doc_id", "text"),
                    write_shard,
                    _SHARD_SCHEMA,
                )
            ),
            keys=[],
            segments=[F.floor(F.col("shard") / _SHARDS_PER_SEGMENT)],
            order=["shard"],
            sums={"first_token": "n_tokens"},
        )
        manifest_df.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as ``doc_id, start, n_tokens, token_ids``.

    ``start`` is the document's token offset in the corpus, and ``token_ids`` holds its ids as
    little-endian unsigned 32-bit integers. Each shard is read by a separate task.
    """
    manifest_df = spark.read.parquet(f"{path}/manifest")
    shards_url = Folder(spark, f"{path}/shards").url

    def read_shards(batches: Batches) -> Iterator[list]:
        fs, directory = FileSystem.from_uri(shards_url)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(f"{directory}/{shard['file']}") as file:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(file), shard["first_token"]
                )

    shards_df = manifest_df.repartitionByRange(max(1, manifest_df.count()), "shard")
    return map_batches(shards_df, read_shards, _DOCUMENT_SCHEMA)


class MappedShard:
    """Provides zero-copy random access to the sequences of a memory-mapped local shard."""

    def __init__(self, file: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(file)))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into the file."""
        batch_index, row_index = divmod(
            range(self._length)[index], len(self._batches[0])
        )
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


class _ShardWriter:
    """Packs documents into fixed-size record batches. Only the last batch may be smaller."""

    def __init__(self, file: pa.NativeFile, dtype: type, length: int):
        self.n_tokens = 0
        self._length = length
        self._batch_tokens = max(1, _TOKENS_PER_BATCH // length) * length
        self._ids = np.empty(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(file, self._schema)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.n_tokens += len(token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, token_ids])
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()

    def _write(self, n_tokens: int) -> None:
        padded_ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(padded_ids) + 1, self._length), "right"
        )
        list_offsets = pa.array(doc_offsets, pa.int32())
        n_completed = doc_offsets[-1]
        end_positions = pa.array(
            (self._ends[:n_completed] - 1) % self._length + 1, pa.int32()
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(padded_ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded_ids)) < n_tokens, self._length
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_completed]),
            pa.ListArray.from_arrays(list_offsets, end_positions),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids = self._ids[n_tokens:]
        self._doc_ids, self._ends = (
            self._doc_ids[n_completed:],
            self._ends[n_completed:] - n_tokens,
        )


def _reassemble_documents(batches: Batches, start: int) -> Iterator[list]:
    """Reassemble a shard's documents, each of which may span any number of batches."""
    pending_ids = np.empty(0, "<u4")
    for batch in batches:
        sequences = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        unpadded_ids = (
            sequences.flatten().filter(batch["attention_mask"].flatten()).to_numpy()
        )
        row_starts = (
            pc.list_parent_indices(doc_ends).to_numpy() * sequences.type.list_size
        )
        offsets = np.append(
            0, len(pending_ids) + row_starts + doc_ends.flatten().to_numpy()
        )
        token_ids = np.concatenate([pending_ids, unpadded_ids], dtype="<u4")
        doc_ids = batch["doc_ids"].flatten()
        yield [
            doc_ids,
            start + offsets[:-1],
            np.diff(offsets),
            to_binary_array(token_ids, offsets),
        ]
        start = start + offsets[-1]
        pending_ids = token_ids[offsets[-1] :]
