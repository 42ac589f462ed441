"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash over the last few line hashes selects boundary lines, and each chunk spans one
boundary through the next. Within a duplicated passage, boundaries fall on the same lines regardless
of its position. See Muthitacharoen, Chen and Mazieres, "A Low-bandwidth Network File System",
SOSP 2001. Boundaries can miss a passage or its ends, so the shortest passages starting and ending
at each line are also emitted as chunks.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from botsieve.llm.batches import map_texts, sanitised_text
from botsieve.llm.survivors import row_key
from botsieve.operators.joins import broadcast_if_small, lookup_join
from botsieve.sources.folders import ScratchSpace, store

# A Mersenne prime and an arbitrary base for the rolling polynomial hash.
_MODULUS = 2**61 - 1
_BASE = 1_000_003

_CHUNKS = pa.list_(
    pa.struct({"start": pa.int32(), "stop": pa.int32(), "hash": pa.int64()})
)


@dataclass(frozen=True)
class Chunker:
    """Splits text into overlapping, content-defined chunks of lines.

    The rolling hash covers ``window_lines`` lines. A line becomes a boundary with probability
    ``len(line) / spacing_bytes``, so a chunk holds many short lines or a few long ones. The first
    and last lines are always boundaries, and one is forced at ``max_lines``. Adjacent chunks share
    their boundary line, so a duplicated passage is covered from its first boundary to its last,
    regardless of the surrounding text.

    A passage is a run of one or more lines with more than ``passage_words`` words. The shortest
    passages starting and ending at each line are also chunks, with no line limit. This covers every
    passage in full, wherever the boundaries fall.

    Blank lines are excluded from the rolling hash and line counts. Chunk hashes are truncated to
    ``hash_bits`` bits and used to find candidate duplicates.
    """

    window_lines: int = 2
    spacing_bytes: int = 128
    max_lines: int = 32
    passage_words: int = 50
    hash_bits: int = 63

    def chunks(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, hash)`` for each chunk, ordered by ``stop``.

        Offsets are in bytes and exclude the trailing newline.
        """
        data = text.encode()
        end = len(data.rstrip())
        chunk_start = count = total_words = 0
        # (offset, preceding word count) of each line that does not yet start a full passage.
        pending: deque[tuple[int, int]] = deque()
        passage_start = None
        for start, line, rolling_hash in self._rolled_lines(data):
            stop, count = start + len(line), count + 1
            n_words = len(line.split(maxsplit=self.passage_words))
            pending.append((start, total_words))
            total_words += n_words
            starts = set()
            while pending and total_words - pending[0][1] > self.passage_words:
                passage_start, _ = pending.popleft()
                starts.add(passage_start)
            if passage_start is not None:
                starts.add(passage_start)
            is_cut = rolling_hash % self.spacing_bytes < len(line)
            if (
                is_cut
                or n_words > self.passage_words
                or count in (1, self.max_lines)
                or stop >= end
            ):
                if count > 1:
                    starts.add(chunk_start)
                chunk_start, count = start, 1
            for offset in sorted(starts):
                yield offset, stop, self._hash(data[offset:stop])

    def _rolled_lines(self, data: bytes) -> Iterator[tuple[int, bytes, int]]:
        """Yield ``(offset, line, rolling_hash)`` for each non-blank line."""
        power = pow(_BASE, self.window_lines, _MODULUS)
        window = deque([0] * self.window_lines)
        hash_value = offset = 0
        for line in data.split(b"\n"):
            if line.strip():
                window.append(xxh3_64_intdigest(line))
                hash_value = (
                    hash_value * _BASE + window[-1] - window.popleft() * power
                ) % _MODULUS
                yield offset, line, hash_value
            offset += len(line) + 1

    def _hash(self, chunk: bytes) -> int:
        return xxh3_64_intdigest(chunk) >> (64 - self.hash_bits)


def remove_repeated_chunks(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove duplicate chunks, returning ``doc_id, text, removed_chunks, removed_bytes`` per row.

    Among byte-identical chunks, the first by ID and position is kept and the rest are removed with
    their newline. Hashes only select candidates, so collisions never remove text, and every line is
    kept at least once. A single repeated short line is not removed. Null and fully duplicated texts
    become empty strings. Null IDs sort first. Rows with the same ID and text are treated as one
    document and get the same result. ``removed_chunks`` counts overlapping chunks separately.
    """
    texts = documents.select(row_key().alias("row_key"), sanitised_text().alias("text"))
    chunks = map_texts(
        texts, lambda batch: [[*chunker.chunks(text)] for text in batch], _CHUNKS
    )
    contents = texts.select("row_key", F.col("text").cast("binary").alias("data"))
    with ScratchSpace(documents.sparkSession) as scratch:
        hashes = scratch.keep(texts.select("row_key", F.inline(chunks)))
        dup_hashes = scratch.keep(
            hashes.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = scratch.keep(
            _spans_by_row(lookup_join(hashes, dup_hashes, ["hash"], "left_semi"))
        )
        spans = candidates.select("row_key", F.inline("spans"))
        dup_spans = spans.join(
            _first_occurrences(contents, candidates), spans.columns, "left_anti"
        )
        removals = store(_spans_by_row(dup_spans), "repeated-chunks")
    joined = contents.join(broadcast_if_small(removals), "row_key", "left")
    cleaned_text = F.nvl2("spans", _lines_outside_spans(), F.col("data").cast("string"))
    return joined.withColumn("text", cleaned_text).select(
        F.col("row_key.id").alias("doc_id"),
        "text",
        F.coalesce(F.array_size("spans"), F.lit(0))
        .cast("long")
        .alias("removed_chunks"),
        (F.octet_length("data") - F.octet_length("text"))
        .cast("long")
        .alias("removed_bytes"),
    )


def _spans_by_row(chunks: DataFrame) -> DataFrame:
    spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
    return chunks.groupBy("row_key").agg(spans.alias("spans"))


def _data_between(start: Column, stop: Column) -> Column:
    return F.col("data").substr(start + 1, stop - start)


def _first_occurrences(contents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first occurrence of each candidate chunk, comparing exact bytes.

    With partial aggregation, a task shuffles each distinct chunk once, however frequent it is.
    """
    joined = contents.join(broadcast_if_small(candidates), "row_key")
    chunks = F.transform(
        "spans",
        lambda span: span.withField("bytes", _data_between(span.start, span.stop)),
    )
    groups = joined.select("row_key", F.inline(chunks)).groupBy("bytes")
    return groups.agg(
        F.min(F.struct("row_key", "start", "stop")).alias("first")
    ).select("first.*")


def _lines_outside_spans() -> Column:
    """Return the lines of ``data`` outside the sorted ``spans``, which may overlap or be nested.

    Sorting the end offsets independently removes nesting while covering the same bytes.
    """
    starts = F.array_prepend(
        F.sort_array(F.transform("spans", lambda span: span.stop + 1)), 0
    )
    stops = F.array_append(
        F.transform("spans", lambda span: span.start - 1), F.length("data")
    )
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.when(
            start <= stop, _data_between(start, stop).cast("string")
        ),
    )
    return F.array_join(gaps, "\n")
