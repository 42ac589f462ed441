"""Exact deduplication against a persistent digest index, using only built-in Spark functions."""

import hashlib
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.batches import partition_count, sanitised_text
from botsieve.llm.survivors import row_key
from botsieve.operators.joins import lookup_join
from botsieve.sources.folders import Folder, ScratchSpace, store


class DigestIndex:
    """Maps the SHA-256 ``digest`` of every ingested text to its canonical document, ``keep_id``.

    The Parquet files under ``path`` are bucketed and sorted by digest, so a load can be merged
    without shuffling the index. ``buckets`` defaults to the session's shuffle partition count and
    is fixed when the index is created. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        index_dir = Folder(spark, path)
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        [self.buckets] = index_dir.numbered("buckets") or [requested_buckets]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )
        data_dir = index_dir.child(f"buckets={self.buckets}")
        data_dir.create()
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(data_dir.uri.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {{location}}""",
            location=data_dir.uri,
        )

    @classmethod
    def sized_for(
        cls, documents: DataFrame, path: str, per_bucket: int = 4_000_000
    ) -> Self:
        """Create an index with at least one bucket for every ``per_bucket`` documents."""
        return cls(documents.sparkSession, path, partition_count(documents, per_bucket))

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, entries_df: DataFrame) -> DataFrame:
        """Return the entries whose digest is not yet indexed. Expects one row per digest."""
        bucketed_df = entries_df.repartition(self.buckets, "digest")
        return bucketed_df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, digests_df: DataFrame) -> None:
        """Append each new digest with its largest ``doc_id``. Failed loads are safe to retry."""
        entries_df = digests_df.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        # Materialise first, or Spark may join before aggregating and skew on frequent digests.
        with ScratchSpace(self._spark) as scratch:
            self.unseen(scratch.keep(entries_df)).write.insertInto(self._table)


def text_digests(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and the text's ``digest`` after lowercasing ASCII letters."""
    text = F.col("text")
    # For ASCII, lower() does the same as translate() at a fraction of the cost.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    keyed_df = documents.select(
        row_key().alias("row_key"), sanitised_text().alias("text")
    )
    digest = F.unhex(F.sha2(lowercased, 256)).alias("digest")
    return keyed_df.select(F.col("row_key.id").alias("doc_id"), "row_key", digest)


def deduplicate(documents: DataFrame, index: DigestIndex, loads: int = 1) -> DataFrame:
    """Add the documents to ``index`` and map each row to the canonical document for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, row_key``. An already indexed text
    keeps its canonical document. A new text uses its largest ID, which is null only if all its IDs
    are null. ``group_size`` counts the text's rows in ``documents``. Null and empty texts are
    treated as equal. Identical rows are each counted and get the same result.

    A large corpus can be ingested in several ``loads`` of descending ID ranges with the same
    result. Each is shuffled and committed separately, so a failure loses only one load.
    """
    digests_df = store(text_digests(documents), "digests")
    for load_df in _split_by_id_descending(digests_df, loads):
        index.add(load_df)
    group_sizes_df = digests_df.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max("doc_id").alias("largest_id")
    )
    bucketed_df = group_sizes_df.repartition(index.buckets, "digest")
    groups_df = bucketed_df.join(index.entries().hint("merge"), "digest")
    # Most documents are unique and already canonical, so only duplicate groups are joined back.
    dups_df = store(
        groups_df.filter("group_size > 1 OR NOT keep_id <=> largest_id"), "copied-texts"
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return lookup_join(digests_df, dups_df.drop("largest_id"), ["digest"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def _split_by_id_descending(digests_df: DataFrame, loads: int) -> list[DataFrame]:
    """Split all rows into descending ID ranges of similar size, with null IDs in the last."""
    if loads == 1:
        return [digests_df]
    quantiles = [load / loads for load in range(1, loads)]
    bounds = (
        digests_df.agg(F.percentile_approx("doc_id", quantiles, 100 * loads)).first()[0]
        or []
    )
    range_idx = sum(
        (F.when(F.col("doc_id") > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )
    return [digests_df.filter(range_idx == load) for load in range(len(bounds), -1, -1)]
