"""Apply deduplication decisions to the original document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import broadcast_if_small
from botsieve.sources.folders import store


def row_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or reused.

    Rows with the same id and text get the same key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_duplicate_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions_df``, which has a ``row_key`` per row.

    Rows with the same id and text are deduplicated to one. Only keys with rows to drop are joined,
    so the texts are not shuffled as long as those keys are few enough to broadcast.
    """
    keys_df = decisions_df.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    dupe_keys_df = store(
        keys_df.filter("NOT kept OR rows > 1").drop("rows"), "losing-rows"
    )
    key = unique_column_name(docs_df, "row_key")
    keyed_df = docs_df.withColumn(key, row_key())

    def filter_by_keys(filter_df: DataFrame, how: str) -> DataFrame:
        return keyed_df.join(
            broadcast_if_small(filter_df.select(F.col("row_key").alias(key))), key, how
        )

    deduped_df = filter_by_keys(dupe_keys_df, "left_anti")
    repeated_keys_df = dupe_keys_df.filter("kept")
    if not repeated_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            filter_by_keys(repeated_keys_df, "left_semi").dropDuplicates([key])
        )
    return deduped_df.drop(key)
