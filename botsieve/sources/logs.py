"""Read and write click logs as folders of text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.session import get_shuffle_partitions

_LINES_PER_FILE = 250_000
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_logs(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int = 50_000,
) -> DataFrame:
    """Read every line of every file under ``path`` into the ``value`` column.

    A streaming read picks up new files but not lines appended to a file it has already read, so
    logs must be moved into the folder once they are complete.
    """
    reader = spark.read
    if streaming:
        reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").text(path)


def restore_log_files(
    lines_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write captured ``(file_name, line_no, value)`` rows as text files for :func:`read_logs`.

    Each log gets a subfolder, and long logs are rotated into several so that no single task writes
    a whole one. ``partition_by`` names additional partition columns above the log level.
    """
    # The original name may be too long for a folder, or one that Spark skips when listing files.
    safe_name = F.regexp_replace(
        F.substring("file_name", 1, 100), "[^A-Za-z0-9.-]", "_"
    )
    rotation_index = F.floor(F.col("line_no") / _LINES_PER_FILE)
    # Readers strip a leading byte order mark (BOM), so add a second one to preserve the original.
    is_first_line = (
        F.row_number().over(Window.partitionBy("log").orderBy("line_no")) == 1
    )
    extra_bom = F.when(
        is_first_line & F.col("value").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    partition_cols = [*partition_by, "log"]
    (
        lines_df.withColumn(
            "log", F.concat_ws("-", safe_name, F.crc32("file_name"), rotation_index)
        )
        .repartition(get_shuffle_partitions(lines_df), "log")
        .withColumn("value", F.concat_ws("", extra_bom, "value"))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "value")
        .write.partitionBy(*partition_cols)
        .text(path)
    )
