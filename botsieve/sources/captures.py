"""Readers for captured tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from botsieve import schemas

TABLE_SCHEMAS = {
    "ad_events": schemas.RECEIVED_EVENT,
    "log_lines": schemas.LOG_LINE,
    "topic_records": schemas.TOPIC_RECORD,
    "offset_commits": schemas.OFFSET_COMMIT,
    "bot_registry": schemas.REGISTRY,
    "registry_changes": schemas.REGISTRY_CHANGE,
    "change_arrivals": schemas.CHANGE_ARRIVAL,
    "registry_hashes": schemas.REGISTRY_HASH,
    "ip_labels": schemas.LABEL,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table with an explicit schema to skip inference from the Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bot_registry")
