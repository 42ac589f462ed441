"""Data quality checks on captured log lines, for corruption that the parser does not report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.positional import field_layout
from botsieve.operators.parsing import EVENT_COLUMNS, with_columns_evaluated_once


def layout_drift(lines: DataFrame) -> DataFrame:
    """List each file's field layouts, to expose schema drift that the positional parser ignores."""
    return (
        with_columns_evaluated_once(lines, layout=field_layout("value"))
        .filter("layout != ''")
        .groupBy("file_name", "layout")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .withColumn("is_standard", F.col("layout") == ",".join(EVENT_COLUMNS))
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Check that each file is a single array, with enclosing brackets and comma-separated lines."""
    value = F.col("value")
    lacks_comma = (~value.endswith(",")).cast("bigint")
    return (
        lines.groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.min_by(value.startswith("["), "line_no").alias("opens"),
            F.max_by(value.endswith("]"), "line_no").alias("closes"),
            (F.sum(lacks_comma) - F.max_by(lacks_comma, "line_no")).alias(
                "unseparated"
            ),
            F.count_if(value == "").alias("empty_lines"),
        )
        .withColumn("intact", F.expr("opens AND closes AND unseparated = 0"))
    )


def reconcile_with_topic(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the log lines that were lost or duplicated on delivery to the topic.

    Both sides are counted in one aggregation on the raw bytes, so a very frequent line is
    pre-aggregated before the shuffle instead of causing a many-to-many join.
    """
    logged = lines.selectExpr("CAST(value AS BINARY) AS payload", "true AS in_log")
    delivered = (
        records.filter("payload IS NOT NULL")
        .select("partition_id", "record_offset", "payload")
        .distinct()
        .selectExpr("payload", "false AS in_log")
    )
    return (
        logged.unionByName(delivered)
        .groupBy("payload")
        .agg(
            F.count_if("in_log").alias("logged"),
            F.count_if(~F.col("in_log")).alias("delivered"),
        )
        .filter("logged > 0 AND logged != delivered")
        .selectExpr(
            "CAST(payload AS STRING) AS value",
            "logged",
            "delivered",
            "if(delivered < logged, 'lost', 'doubled') AS status",
        )
    )
