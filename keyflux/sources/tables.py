"""Fixed schemas and readers for the line-feed tables.

Every table is read with a declared schema, so nothing is inferred from the
data and a malformed file fails loudly instead of silently changing types.
Readers return lazy DataFrames: filters and projections applied afterwards
reach the Parquet scan (``PushedFilters`` / pruned ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("feed_id", LongType()),
        StructField("cycle_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("handled_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

FEED_CYCLES_SCHEMA = StructType(
    [
        StructField("cycle_id", LongType()),
        StructField("feed_id", LongType()),
        StructField("opened_at", TimestampType()),
        StructField("closed_at", TimestampType()),
        StructField("declared_lines", IntegerType()),
    ]
)

FEEDS_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("feed_name", StringType()),
        StructField("host", StringType()),
        StructField("port", IntegerType()),
        StructField("records_per_cycle", IntegerType()),
    ]
)

ROUTE_RULES_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("route_key", StringType()),
        StructField("route", StringType()),
        StructField("merge_label", StringType()),
    ]
)

SINK_LINES_SCHEMA = StructType(
    [
        StructField("sink_line_id", LongType()),
        StructField("run_id", LongType()),
        StructField("bucket", StringType()),
        StructField("file_name", StringType()),
        StructField("file_state", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)

HOURLY_TOTALS_SCHEMA = StructType(
    [
        StructField("total_id", LongType()),
        StructField("run_id", LongType()),
        StructField("hour_start", TimestampType()),
        StructField("route_key", StringType()),
        StructField("cnt", LongType()),
        StructField("written_at", TimestampType()),
    ]
)

# Typed outputs of the ingest step.
RECORDS_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("feed_id", LongType()),
        StructField("cycle_id", LongType()),
        StructField("id", IntegerType()),
        StructField("key", StringType()),
        StructField("created_at", TimestampType()),
        StructField("processed_at", TimestampType()),
    ]
)

REJECTS_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("feed_id", LongType()),
        StructField("cycle_id", LongType()),
        StructField("value", StringType()),
        StructField("reason", StringType()),
    ]
)

WINDOW_RESULT_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("key", StringType()),
        StructField("key_chain", StringType()),
        StructField("cnt", LongType()),
        StructField("sink_line", StringType()),
        StructField("bucket", StringType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "feed_lines": FEED_LINES_SCHEMA,
    "feed_cycles": FEED_CYCLES_SCHEMA,
    "feeds": FEEDS_SCHEMA,
    "route_rules": ROUTE_RULES_SCHEMA,
    "sink_lines": SINK_LINES_SCHEMA,
    "hourly_totals": HOURLY_TOTALS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def feed_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_cycles")


def feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feeds")


def route_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "route_rules")


def sink_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sink_lines")


def hourly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hourly_totals")
