"""Publish purchase lines as monthly partitions, ``<path>/month=yyyy-MM``, that any Parquet reader can open."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import UNKNOWN_MONTH, month_label_sql
from tillroll.sources import files

_PUBLISHED_READ_SCHEMA = "source string, source_key string, item string, timestamp timestamp_ntz, month string"


def publish_months(lines: DataFrame, path: str, only: str | None = None) -> None:
    """Overwrite the month partitions present in ``lines``, or just the month ``only``, leaving the others untouched.

    Partitions are staged next to the table, in ``<path>.history``, and swapped in once all are written. Replaced
    partitions are kept there for your retention job. An interrupted publish is safe to rerun.
    """
    spark, path = lines.sparkSession, path.rstrip("/")
    history_dir = f"{path}.history/{uuid.uuid4().hex}"
    with_month = lines.withColumn("month", F.expr(month_label_sql("timestamp")))
    if only is not None:
        with_month = with_month.filter(F.col("month") == only)
    # Rebalancing keeps the file count low while letting several tasks write a skewed month.
    with_month.hint("rebalance", "month").write.partitionBy("month").parquet(
        f"{history_dir}/new"
    )
    staged_months = list_published_months(spark, f"{history_dir}/new")
    for month in staged_months if only is None else [only]:
        if files.exists(spark, f"{path}/month={month}"):
            files.move(
                spark, f"{path}/month={month}", f"{history_dir}/replaced/month={month}"
            )
        if month in staged_months:
            files.move(
                spark, f"{history_dir}/new/month={month}", f"{path}/month={month}"
            )


def list_published_months(spark: SparkSession, path: str) -> list[str]:
    """List the months that have a partition, in sorted order."""
    return [
        name.removeprefix("month=")
        for name in files.list_entry_names(spark, path)
        if name.startswith("month=")
    ]


def get_latest_month(spark: SparkSession, path: str) -> str | None:
    """Return the latest month that has a partition, ignoring ``UNKNOWN_MONTH``."""
    return max(set(list_published_months(spark, path)) - {UNKNOWN_MONTH}, default=None)


def count_published_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return line counts, receipt counts and the time range of the published data, by month and source."""
    lines = spark.read.schema(_PUBLISHED_READ_SCHEMA).parquet(
        *([path] if list_published_months(spark, path) else [])
    )
    receipts = lines.groupBy("month", "source", "source_key").agg(
        F.count("*").alias("lines"),
        F.count("item").alias("named"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    return receipts.groupBy("month", "source").agg(
        F.sum("lines").alias("line_count"),
        F.sum("named").alias("named_count"),
        F.count("source_key").alias("receipt_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
