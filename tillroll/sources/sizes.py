"""Inspect a DataFrame's input sources and estimate their size without running a job."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

# Checkpointed rows take about this many times the space of the same rows in Parquet.
_CHECKPOINT_SIZE_FACTOR = 4


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total size in bytes of a DataFrame's input files and checkpoints.

    Returns infinity if the size of any input is unknown, as it is for a micro-batch. Spark's own estimate for
    the whole plan is unsuitable because it multiplies the sizes of joined tables.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_source_bytes(df.sparkSession, sources.apply(index))
        for index in range(sources.size())
    )


def input_file_count(df: DataFrame) -> int:
    """Return the number of files that a DataFrame reads, without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether a DataFrame only projects and filters Parquet files, so each row maps to a file position."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.metadataOutput().isEmpty():
        return False
    while plan.nodeName() in ("Project", "Filter", "ResolvedHint"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _estimate_source_bytes(spark: SparkSession, source: JavaObject) -> float:
    node_name = source.nodeName()
    if node_name in ("LogicalRelation", "LocalRelation", "Range"):
        return float(source.computeStats().sizeInBytes())
    if (
        node_name == "LogicalRDD"
        and (checkpoint_dir := source.rdd().getCheckpointFile()).isDefined()
    ):
        return files.total_bytes(spark, checkpoint_dir.get()) / _CHECKPOINT_SIZE_FACTOR
    return math.inf
