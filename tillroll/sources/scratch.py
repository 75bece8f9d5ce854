"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so they outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    with releasing_shuffles(df.sparkSession):
        # A DataFrame captures the shuffle cleanup setting at creation, so create a new one here.
        return df.select("*").checkpoint()


def checkpoint_preserving_partitioning(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but preserve partitioning and ordering so later joins skip the shuffle and sort."""
    # An adaptive (AQE) plan does not report its output partitioning.
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(df)


def as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to enable column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as a result is written, instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()
