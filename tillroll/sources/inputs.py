"""Readers for the input tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_SCHEMAS
from tillroll.sources import files

# Default micro-batch size in bytes.
BATCH_BYTES = 256 << 30


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` of input per micro-batch."""
    files.require_paths(spark, f"{data_dir}/{table_name}.parquet")
    # A file stream source requires a directory or a glob; a glob also matches a single-file table.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes or BATCH_BYTES
    )
    return reader.parquet(f"{escaped_dir}/{table_name}[.]parquet")
