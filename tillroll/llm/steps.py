"""Materialize intermediate results of long jobs in the shared scratch directory so they survive executor loss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.sources.scratch import as_parquet, configured

# Shuffle files are no longer needed once a result is written, so clean them up to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, conf: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, temporarily applying any SQL settings in ``conf``."""
    with configured(df.sparkSession, {**_SHUFFLE_CLEANUP_CONF, **(conf or {})}):
        return as_parquet(df)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` with :func:`stored` and count its rows (matching ``condition``, if given) in one pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized = stored(df.observe(observation, count_expr.alias("rows")))
    return materialized, observation.get["rows"]
