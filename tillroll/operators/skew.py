"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive execution cannot split the right side of a left join, nor a join that directly follows an
aggregation on its key. Most joins here are one or the other, so hot keys are salted explicitly.
"""

import math
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sizes import (
    estimate_input_bytes,
    input_file_count,
    is_parquet_scan,
)

# Maps each hot key to the number of salt buckets that its rows are distributed across.
SaltCounts = Mapping[Any, int]

# Hot key detection is skipped for inputs below this size, since a single task processes them quickly.
SMALL_INPUT_BYTES = 8 << 20
# A key is hot if its join has this many rows and would fill half of an average shuffle partition by itself.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000
PROBE_FRACTION = 0.002

# Salts are hashed to partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 16
_ROW_GROUP_BYTES = 128 << 20
_LEFT_LANE = "_left_lane"
_RIGHT_LANE = "_right_lane"
_MATCHED_COL = "_matched"


class _Split(NamedTuple):
    """Salting plan for one side of a join. ``is_clumped`` is true if one partition holds most of a hot key's rows."""

    lanes: SaltCounts
    is_clumped: bool = False

    def without_null(self) -> "_Split":
        return self._replace(
            lanes={
                value: count for value, count in self.lanes.items() if value is not None
            }
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is known to be below ``SMALL_INPUT_BYTES``."""
    return estimate_input_bytes(df) < SMALL_INPUT_BYTES


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input whose few files would leave most cores idle. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_input_bytes(df) < cores // 2 * _ROW_GROUP_BYTES
        and input_file_count(df) <= cores // 2
    )
    return df.repartition(cores) if needs_repartition else df


def find_hot_keys(df: DataFrame, key: str) -> SaltCounts:
    """Return up to ``MAX_HOT_KEYS`` keys that have too many rows for one task, with the salt count for each.

    Hot keys are estimated from a sample, which only affects how work is distributed: a missed key is still
    joined in full. Sampling a join executes that join, so sample its input tables where possible.
    """
    return _probe(key, df)[0].lanes


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: SaltCounts | None = None,
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to ``lookup``, which has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` when the hot keys are
    already known, or can be found in a source that is cheaper to scan than ``facts``.
    """
    return _salted_join(
        facts,
        lookup,
        key,
        how,
        _probe(key, facts)[0] if hot is None else _Split(hot),
        _Split({}),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join whose key may be skewed on either side or on both (many-to-many).

    Both sides grow with the data, so neither is broadcast, regardless of its compressed file size.
    Pass ``left_keys`` to sample it instead of ``left`` when it has the same keys and is cheaper to scan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot split both sides of a {how} join")
    salt_plans = _probe(key, left if left_keys is None else left_keys, right)
    return _salted_join(left.hint("merge"), right, key, how, *salt_plans)


def _probe(key: str, *sides: DataFrame) -> list[_Split]:
    """Plan salting for one or two join sides, estimating a key's output as the product of its rows on each."""
    if all(map(is_small, sides)):
        return [_Split({}) for _ in sides]
    first, *others = (
        side.select(key)
        .sample(PROBE_FRACTION, seed=0)
        .select(key, F.lit(side_idx), F.spark_partition_id())
        for side_idx, side in enumerate(sides)
    )
    grouped = (
        (first.union(*others) if others else first)
        .toDF("key", "side", "part")
        .groupBy("key", "side", "part")
    )
    sample_counts = [
        F.when(F.col("side") == side_idx, F.col("count")).otherwise(0)
        for side_idx in range(len(sides))
    ]
    # Don't extrapolate from a key's first sampled row, which only proves that the key exists.
    row_estimates = [
        F.greatest(F.sum(count) - 1, F.lit(0)) / PROBE_FRACTION + 1
        for count in sample_counts
    ]
    stats = (
        grouped.count()
        .rollup("key")
        .agg(
            F.grouping("key").alias("is_total"),
            F.when(F.grouping("key") == 0, math.prod(row_estimates))
            .otherwise(sum(row_estimates))
            .alias("work"),
            F.array(*row_estimates).alias("rows"),
            F.array(
                *(2 * F.max(count) > F.sum(count) for count in sample_counts)
            ).alias("clumped"),
        )
    )
    hot_keys = stats.filter(f"is_total = 1 OR work >= {HOT_KEY_ROWS}").orderBy(
        F.desc("is_total"), F.desc("work"), "key"
    )
    total, *hot_keys = hot_keys.take(MAX_HOT_KEYS + 1) or [None]
    if not hot_keys:
        return [_Split({}) for _ in sides]

    total_work = total.work + sum(row.work - sum(row.rows) for row in hot_keys)
    avg_work = total_work / get_shuffle_partitions(first.sparkSession)
    grids = [
        (row, _salt_grid_shape(row.rows, row.work / avg_work))
        for row in hot_keys
        if row.work >= avg_work / 2
    ]
    return [
        _Split(
            {row.key: grid[side_idx] for row, grid in grids if grid[side_idx] > 1},
            any(row.clumped[side_idx] for row, grid in grids if grid[side_idx] > 1),
        )
        for side_idx in range(len(sides))
    ]


def _salt_grid_shape(sizes: list[float], partitions: float) -> list[int]:
    """Return a key's salt count per side: powers of two proportional to its row counts, to minimize replication."""
    bits = math.ceil(math.log2(_SALTS_PER_PARTITION * partitions))
    left_bits = (
        bits
        if len(sizes) == 1
        else min(max(round((bits + math.log2(sizes[0] / sizes[1])) / 2), 0), bits)
    )
    return (
        [2**left_bits, 2 ** (bits - left_bits)]
        if min(sizes) > 1
        else [2**bits if n > 1 else 1 for n in sizes]
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_plan: _Split,
    right_plan: _Split,
) -> DataFrame:
    """Join on key and salt, salting each hot key's rows and replicating the other side's matches for every salt."""
    # Null keys never match, so they only need salting when the join keeps unmatched rows.
    right, right_plan = right.filter(F.col(key).isNotNull()), right_plan.without_null()
    if how in ("inner", "left_semi"):
        left, left_plan = left.filter(F.col(key).isNotNull()), left_plan.without_null()
    left = _assign_salt(left, key, left_plan, _LEFT_LANE)
    right = _assign_salt(right, key, right_plan, _RIGHT_LANE)
    left = _replicate_per_salt(left, key, right_plan, _RIGHT_LANE)
    right = _replicate_per_salt(right, key, left_plan, _LEFT_LANE)
    salt_cols = [
        salt_col
        for salt_col, plan in ((_LEFT_LANE, left_plan), (_RIGHT_LANE, right_plan))
        if plan.lanes
    ]
    if how != "left" or not right_plan.lanes:
        return left.join(right, [key, *salt_cols], how).drop(*salt_cols)

    # Keys salted on the right always have a match, so an unmatched replica just hit an empty bucket and is dropped.
    joined = left.join(
        right.withColumn(_MATCHED_COL, F.lit(True)), [key, *salt_cols], how
    )
    return joined.filter(
        F.col(_MATCHED_COL) | (_salt_count(key, right_plan.lanes) == 1)
    ).drop(*salt_cols, _MATCHED_COL)


def _assign_salt(df: DataFrame, key: str, plan: _Split, salt_col: str) -> DataFrame:
    """Assign each row of a hot key to one of its salt buckets, and all other rows to bucket 0.

    The salt is derived from the row's position in its Parquet file, which preserves predicate pushdown, or
    otherwise from its partition id. Either way, retried tasks assign the same salts, identical rows are still
    spread across buckets, and no extra column has to be read.
    """
    if not plan.lanes:
        return df
    if is_parquet_scan(df):
        salt_source = F.xxhash64(
            df.metadataColumn("_metadata").file_path,
            df.metadataColumn("_metadata").row_index,
        )
    else:
        salt_source = F.spark_partition_id()
        if plan.is_clumped:
            df = df.repartition(
                max(get_shuffle_partitions(df.sparkSession), _SALTS_PER_PARTITION)
            )
    return df.withColumn(
        salt_col, F.pmod(salt_source, _salt_count(key, plan.lanes)).cast("int")
    )


def _replicate_per_salt(
    df: DataFrame, key: str, plan: _Split, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt that the other side of the join uses for its key."""
    if not plan.lanes:
        return df
    return df.withColumn(
        salt_col,
        F.explode_outer(F.sequence(F.lit(0), _salt_count(key, plan.lanes) - 1)),
    )


def _salt_count(key: str, lanes: SaltCounts) -> Column:
    """Return the salt count for a row's key. Counts are powers of two, so a few set lookups cover all keys."""
    cases = (
        F.when(
            F.col(key).isin(*(value for value in lanes if lanes[value] == count)), count
        )
        for count in sorted(set(lanes.values()))
    )
    return F.coalesce(F.when(F.col(key).isNull(), lanes.get(None)), *cases, F.lit(1))
