"""Row numbers, running aggregates and top-N rows for groups of any size.

A window function processes a whole group in one task. Here rows are range-partitioned into slices instead,
each slice is processed independently, and one small summary row per slice propagates totals between slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.skew import find_hot_keys, is_small
from tillroll.sources.scratch import as_parquet, checkpoint

Order = Sequence[str | Column]
# Maps each output column name to its aggregate function (``sum``, ``min`` or ``max``) and source column.
Aggregates = Mapping[str, tuple[str, str]]

# Broadcast the offsets for up to this many files; above that, Spark chooses the join strategy.
MAX_BROADCAST_FILES = 1_000_000

_SLICE_COL = "_slice"
_INPUT_PARTITION_COL = "_origin"
# For each kind of running aggregate: how rows are aggregated, and how two partial results are combined.
_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE_FUNCTIONS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "min": F.least,
    "max": F.greatest,
}


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key for ``min_by`` that orders by the given columns, with nulls last."""
    return F.struct(
        *(field for name in columns for field in (F.col(name).isNull(), F.col(name)))
    )


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal from a single SQL expression, regardless of its length."""
    return F.expr(f"array({', '.join(f'{int(value)}L' for value in values)})").cast(
        "array<bigint>"
    )


def top_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark also applies a rank limit of up to 1,000 before the shuffle, so a skewed group shuffles only
    ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def last_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest ``order_by`` values, partially aggregating before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in group_by))
    last_rows = df.groupBy(*group_by).agg(
        F.max_by(values, F.struct(*order_by)).alias("_row")
    )
    return last_rows.select(*group_by, "_row.*").select(*df.columns)


def row_index(
    df: DataFrame, order_by: Order, index_col: str = "basket_id", start: int = 0
) -> DataFrame:
    """Prepend a gap-free row number in the given order. Tied rows get consecutive numbers."""
    ordered = _range_partitioned(df, order_by).sortWithinPartitions(*order_by)
    slices = checkpoint(
        ordered.withColumns(
            {
                _SLICE_COL: F.spark_partition_id(),
                index_col: F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = (
        slices.groupBy(_SLICE_COL).agg(F.count("*"), F.min(index_col)).collect()
    )
    offsets = [0] * (max((slice_id for slice_id, _, _ in slice_stats), default=0) + 1)
    for slice_id, row_count, first_id in sorted(slice_stats):
        offsets[slice_id] = start - first_id
        start += row_count
    return slices.select(
        (F.col(index_col) + long_array(offsets)[F.col(_SLICE_COL)]).alias(index_col),
        *df.columns,
    )


def add_row_index(
    scans: Sequence[DataFrame], index_col: str = "basket_id"
) -> list[DataFrame]:
    """Add a zero-based, gap-free row index to plain Parquet scans, continuing from one scan to the next.

    A row's index is its position in its file plus the row count of all preceding files. This requires no sort or
    shuffle of the rows, and is deterministic regardless of file splits or task retries.
    """
    indexed_scans, start = [], 0
    for scan in scans:
        with_metadata = scan.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
        )
        row_counts = with_metadata.groupBy("_file").count().toArrow().sort_by("_file")
        *start_indices, start = accumulate(
            row_counts["count"].to_pylist(), initial=start
        )
        offsets = scan.sparkSession.createDataFrame(
            row_counts.set_column(1, "_first", [start_indices]),
            "_file string, _first bigint",
        )
        if len(start_indices) <= MAX_BROADCAST_FILES:
            offsets = F.broadcast(offsets)
        index = (F.col("_first") + F.col("_row")).alias(index_col)
        indexed_scans.append(
            with_metadata.join(offsets, "_file").select(index, *scan.columns)
        )
    return indexed_scans


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    running_aggs: Aggregates,
    group_aggs: Aggregates | None = None,
) -> DataFrame:
    """Add running and whole-group aggregates for groups of any size.

    ``running_aggs`` cover the group's rows, sorted by ``order_by``, up to and including the current row;
    ``group_aggs`` cover the whole group. Regular groups use a plain window, and skewed groups are range-partitioned.
    """
    group_aggs = group_aggs or {}
    if is_small(df):
        return _with_window_aggregates(df, group_by, order_by, running_aggs, group_aggs)
    checkpointed = checkpoint(df)
    group_hash = F.xxhash64(*group_by)
    hot_keys = find_hot_keys(checkpointed.select(group_hash.alias("group")), "group")
    non_skewed = _with_window_aggregates(
        checkpointed.filter(~group_hash.isin(*hot_keys)),
        group_by,
        order_by,
        running_aggs,
        group_aggs,
    )
    if not hot_keys:
        return non_skewed
    return non_skewed.unionByName(
        with_sliced_running_aggregates(
            checkpointed.filter(group_hash.isin(*hot_keys)),
            group_by,
            order_by,
            running_aggs,
            group_aggs,
        )
    )


def _with_window_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    running_aggs: Aggregates,
    group_aggs: Aggregates,
    until: int = 0,
) -> DataFrame:
    """Add window aggregates. ``until`` is the frame end for ``running_aggs``, relative to the current row."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    columns = {}
    for aggs, frame_end in (
        (running_aggs, until),
        (group_aggs, Window.unboundedFollowing),
    ):
        window_frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        columns |= {
            name: _AGGREGATE_FUNCTIONS[kind](source).over(window_frame)
            for name, (kind, source) in aggs.items()
        }
    return df.withColumns(columns)


def with_sliced_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    running_aggs: Aggregates,
    group_aggs: Aggregates,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but range-partition every group. Use for groups known to be large."""
    slices = checkpoint(
        _range_partitioned(df, [*group_by, *order_by]).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
    )
    all_aggs = {**running_aggs, **group_aggs}
    partials = slices.groupBy(_SLICE_COL, *group_by).agg(
        *(
            _AGGREGATE_FUNCTIONS[kind](source).alias(name)
            for name, (kind, source) in all_aggs.items()
        )
    )
    merge_aggs = (
        {name: (kind, name) for name, (kind, _) in aggs.items()}
        for aggs in (running_aggs, group_aggs)
    )
    join_key = F.struct(_SLICE_COL, *group_by)
    carry = F.col("_carry")
    carry_totals = _with_window_aggregates(
        partials, group_by, [_SLICE_COL], *merge_aggs, until=-1
    ).select(join_key.alias("_piece"), F.struct(*all_aggs).alias("_carry"))
    # There are at most (slices + groups) partial aggregates. Materializing them lets Spark broadcast them if small.
    joined = _with_window_aggregates(
        slices, [_SLICE_COL, *group_by], order_by, running_aggs, {}
    ).join(as_parquet(carry_totals), join_key == F.col("_piece"))
    return joined.select(
        *df.columns,
        *(
            _COMBINE_FUNCTIONS[kind](carry[name], F.col(name)).alias(name)
            for name, (kind, _) in running_aggs.items()
        ),
        *(carry[name].alias(name) for name in group_aggs),
    )


def _range_partitioned(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition by ``order_by``. The input partition ID breaks ties, so heavily repeated keys are split too.

    Range bounds are resampled on every action, so callers must checkpoint before relying on them.
    """
    return (
        df.withColumn(_INPUT_PARTITION_COL, F.spark_partition_id())
        .repartitionByRange(*order_by, _INPUT_PARTITION_COL)
        .drop(_INPUT_PARTITION_COL)
    )
