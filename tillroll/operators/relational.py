"""General DataFrame operations: unions across schemas, null handling, timestamp parsing and per-group modes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.products import UNDETERMINED_CATEGORY, known_category
from tillroll.functions.times import parse_time


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name.

    Missing columns are filled with null, and differing types are widened. A column that is a string in any
    input is cast to string in all of them; Spark would otherwise try to cast the strings to numbers.
    """
    string_cols = {
        field.name
        for df in dfs
        for field in df.schema
        if field.dataType == StringType()
    }
    widened_dfs = [
        df.withColumns(
            {
                name: df[name].cast("string")
                for name in df.columns
                if name in string_cols
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), widened_dfs
    )


def sentinel_to_null(
    df: DataFrame, column: str = "item_type", sentinel: str = UNDETERMINED_CATEGORY
) -> DataFrame:
    """Replace a sentinel value with null. The match is exact and case-sensitive."""
    return df.withColumn(column, known_category(column, sentinel))


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any ``subset`` column. Unlike ``dropna``, the filter is pushed down to the scan."""
    return reduce(lambda acc, name: acc.filter(F.col(name).isNotNull()), subset, df)


def parse_timestamps(
    df: DataFrame,
    column: str,
    output_col: str | None = None,
    strict: bool = False,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Parse strings in ISO or additional ``formats`` as UTC. Others become null, or fail the job if ``strict``."""
    return df.withColumn(output_col or column, parse_time(column, strict, formats))


def mode_per_group(
    df: DataFrame, group_by: Sequence[str], column: str, include_nulls: bool = False
) -> DataFrame:
    """Return each group's most frequent value of ``column``, with its count as ``votes``.

    Ties go to the smallest value. With ``include_nulls``, null is counted as a value but ranks last in ties;
    otherwise groups with only nulls are omitted. Counts are partially aggregated before the shuffle.
    """
    eligible_rows = df if include_nulls else drop_null_rows(df, [column])
    value_counts = eligible_rows.groupBy(*group_by, column).agg(
        F.count("*").alias("votes")
    )
    sort_key = F.struct(-F.col("votes"), F.col(column).isNull(), column)
    return value_counts.groupBy(*group_by).agg(
        F.min_by(column, sort_key).alias(column), F.max("votes").alias("votes")
    )
