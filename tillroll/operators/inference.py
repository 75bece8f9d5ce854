"""Schema inference for raw JSON lines, reporting every observed field and type.

Spark's built-in inference merges conflicting types and gives no counts, which hides the rare fields and
type conflicts that this module is meant to detect.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.json_text import (
    MAX_DEPTH,
    is_too_deep,
    json_shape,
    parse_whole_json,
)
from tillroll.operators.skew import ensure_parallelism
from tillroll.sources.scratch import checkpoint

_SCALAR_TYPE_SQL = """CASE coalesce(schema_of_variant(value), 'VOID')
    WHEN 'VOID' THEN 'null' WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'integer'
    ELSE 'float' END"""


def infer_json_paths(lines: DataFrame) -> DataFrame:
    """Return every path and JSON type found in ``raw_text`` per ``feed``, with value and line counts.

    Lines that are not a single JSON object are skipped. An object nested too deeply for Spark's parser fails the job
    instead of being silently omitted. Lines are grouped by shape first, then each shape is expanded level by level.
    """
    shape_counts = (
        ensure_parallelism(lines)
        .groupBy("feed", json_shape(F.col("raw_text")).alias("shape"))
        .count()
    )
    shape = F.col("shape")
    depth_error = F.raise_error(
        F.concat(
            F.lit(f"a line is nested more than {MAX_DEPTH} deep: "),
            F.left(shape, F.lit(80)),
        )
    )
    value = F.coalesce(parse_whole_json(shape), F.when(is_too_deep(shape), depth_error))
    level = shape_counts.select(
        "feed",
        F.unhex(F.md5(shape)).alias("shape_id"),
        "count",
        F.explode(value.try_cast("map<string, variant>")).alias("path", "value"),
    )
    levels = [checkpoint(_expand_json_level(level))]
    while not levels[-1].filter(F.size("children") > 0).isEmpty():
        levels.append(
            checkpoint(
                _expand_json_level(
                    levels[-1].select("feed", "shape_id", "count", F.inline("children"))
                )
            )
        )

    nodes = reduce(DataFrame.union, (level.drop("children") for level in levels))
    per_shape = nodes.groupBy("feed", "path", "json_type", "shape_id", "count").agg(
        F.sum("count").alias("values")
    )
    return per_shape.groupBy("feed", "path", "json_type").agg(
        F.sum("values").alias("value_count"), F.sum("count").alias("line_count")
    )


def _expand_json_level(level: DataFrame) -> DataFrame:
    """Replace each ``value`` with its ``json_type`` and its ``children``."""
    path, value = F.col("path"), F.col("value")
    fields = F.col("fields")
    elements = F.col("elements")

    def build_child(suffix: Column, child_value: Column) -> Column:
        return F.struct(
            F.concat(path, suffix).alias("path"), child_value.alias("value")
        )

    children = F.coalesce(
        F.transform(
            F.map_entries(fields),
            lambda field: build_child(
                F.concat(F.lit("."), field["key"]), field["value"]
            ),
        ),
        F.transform(elements, lambda element: build_child(F.lit("[]"), element)),
    )
    scalar_type = F.expr(_SCALAR_TYPE_SQL)
    json_type = (
        F.when(fields.isNotNull(), "object")
        .when(elements.isNotNull(), "array")
        .otherwise(scalar_type)
    )
    container_cols = {
        "fields": value.try_cast("map<string, variant>"),
        "elements": value.try_cast("array<variant>"),
    }
    expanded = level.withColumns(container_cols).withColumns(
        {"json_type": json_type, "children": children}
    )
    return expanded.drop("value", *container_cols)
