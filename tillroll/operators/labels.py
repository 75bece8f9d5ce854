"""Product category labels: selection, label encoding, majority voting and propagation to purchase lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import (
    UNDETERMINED_CATEGORY,
    first_non_null_source,
    first_word,
    known_category,
)
from tillroll.operators.ordering import last_row_per_group, row_index, top_rows
from tillroll.operators.relational import (
    drop_null_rows,
    mode_per_group,
    sentinel_to_null,
)
from tillroll.operators.skew import SaltCounts, lookup_join
from tillroll.sources.scratch import checkpoint

NOISE = -1
UNLABELLED = -1
MIN_NAMES_PER_HEAD_WORD = 50


def filter_labelled_lines(lines: DataFrame) -> DataFrame:
    """Keep purchase lines that have both a name and a known category. Both filters are pushed down to the scan."""
    return drop_null_rows(lines, ["item"]).filter(
        F.col("item_type") != UNDETERMINED_CATEGORY
    )


def deduplicate_items(lines: DataFrame, prefer_labelled: bool = True) -> DataFrame:
    """Keep one complete line per exact ``item`` and add the item's ``line_count``.

    The smallest line in column order is kept, which for indexed lines is the one with the lowest ``basket_id``.
    With ``prefer_labelled``, lines with a known category take priority.
    """
    line = F.struct(*(name for name in lines.columns if name != "item"))
    is_low_priority = (
        known_category("item_type").isNull() if prefer_labelled else F.lit(False)
    )
    deduplicated = (
        drop_null_rows(lines, ["item"])
        .groupBy("item")
        .agg(
            F.min(F.struct(is_low_priority, line.alias("line")))["line"].alias("line"),
            F.count("*").alias("line_count"),
        )
    )
    return deduplicated.select("item", "line.*", "line_count").select(
        *lines.columns, "line_count"
    )


def build_item_catalog(lines: DataFrame) -> DataFrame:
    """Return each distinct ``item`` with its most frequent known category, or null if it has none."""
    named_lines = drop_null_rows(sentinel_to_null(lines), ["item"])
    vote_counts = named_lines.groupBy("item", "item_type").agg(
        F.count("item_type").alias("votes")
    )
    majority_type = F.min_by("item_type", F.struct(-F.col("votes"), "item_type"))
    return vote_counts.groupBy("item").agg(majority_type.alias("item_type"))


def build_label_codes(items: DataFrame, column: str = "item_type") -> DataFrame:
    """Assign each distinct category a zero-based ``label_code`` in code point order."""
    categories = drop_null_rows(items.select(column), [column]).distinct()
    return row_index(categories, [column], "label_code").select(
        column, F.col("label_code").cast("int")
    )


def encode_labels(items: DataFrame, column: str = "item_type") -> DataFrame:
    """Add the ``label_code`` of each row's category, with ``UNLABELLED`` for null."""
    encoded = lookup_join(items, build_label_codes(items, column), column, "left")
    return encoded.select(
        *items.columns, F.coalesce("label_code", F.lit(UNLABELLED)).alias("label_code")
    )


def get_latest_type_updates(updates: DataFrame) -> DataFrame:
    """Return each name's latest manual update that has a known category, as ``item`` and ``item_type``."""
    renamed = updates.selectExpr(
        "name AS item", "category AS item_type", "decided_at", "update_id"
    )
    return last_row_per_group(
        filter_labelled_lines(renamed), ["item"], ["decided_at", "update_id"]
    )


def apply_type_updates(
    lines: DataFrame,
    updates: DataFrame,
    override: bool = False,
    hot: SaltCounts | None = None,
) -> DataFrame:
    """Apply one ``item_type`` per ``item`` to all lines of that item, recording its source in ``type_origin``.

    A line keeps its existing category unless ``override`` is set; a null update never overwrites one. If ``lines``
    is the result of a join, pass its hot keys as ``hot``, or skew detection will recompute that join.
    """
    type_lookup = updates.select("item", F.col("item_type").alias("_update"))
    candidates = {"own": known_category("item_type"), "name": F.col("_update")}
    if override:
        candidates = dict(reversed(candidates.items()))
    updated = lookup_join(lines, type_lookup, "item", "left", hot).withColumns(
        {
            "item_type": F.coalesce(*candidates.values()),
            "type_origin": first_non_null_source(**candidates),
        }
    )
    return updated.select(*lines.columns, "type_origin")


def fill_types_from_names(lines: DataFrame, hot: SaltCounts | None = None) -> DataFrame:
    """Fill missing categories with the most frequent one for the same name. Lines without a name are dropped."""
    return apply_type_updates(
        drop_null_rows(lines, ["item"]),
        build_item_catalog(filter_labelled_lines(lines)),
        hot=hot,
    )


def find_label_conflicts(check_lines: DataFrame) -> DataFrame:
    """Return names that have more than one known category, with their two most frequent categories."""
    labelled = drop_null_rows(check_lines, ["name"]).filter(
        F.col("category") != UNDETERMINED_CATEGORY
    )
    label_counts = labelled.groupBy("name", "category").count()
    conflicts = (
        label_counts.groupBy("name")
        .agg(
            F.count("*").alias("category_count"), F.sum("count").alias("labelled_lines")
        )
        .filter(F.col("category_count") > 1)
    )
    top_labels = (
        top_rows(label_counts, ["name"], [F.desc("count"), "category"], 2, "rank")
        .groupBy("name")
        .agg(
            F.min_by("category", "rank").alias("top_category"),
            F.max("count").alias("top_lines"),
            F.max_by("category", "rank").alias("second_category"),
            F.min("count").alias("second_lines"),
        )
    )
    return conflicts.join(top_labels, "name")


def cluster_majority(items: DataFrame, nulls_vote: bool = False) -> DataFrame:
    """Return the ``majority_type`` and its ``votes`` per ``cluster``, with one vote per item and noise excluded.

    With ``nulls_vote``, unlabelled items count as votes for null, so a mostly unlabelled cluster gets no type.
    """
    modes = mode_per_group(
        items.filter(F.col("cluster") != NOISE), ["cluster"], "item_type", nulls_vote
    )
    return modes.withColumnRenamed("item_type", "majority_type")


def fill_from_cluster(
    items: DataFrame, majority_types: DataFrame, group_col: str = "cluster"
) -> DataFrame:
    """Add ``majority_type`` and use it to fill null ``item_type`` values; ``own_type`` keeps the original."""
    joined = lookup_join(items, majority_types.drop("votes"), group_col, "left")
    return joined.withColumns(
        {
            "own_type": F.col("item_type"),
            "item_type": F.coalesce("item_type", "majority_type"),
        }
    )


def find_review_candidates(filled_items: DataFrame) -> DataFrame:
    """Return items that need manual review, with the ``reason``: ``noise``, or ``mismatch`` with their cluster."""
    is_mismatch = F.col("item_type") != F.col("majority_type")
    reason = F.when(F.col("cluster") == NOISE, "noise").when(is_mismatch, "mismatch")
    return filled_items.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def cleaning_metrics(filled_items: DataFrame) -> DataFrame:
    """Return one row counting distinct names, clusters, names filled by majority vote, and review candidates."""
    is_noise = F.col("cluster") == NOISE
    return filled_items.agg(
        F.count("*").alias("distinct_names"),
        F.count_distinct(F.when(~is_noise, F.col("cluster"))).alias("clusters"),
        F.count_if(F.col("own_type").isNull() & F.col("item_type").isNotNull()).alias(
            "filled_names"
        ),
        F.count_if(is_noise | (F.col("item_type") != F.col("majority_type"))).alias(
            "review_candidates"
        ),
    )


def head_word_vote(
    catalog: DataFrame, min_names: int = MIN_NAMES_PER_HEAD_WORD
) -> DataFrame:
    """Fill missing categories by majority vote, grouping names by their first word instead of using a model.

    A word shared by fewer than ``min_names`` names forms no group. Ungrouped names, and names whose category
    differs from their group's majority, are flagged ``needs_review``.
    """
    names = checkpoint(catalog.withColumn("word", first_word("item")))
    frequent_words = names.groupBy("word").count().filter(F.col("count") >= min_names)
    majority_types = mode_per_group(names, ["word"], "item_type").withColumnRenamed(
        "item_type", "majority_type"
    )
    groups = frequent_words.select("word", F.col("word").alias("head_word")).join(
        majority_types, "word", "left"
    )
    is_mismatch = (F.col("own_type") != F.col("majority_type")).eqNullSafe(True)
    filled_items = fill_from_cluster(names, groups, "word").drop("word")
    return filled_items.withColumn(
        "needs_review", F.col("head_word").isNull() | is_mismatch
    )
