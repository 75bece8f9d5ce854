"""Merge incoming batches and category updates into stored tables.

Every merge is idempotent and makes one atomic write per table, roughly the size of the changed data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import known_category
from tillroll.operators.checks import normalize_checks
from tillroll.operators.labels import get_latest_type_updates
from tillroll.operators.ordering import last_row_per_group
from tillroll.operators.receipts import latest_bodies
from tillroll.operators.relational import drop_null_rows
from tillroll.operators.skew import find_hot_keys, lookup_join
from tillroll.plans.loading import load_csv_files, load_log_lines
from tillroll.plans.outcome import JobResult, finish_job
from tillroll.session import run_concurrently
from tillroll.sources.extracts import CHECK_HEADERS, CHECK_LINES
from tillroll.sources.logs import BODY_LOG
from tillroll.sources.scratch import as_parquet, checkpoint
from tillroll.sources.tables import CommitMetadata, write_parquet_stage, Table

MergeFunction = Callable[[DataFrame], DataFrame]


def upsert_by_key(
    table: Table,
    updates: DataFrame,
    key: str,
    merge_fn: MergeFunction,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Upsert ``updates``, using ``merge_fn`` to reduce existing and new rows to the final rows for each ``key``.

    Only the keys in ``updates`` are read and written. Returns the whole table.
    """
    if table.exists():
        updates = as_parquet(updates)
        updates = updates.unionByName(
            table.read_keys(updates.select(key)).select(*updates.columns)
        )
    return table.upsert(merge_fn(updates), key, metadata)


def upsert_partitions(
    table: write_parquet_stage,
    updates: DataFrame,
    merge_fn: MergeFunction,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Like :func:`upsert_by_key`, but rewrite the affected partitions. For aggregate tables with small partitions."""
    if not table.exists():
        return table.replace(merge_fn(updates), metadata)
    updates = checkpoint(updates)
    partitions = table.parts_of(updates)
    return table.replace_parts(
        merge_fn(table.read_parts(partitions).unionByName(updates)),
        partitions,
        metadata,
    )


def store_current_bodies(bodies: DataFrame, table: Table) -> DataFrame:
    """Initialize ``table`` with the latest logged body of each receipt."""
    return table.replace(
        latest_bodies(bodies).select(
            "receipt_key", "line_items", F.lit("kept").alias("origin")
        )
    )


def merge_body_delivery(lines: DataFrame, table: Table, quarantine: Table) -> DataFrame:
    """Upsert raw body lines by receipt key; the last body in the batch fully replaces the existing one.

    ``origin`` records whether a body is still the logged one (``kept``), has ``replaced`` a logged one, or was
    ``inserted`` for a receipt missing from the log.
    """
    valid_lines = load_log_lines(
        lines, BODY_LOG, quarantine, required="receipt_key"
    ).filter("reason IS NULL")
    updates = last_row_per_group(valid_lines, ["receipt_key"], ["line_id"]).select(
        "receipt_key", "line_items"
    )
    existing = table.read_keys(valid_lines.select("receipt_key")).select(
        "receipt_key", "origin"
    )
    origin = F.when(F.col("origin") != "inserted", "replaced").otherwise("inserted")
    return table.upsert(
        updates.join(existing, "receipt_key", "left").withColumn("origin", origin),
        "receipt_key",
    )


def store_checks(headers: DataFrame, lines: DataFrame, table: Table) -> DataFrame:
    """Initialize ``table`` with purchase lines from the bulk extracts."""
    return table.replace(
        normalize_checks(headers, lines).withColumn("delivered", F.lit(False))
    )


def merge_check_delivery(
    header_files: DataFrame, line_files: DataFrame, table: Table, quarantine_dir: str
) -> DataFrame:
    """Upsert a batch of CSV files; each check with a header in the batch is fully replaced, or inserted if new."""
    spark = table.spark
    headers, lines = run_concurrently(
        spark,
        lambda: load_csv_files(
            header_files, CHECK_HEADERS, Table(spark, f"{quarantine_dir}/headers")
        ),
        lambda: load_csv_files(
            line_files, CHECK_LINES, Table(spark, f"{quarantine_dir}/lines")
        ),
    )
    headers = drop_null_rows(headers, ["check_id"])
    updates = normalize_checks(headers, lines).withColumn("delivered", F.lit(True))
    return table.upsert(updates, "source_key")


def store_typed_lines(check_lines: DataFrame, table: Table) -> DataFrame:
    """Initialize ``table`` with a copy of the check lines to which manual category updates can be applied."""
    category = known_category("category")
    null_decision = F.lit(None).cast(
        "struct<decided_at: timestamp_ntz, update_id: bigint>"
    )
    typed_lines = check_lines.withColumns(
        {"old_type": category, "item_type": category, "decision": null_decision}
    )
    return table.replace(typed_lines.drop("category"))


def merge_type_updates(updates: DataFrame, table: Table) -> JobResult:
    """Apply each name's latest category update to its lines; ``changed`` flags those that differ from ``old_type``.

    Each line records the update last applied to it, so a late-arriving older update cannot overwrite it.
    Only the lines of names with a newer update are written.
    """
    latest_updates = get_latest_type_updates(updates).selectExpr(
        "item AS name",
        "item_type AS new_type",
        "struct(decided_at, update_id) AS new_decision",
    )
    existing = table.read_keys(latest_updates.select("name"))
    is_newer = F.col("decision").isNull() | (F.col("decision") < F.col("new_decision"))
    stale_lines = lookup_join(
        existing, latest_updates, "name", hot=find_hot_keys(table.read(), "name")
    ).filter(is_newer)
    updated_lines = stale_lines.withColumns(
        {"item_type": F.col("new_type"), "decision": F.col("new_decision")}
    )
    merged = table.upsert(updated_lines.select(*table.read().columns), "name")
    result = merged.drop("decision").withColumn(
        "changed", ~F.col("item_type").eqNullSafe(F.col("old_type"))
    )
    return finish_job(
        "merge_type_updates", result, changed_lines=result.filter("changed").count()
    )
