"""Match streamed listings to the receipt bodies fetched for them.

A stream-stream outer join requires a watermark and would drop late bodies. Instead, both streams are written
to one events table, and each micro-batch recomputes the matches for the affected receipts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_running_aggregates
from tillroll.operators.receipts import keyed_listings
from tillroll.operators.relational import drop_null_rows, union_sources
from tillroll.sources.tables import Table
from tillroll.streaming.sinks import upsert_stream

MATCH_WINDOW_HOURS = 24
_MICROS_PER_SECOND = 1_000_000


def match_bodies(
    pages: DataFrame, bodies: DataFrame, events: Table, retries: Table
) -> DataFrame:
    """Return each listing with the first body fetched for its key in the next 24 hours, and the delay in seconds.

    ``events`` stores both streams by receipt key. ``retries`` is overwritten with the listings left unmatched.
    """
    incoming_events = union_sources(
        keyed_listings(pages).select(
            "receipt_key", "fetched_at", "page_id", "position"
        ),
        drop_null_rows(bodies, ["receipt_key"]).select(
            "receipt_key", "fetched_at", "body_id"
        ),
    )
    listings = upsert_stream(
        incoming_events, events, "receipt_key", _with_next_body
    ).filter(F.col("position").isNotNull())
    wait_micros = F.timestamp_diff("MICROSECOND", "fetched_at", "next_body.fetched_at")
    within_window = wait_micros <= MATCH_WINDOW_HOURS * 3600 * _MICROS_PER_SECOND
    matches = listings.select(
        "page_id",
        "position",
        "receipt_key",
        F.when(within_window, F.col("next_body.body_id")).alias("body_id"),
        F.when(within_window, F.floor(wait_micros / _MICROS_PER_SECOND)).alias(
            "wait_seconds"
        ),
    )
    retries.replace(
        matches.filter(F.col("wait_seconds").isNull()).select(
            "page_id", "position", "receipt_key"
        )
    )
    return matches


def _with_next_body(events: DataFrame) -> DataFrame:
    """As-of join each event to its next body, using a reverse-time running minimum to avoid a pairwise join."""
    body = F.when(F.col("position").isNull(), F.struct("fetched_at", "body_id"))
    latest_first = [F.desc("fetched_at"), F.asc_nulls_first("position")]
    matched = with_running_aggregates(
        events.withColumn("body", body),
        ["receipt_key"],
        latest_first,
        {"next_body": ("min", "body")},
    )
    return matched.drop("body")
