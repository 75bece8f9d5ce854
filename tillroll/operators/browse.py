"""Browsing receipts: filtering, newest-first pagination, text search and lookups by key.

Single requests are passed as arguments. Tables of saved requests are compiled into predicates and evaluated
together in one scan of the receipts, which avoids a cross join between requests and receipts.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import parse_time
from tillroll.operators.brands import build_brand_dimension
from tillroll.operators.ordering import with_running_aggregates, top_rows
from tillroll.operators.receipts import (
    BODY_RECENCY_ORDER,
    get_latest_listings,
    explode_line_items,
    flatten_receipts,
    join_brands,
    latest_bodies,
    latest_listings,
)
from tillroll.operators.skew import lookup_join, ensure_parallelism
from tillroll.sources.scratch import as_parquet

LIST_PAGE_SIZE = 10
SEARCH_PAGE_SIZE = 50
# Saved requests are evaluated in batches of this size, with one scan per batch.
REQUESTS_PER_SCAN = 256
# Largest rank limit that Spark applies before a shuffle. Paging deeper into a single day ranks that entire day.
MAX_TOP_ROWS = 1_000

_SEPARATOR = "\x1f"
_LISTING_FIELDS = ("brand_id", "created_date", "inn", "kkt_owner")


class _Request(NamedTuple):
    """A request's filter predicate (``selects``) and its range of result positions, ``[start, stop)``."""

    request_id: int
    start: int
    stop: int
    selects: Column

    @classmethod
    def of(cls, request_id: int, start: int, size: int, predicate: Column) -> Self:
        """Build a request from an offset and a page size. A negative ``start`` gives an empty page."""
        return cls(request_id, start, start + size if start >= 0 else start, predicate)

    def tag(self) -> Column:
        return F.expr(
            f"struct({self.request_id:d}L AS request_id, {self.start:d}L AS start, {self.stop:d}L AS stop)"
        )


def browsable_receipts(pages: DataFrame) -> DataFrame:
    """Return one row per receipt, with the ``created_at``, ``inn`` and ``kkt_owner`` of its latest listing."""
    receipts = get_latest_listings(pages, "created_date", "inn", "kkt_owner")
    return receipts.select(
        "receipt_key",
        parse_time("created_date").alias("created_at"),
        "inn",
        "kkt_owner",
    )


def searchable_receipts(pages: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return one row per receipt with ``created_at``, brand and product ``names``, and their combined ``text``."""
    item_names = latest_bodies(
        bodies.select(
            "receipt_key", *BODY_RECENCY_ORDER, F.col("line_items.name").alias("items")
        )
    )
    with_brands = join_brands(
        get_latest_listings(pages, "brand_id", "created_date"),
        build_brand_dimension(pages),
        "left",
    )
    with_names = with_brands.join(item_names, "receipt_key", "left").select(
        "receipt_key",
        parse_time("created_date").alias("created_at"),
        F.concat(F.array("brand_name"), F.coalesce("items", F.array())).alias("names"),
    )
    return ensure_parallelism(with_names).withColumn(
        "text", F.lower(F.concat_ws(_SEPARATOR, "names"))
    )


def filter_receipts(
    receipts: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
    inn: str | None = None,
    kkt_owner: str | None = None,
) -> DataFrame:
    """Filter receipts by inclusive date range, exact tax ID and till owner.

    The owner is matched as a literal, case-insensitive substring. Unset or empty arguments are ignored.
    """
    return receipts.filter(_build_filter_condition(date_from, date_to, inn, kkt_owner))


def page_receipts(
    receipts: DataFrame,
    page_num: int = 0,
    limit: int = LIST_PAGE_SIZE,
    newest_first: bool = True,
) -> DataFrame:
    """Return one page of receipts with their ``position`` and a ``has_more`` flag."""
    request = _Request.of(0, page_num * limit, limit, F.lit(True))
    return _with_has_more(_paginate_matches(receipts, [request], newest_first)).drop(
        "request_id"
    )


def search_receipts(
    receipts: DataFrame, text: str, limit: int = SEARCH_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one newest-first page of the :func:`searchable_receipts` that contain ``text``, ignoring case."""
    paginated = _paginate_matches(
        receipts, [_Request.of(0, offset, limit, _contains_text(text))]
    )
    return paginated.select("position", "receipt_key", "created_at", "match_count")


def run_filter_requests(receipts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all receipts matching each saved ``list`` request, ignoring pagination."""
    return _match_requests(receipts, _collect_list_requests(requests)).select(
        "request_id", "receipt_key", "created_at"
    )


def run_list_requests(receipts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested newest-first page for each saved ``list`` request."""
    return _with_has_more(_paginate_matches(receipts, _collect_list_requests(requests)))


def run_search_requests(receipts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested newest-first page of matches for each saved ``search`` request."""
    saved_requests = requests.filter(F.col("kind") == "search").fillna(
        {"page_offset": 0, "page_size": SEARCH_PAGE_SIZE}
    )
    searches = [
        _Request.of(
            row.request_id,
            row.page_offset,
            row.page_size,
            _contains_text(row.search_text),
        )
        for row in saved_requests.collect()
    ]
    return _paginate_matches(receipts, searches).select(
        "request_id", "position", "receipt_key", "created_at", "match_count"
    )


def lookup_receipts(
    pages: DataFrame, bodies: DataFrame, requests: DataFrame
) -> DataFrame:
    """Look up the latest listing and items of each requested ``receipt_key``; every request gets at least one row.

    ``status`` is ``unknown`` without a listing, ``no_body`` with only a listing, and ``found`` otherwise.
    """
    requested_keys = requests.select("receipt_key").distinct()
    listings = latest_listings(
        lookup_join(flatten_receipts(pages), requested_keys, "receipt_key", "left_semi")
    )
    matched_bodies = latest_bodies(
        lookup_join(bodies, requested_keys, "receipt_key", "left_semi")
    )
    details = (
        listings.select("receipt_key", *_LISTING_FIELDS)
        .join(
            matched_bodies.select(
                "receipt_key", "line_items", F.lit("found").alias("status")
            ),
            "receipt_key",
            "left",
        )
        .fillna({"status": "no_body"})
    )
    results = lookup_join(requests, details, "receipt_key", "left").fillna(
        {"status": "unknown"}
    )
    return explode_line_items(results).select(
        "request_id",
        "line_no",
        "receipt_key",
        "status",
        *_LISTING_FIELDS,
        "item",
        "item_price",
        "item_quantity",
    )


def _build_filter_condition(
    date_from: date | None, date_to: date | None, inn: str | None, kkt_owner: str | None
) -> Column:
    created_date = F.col("created_at").cast("date")
    conditions = [F.lit(True)]
    if date_from:
        conditions.append(created_date >= date_from)
    if date_to:
        conditions.append(created_date <= date_to)
    if inn:
        conditions.append(F.col("inn") == inn)
    if kkt_owner:
        conditions.append(F.lower("kkt_owner").contains(F.lower(F.lit(kkt_owner))))
    return reduce(and_, conditions)


def _contains_text(text: str | None) -> Column:
    """Build a case-insensitive substring predicate over a receipt's names.

    Searching the concatenated names is enough, unless ``text`` contains the separator and could span two names.
    """
    if not text:
        return F.lit(False)
    search_term = F.lower(F.lit(text))
    if _SEPARATOR in text:
        return F.exists("names", lambda name: F.lower(name).contains(search_term))
    return F.col("text").contains(search_term)


def _collect_list_requests(requests: DataFrame) -> list[_Request]:
    saved_requests = requests.filter(F.col("kind") == "list").fillna(
        {"page_num": 0, "page_size": LIST_PAGE_SIZE}
    )
    return [
        _Request.of(
            row.request_id,
            row.page_num * row.page_size,
            row.page_size,
            _build_filter_condition(row.date_from, row.date_to, row.inn, row.kkt_owner),
        )
        for row in saved_requests.collect()
    ]


def _match_requests(receipts: DataFrame, requests: Sequence[_Request]) -> DataFrame:
    """Return one row per request and matching receipt, with the request's ``start`` and ``stop``."""
    scans, requests = [], requests or [_Request(0, 0, 0, F.lit(False))]
    for offset in range(0, len(requests), REQUESTS_PER_SCAN):
        tags = (
            F.when(request.selects, request.tag())
            for request in requests[offset : offset + REQUESTS_PER_SCAN]
        )
        tagged = receipts.withColumn("request", F.explode_outer(F.array(*tags)))
        scans.append(
            tagged.filter("request IS NOT NULL").select(
                "request.*", "receipt_key", "created_at"
            )
        )
    return reduce(DataFrame.unionByName, scans)


def _paginate_matches(
    receipts: DataFrame, requests: Sequence[_Request], newest_first: bool = True
) -> DataFrame:
    """Return each request's matches at positions ``[start, stop)``; null timestamps sort last.

    To avoid materializing or shuffling all matches, they are first counted per calendar day. The counts determine
    which days overlap each page and how many rows are needed from them, so only those rows have to be ranked.
    """
    sort_order = F.desc_nulls_last if newest_first else F.asc_nulls_last
    request_day = F.struct("request_id", F.col("created_at").cast("date").alias("day"))
    matches = _match_requests(receipts, requests).withColumn("slot", request_day)
    request_window = Window.partitionBy("slot.request_id")
    daily_counts = matches.groupBy("slot", "start", "stop").count()
    day_offset = F.sum("count").over(
        request_window.orderBy(sort_order("slot.day"))
    ) - F.col("count")
    daily_counts = daily_counts.withColumns(
        {"earlier": day_offset, "match_count": F.sum("count").over(request_window)}
    )
    overlapping = daily_counts.filter(
        "greatest(earlier, start) < least(earlier + count, stop)"
    )
    page_days = as_parquet(
        overlapping.selectExpr(
            "slot", "earlier", "match_count", "least(count, stop - earlier) AS depth"
        )
    )
    max_rank = page_days.agg(F.max("depth")).first()[0] or 1

    candidates = matches.join(page_days, "slot")
    order_by = [sort_order("created_at"), "receipt_key"]
    if max_rank <= MAX_TOP_ROWS:
        ranked = top_rows(
            candidates, ["request_id", "earlier"], order_by, max_rank, "rank"
        )
    else:
        ranked = with_running_aggregates(
            candidates.withColumn("one", F.lit(1)),
            ["slot"],
            order_by,
            {"rank": ("sum", "one")},
        )
    with_position = ranked.withColumn("position", F.col("earlier") + F.col("rank") - 1)
    return with_position.filter("position >= start AND position < stop")


def _with_has_more(paginated: DataFrame) -> DataFrame:
    has_more = F.col("match_count") > F.col("stop")
    return paginated.select(
        "request_id",
        "position",
        "receipt_key",
        "created_at",
        has_more.alias("has_more"),
    )
