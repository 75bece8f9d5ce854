"""The scraped source: listing pages and receipt bodies, flattened and joined into purchase lines.

A *listing* is one element of a page's ``receipts``; a *body* is one fetched list of items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import parse_time
from tillroll.operators.brands import build_brand_dimension
from tillroll.operators.ordering import last_row_per_group
from tillroll.operators.relational import drop_null_rows
from tillroll.operators.skew import skew_join, lookup_join
from tillroll.schemas import PURCHASE_COLUMNS

# A receipt's latest listing or body is the one that sorts last by these columns.
LISTING_RECENCY_ORDER = ("fetched_at", "page_id", "position")
BODY_RECENCY_ORDER = ("fetched_at", "body_id")


def flatten_receipts(
    pages: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per listing, with its page, its ``position`` on the page and ``fields`` (all by default).

    Spark does not prune struct fields through an explode, so pass ``fields`` to keep the scan narrow.
    With ``keep_empty``, a page without listings produces one row whose listing fields are null.
    """
    listings = (
        F.arrays_zip(*(f"receipts.{name}" for name in fields))
        if fields
        else F.col("receipts")
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pages.select(
        "page_id",
        "run_id",
        "fetched_at",
        explode(listings).alias("position", "listing"),
    )
    return exploded.select("page_id", "run_id", "fetched_at", "position", "listing.*")


def keyed_listings(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the listings that have a non-null ``receipt_key``, with that key and the given ``fields``."""
    return drop_null_rows(
        flatten_receipts(pages, "receipt_key", *fields), ["receipt_key"]
    )


def receipt_keys(pages: DataFrame) -> DataFrame:
    """Return the keys to fetch bodies for: every non-null listed key, including duplicates."""
    keys = pages.select(F.explode("receipts.receipt_key").alias("receipt_key"))
    return drop_null_rows(keys, ["receipt_key"])


def latest_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate flattened listings, keeping the latest for each receipt."""
    return last_row_per_group(
        drop_null_rows(listings, ["receipt_key"]),
        ["receipt_key"],
        LISTING_RECENCY_ORDER,
    )


def latest_bodies(bodies: DataFrame) -> DataFrame:
    """Return the latest body of each receipt. Reduce ``line_items`` first if only a summary is needed."""
    return last_row_per_group(
        drop_null_rows(bodies, ["receipt_key"]), ["receipt_key"], BODY_RECENCY_ORDER
    )


def get_latest_listings(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of the latest listing per ``receipt_key``; other listing fields are not shuffled."""
    return latest_listings(keyed_listings(pages, *fields).drop("run_id")).drop(
        *LISTING_RECENCY_ORDER
    )


def join_brands(
    listings: DataFrame, brands: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``brand_name`` and ``brand_type``. An inner join drops listings with a null or unknown brand."""
    return lookup_join(
        listings, brands.select("brand_id", "brand_name", "brand_type"), "brand_id", how
    )


def join_fiscal(
    listings: DataFrame, bodies: DataFrame, listed_keys: DataFrame | None = None
) -> DataFrame:
    """Add ``line_items``. Listings without a body are dropped, and duplicate keys on either side fan out.

    If given, ``listed_keys`` is used for hot key detection; for example, pass the listings before any other join.
    """
    return skew_join(
        listings,
        bodies.select("receipt_key", "line_items"),
        "receipt_key",
        left_keys=listed_keys,
    )


def explode_line_items(receipts: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Explode receipts into one row per item, adding ``line_no``, ``item``, ``item_price`` and ``item_quantity``.

    With ``keep_empty``, a receipt without items produces one row in which those four columns are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return receipts.select(
        "*", explode("line_items").alias("line_no", "_element")
    ).select(
        *(name for name in receipts.columns if name != "line_items"),
        "line_no",
        F.col("_element.name").alias("item"),
        F.col("_element.price").alias("item_price"),
        F.col("_element.quantity").alias("item_quantity"),
    )


def build_scraped_lines(
    listings: DataFrame, brands: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Build purchase lines by joining each listing with a known brand to every body with the same key.

    Timestamps are parsed per listing and items are exploded last, so the joins shuffle receipts rather than lines.
    """
    parsed_listings = listings.select(
        "receipt_key", "brand_id", parse_time("created_date").alias("timestamp")
    )
    lines = explode_line_items(
        join_fiscal(join_brands(parsed_listings, brands), bodies, listed_keys=listings)
    )
    null_columns = {
        "item_type": F.lit(None).cast("string"),
        "total": F.lit(None).cast("double"),
    }
    return lines.withColumns(null_columns).select(
        F.col("receipt_key").alias("source_key"), "line_no", *PURCHASE_COLUMNS
    )


def nullify_amounts(bodies: DataFrame) -> DataFrame:
    """Set prices and quantities to null, so that queries needing only item names do not read them."""
    null_amount_sql = "CAST(NULL AS double)"
    items_sql = f"transform(line_items.name, name -> struct(name, {null_amount_sql} AS price, {null_amount_sql} AS quantity))"
    return bodies.withColumn("line_items", F.expr(items_sql))


def normalize_scraped(pages: DataFrame, bodies: DataFrame) -> DataFrame:
    """Build purchase lines without deduplication: two listings and three bodies produce each line six times."""
    return build_scraped_lines(
        keyed_listings(pages, "brand_id", "created_date"),
        build_brand_dimension(pages),
        bodies,
    )


def build_current_scraped_lines(pages: DataFrame, bodies: DataFrame) -> DataFrame:
    """Build purchase lines from only the latest listing and latest body of each receipt."""
    listings = get_latest_listings(pages, "brand_id", "created_date")
    return build_scraped_lines(
        listings, build_brand_dimension(pages), latest_bodies(bodies)
    )
