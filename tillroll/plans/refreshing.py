"""Incrementally refresh a table of scraped purchase lines from the logs, deduplicating receipts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.brands import explode_brands, deduplicate_brands
from tillroll.operators.receipts import (
    keyed_listings,
    latest_bodies,
    latest_listings,
    build_scraped_lines,
)
from tillroll.operators.relational import drop_null_rows
from tillroll.operators.skew import lookup_join
from tillroll.plans.merging import upsert_by_key
from tillroll.session import run_concurrently
from tillroll.sources.scratch import as_parquet, checkpoint
from tillroll.sources.tables import Table


class ScrapedLines:
    """The scraped lines table and its upstream tables: each receipt's latest listing and body, and the brands.

    Storing these lets a load complete a receipt whose listing or body arrived earlier, without rereading old logs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.listings, self.bodies, self.brands, self.lines = (
            Table(spark, f"{folder}/{name}")
            for name in ("listings", "bodies", "brands", "lines")
        )

    def load(self, pages: DataFrame, bodies: DataFrame) -> DataFrame:
        """Ingest new rows from both logs, in any order, and rebuild the lines of the affected receipts.

        Loads are idempotent, so an interrupted load is safe to rerun.
        """
        listings = keyed_listings(pages, "brand_id", "created_date").drop("run_id")
        (brands, changed_brands), all_listings, _ = run_concurrently(
            self.spark,
            lambda: self._brands_with(pages),
            lambda: upsert_by_key(
                self.listings, listings, "receipt_key", latest_listings
            ),
            lambda: upsert_by_key(self.bodies, bodies, "receipt_key", latest_bodies),
        )
        affected_keys = listings.select("receipt_key").union(
            bodies.select("receipt_key")
        )
        if not changed_brands.isEmpty():
            changed_brand_listings = lookup_join(
                all_listings, changed_brands, "brand_id", "left_semi"
            )
            affected_keys = affected_keys.union(
                changed_brand_listings.select("receipt_key")
            )
        keys = as_parquet(drop_null_rows(affected_keys, ["receipt_key"]).distinct())
        stored_listings, stored_bodies = (
            as_parquet(table.read_keys(keys)) for table in (self.listings, self.bodies)
        )
        rebuilt_lines = build_scraped_lines(
            stored_listings, brands, stored_bodies
        ).drop("item_type", "total")
        lines = self.lines.upsert(rebuilt_lines, "source_key", removed=keys)
        # Commit brands last so that a retried load still detects which of them changed.
        self.brands.replace(brands)
        return lines

    def _brands_with(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the existing brands merged with those in ``pages``, and the ids of new or changed brands."""
        incoming = explode_brands(pages).select("brand_id", "brand_name", "brand_type")
        existing = self.brands.read() if self.brands.exists() else incoming.limit(0)
        brands = checkpoint(
            deduplicate_brands(existing.unionByName(incoming)).select(*existing.columns)
        )
        return brands, brands.subtract(existing).select("brand_id")
