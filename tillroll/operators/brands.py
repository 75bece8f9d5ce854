"""Build the brand dimension and its history from the brand records repeated on every listing page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import nulls_last_key, row_index
from tillroll.operators.skew import lookup_join

_BRAND_ATTRIBUTES = ("brand_name", "brand_type")


def explode_brands(pages: DataFrame) -> DataFrame:
    """Explode each page's ``brands`` array into rows. A page without brands yields one row with null brand fields."""
    exploded = pages.select(
        "page_id", "fetched_at", F.posexplode_outer("brands").alias("position", "brand")
    )
    return exploded.selectExpr(
        "brand.id AS brand_id",
        "brand.name AS brand_name",
        "brand.description AS brand_type",
        "fetched_at",
        "page_id",
        "position",
    )


def deduplicate_brands(brand_records: DataFrame) -> DataFrame:
    """Return one row per ``brand_id``, keeping the smallest (name, description) pair with nulls last.

    Both values come from the same record. The rule is order-independent, so it can also be applied
    incrementally to a previous result combined with new records.
    """
    variants = brand_records.groupBy("brand_id", *_BRAND_ATTRIBUTES).count()
    brands = variants.groupBy("brand_id").agg(
        F.min_by(
            F.struct(*_BRAND_ATTRIBUTES), nulls_last_key(*_BRAND_ATTRIBUTES)
        ).alias("chosen"),
        F.sum("count").alias("sightings"),
        F.count("*").alias("variants"),
    )
    return brands.select("brand_id", "chosen.*", "sightings", "variants")


def build_brand_dimension(pages: DataFrame) -> DataFrame:
    """Build the brand dimension: one row per id, with its occurrence and variant counts."""
    return deduplicate_brands(explode_brands(pages))


def build_brand_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a brand's records with unchanged name and description.

    The data can be heavily skewed toward one brand, so this avoids a window partitioned by brand. Records are
    numbered globally and compared with their predecessor by a self-join on the row number, which has no hot key.
    """
    brand_records = explode_brands(pages).filter(F.col("brand_id").isNotNull())
    indexed = row_index(
        brand_records, ["brand_id", "fetched_at", "page_id", "position"], "number"
    ).select(
        "number", "fetched_at", F.struct("brand_id", *_BRAND_ATTRIBUTES).alias("seen")
    )
    previous_records = indexed.selectExpr("number + 1 AS number", "seen AS seen_before")
    # The full join adds a sentinel change after the final record, which closes the last version.
    changed_records = indexed.join(previous_records, "number", "full").filter(
        "NOT seen <=> seen_before"
    )
    changes = row_index(
        changed_records.select("number", "seen.*", "fetched_at"), ["number"], "change"
    )

    next_changes = changes.selectExpr(
        "change - 1 AS change",
        "number AS next_number",
        "brand_id AS next_brand",
        "fetched_at AS next_at",
    )
    first_changes = changes.groupBy("brand_id").agg(
        F.min("change").alias("first_change")
    )
    return (
        lookup_join(changes, first_changes, "brand_id")
        .join(next_changes, "change")
        .select(
            "brand_id",
            (F.col("change") - F.col("first_change") + 1).alias("version_no"),
            *_BRAND_ATTRIBUTES,
            F.col("fetched_at").alias("valid_from"),
            F.when(F.col("next_brand") == F.col("brand_id"), F.col("next_at")).alias(
                "valid_to"
            ),
            (F.col("next_number") - F.col("number")).alias("sightings"),
        )
    )
