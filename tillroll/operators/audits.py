"""Data quality audits for missing, duplicate and inconsistent records in collection and unification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import basket_digest
from tillroll.operators.brands import explode_brands
from tillroll.operators.collection import page_count_aggregates
from tillroll.operators.receipts import flatten_receipts, keyed_listings, receipt_keys
from tillroll.operators.relational import drop_null_rows, union_sources
from tillroll.operators.skew import lookup_join

MATCHED = "matched"
OUTCOMES = {
    "listing": ("no_brand", "unknown_brand", "no_body", MATCHED),
    "body": ("no_listing", MATCHED),
    "header": ("no_lines", MATCHED),
    "line": ("no_header", MATCHED),
}
# Maximum allowed difference between a header total and the sum of its lines.
SUM_TOLERANCE = 0.01


def scrape_run_audit(pages: DataFrame, bodies: DataFrame) -> DataFrame:
    """Summarize each collection run: total and missing pages, and counts of fetched, pending and new keys."""
    missing_pages = F.max("page_num").cast("bigint") + 1 - F.count_distinct("page_num")
    total_pages, total_receipts = page_count_aggregates()
    runs = pages.groupBy("run_id").agg(
        total_pages, missing_pages.alias("missing_pages"), total_receipts
    )

    listing_counts = (
        keyed_listings(pages)
        .groupBy("receipt_key", "run_id")
        .agg(
            F.count("*").alias("listings"),
            F.min(F.struct("fetched_at", "page_id")).alias("first_listed"),
        )
    )
    keys = listing_counts.groupBy("receipt_key").agg(
        F.min_by("run_id", "first_listed").alias("first_run")
    )
    keys = keys.join(
        _flag_distinct_keys(bodies, "receipt_key", "has_body"), "receipt_key", "left"
    )
    key_counts = (
        lookup_join(listing_counts, keys, "receipt_key")
        .groupBy("run_id")
        .agg(
            F.sum("listings").alias("total_keys_processed"),
            F.sum(F.when(F.col("has_body"), F.col("listings"))).alias(
                "fiscal_records_fetched"
            ),
            F.count_if(F.col("has_body").isNull()).alias("pending_keys"),
            F.count_if(F.col("first_run") == F.col("run_id")).alias("new_keys"),
        )
    )
    return runs.join(key_counts, "run_id", "left").fillna(0, key_counts.columns[1:])


def classify_join_outcomes(
    pages: DataFrame, bodies: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Label every listing, body, header and line with its ``outcome`` in the joins that unify the sources.

    ``record`` holds the fields of an unmatched record as JSON, and is null for a matched one.
    """

    def with_match_flag(
        records: DataFrame, lookup_df: DataFrame, join_key: str, flag_col: str
    ) -> DataFrame:
        return lookup_join(
            records,
            _flag_distinct_keys(lookup_df, join_key, flag_col),
            join_key,
            "left",
        )

    def classify(kind: str, records: DataFrame, *required_cols: str) -> DataFrame:
        failures = (
            F.when(F.col(column).isNull(), outcome)
            for column, outcome in zip(required_cols, OUTCOMES[kind])
        )
        outcome = F.coalesce(*failures, F.lit(MATCHED))
        fields = F.struct(
            *(name for name in records.columns if not name.startswith("_"))
        )
        record = F.when(outcome != MATCHED, F.to_json(fields))
        return records.select(
            F.lit(kind).alias("record_kind"),
            outcome.alias("outcome"),
            record.alias("record"),
        )

    listings = with_match_flag(
        flatten_receipts(pages), explode_brands(pages), "brand_id", "_brand"
    )
    return union_sources(
        classify(
            "listing",
            with_match_flag(listings, bodies, "receipt_key", "_body"),
            "brand_id",
            "_brand",
            "_body",
        ),
        classify(
            "body",
            with_match_flag(bodies, receipt_keys(pages), "receipt_key", "_listing"),
            "_listing",
        ),
        classify(
            "header", with_match_flag(headers, lines, "check_id", "_lines"), "_lines"
        ),
        classify(
            "line", with_match_flag(lines, headers, "check_id", "_header"), "_header"
        ),
    )


def count_outcomes(unmatched: DataFrame, totals: dict[str, int]) -> DataFrame:
    """Count records per kind and possible outcome. Matched counts are ``totals`` minus the ``unmatched`` counts."""

    def build_baseline_row(kind: str, outcome: str) -> Column:
        count = F.lit(totals[kind] if outcome == MATCHED else 0).cast("bigint")
        return F.struct(
            F.lit(kind).alias("record_kind"),
            F.lit(outcome).alias("outcome"),
            count.alias("count"),
        )

    rows = F.array(
        *(
            build_baseline_row(kind, outcome)
            for kind, outcomes in OUTCOMES.items()
            for outcome in outcomes
        )
    )
    baseline_counts = unmatched.sparkSession.range(0, 1, 1, 1).select(F.inline(rows))
    unmatched_counts = unmatched.groupBy("record_kind", "outcome").count()
    matched_adjustments = unmatched_counts.withColumns(
        {"outcome": F.lit(MATCHED), "count": -F.col("count")}
    )
    all_counts = union_sources(baseline_counts, unmatched_counts, matched_adjustments)
    return all_counts.groupBy("record_kind", "outcome").agg(
        F.sum("count").alias("record_count")
    )


def rerun_inflation(pages: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return receipts whose lines are duplicated by reruns, with their number of distinct body versions."""
    listing_counts = (
        receipt_keys(pages).groupBy("receipt_key").agg(F.count("*").alias("listings"))
    )
    versions = bodies.groupBy("receipt_key", basket_digest().alias("digest")).count()
    body_counts = versions.groupBy("receipt_key").agg(
        F.sum("count").alias("bodies"), F.count("*").alias("body_versions")
    )
    copies = (F.col("listings") * F.col("bodies")).alias("copies")
    joined = listing_counts.join(body_counts, "receipt_key").select(
        "receipt_key", "listings", "bodies", copies, "body_versions"
    )
    return joined.filter(F.col("copies") > 1)


def reconcile_check_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each check's header total with the sum of its lines. ``status`` reports the first failed validation."""
    header_totals = (
        drop_null_rows(headers, ["check_id"])
        .groupBy("check_id")
        .agg(
            F.count("*").alias("header_count"),
            F.max("check_sum").alias("stated_sum"),
            F.min("check_sum").alias("lowest_sum"),
        )
    )
    amount = F.col("price") * F.col("item_count")
    line_totals = (
        drop_null_rows(lines, ["check_id"])
        .groupBy("check_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count(amount).alias("priced_count"),
            F.sum(amount).alias("line_sum"),
        )
    )
    status = (
        F.when(F.col("header_count").isNull(), "no_header")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("lowest_sum") != F.col("stated_sum"), "conflicting_headers")
        .when(
            F.col("stated_sum").isNull()
            | (F.col("priced_count") < F.col("line_count")),
            "incomplete",
        )
        .when(
            F.abs(F.col("stated_sum") - F.col("line_sum")) > SUM_TOLERANCE, "mismatch"
        )
        .otherwise("ok")
    )
    checks = header_totals.join(line_totals, "check_id", "full").fillna(
        {"line_count": 0}
    )
    return checks.select(
        "check_id", "stated_sum", "line_count", "line_sum", status.alias("status")
    )


def _flag_distinct_keys(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag_col, F.lit(True))
