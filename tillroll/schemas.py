"""Declared schemas of the input tables and the columns of the unified purchase line."""

RECEIPT_PAGES_SCHEMA = """
    page_id bigint, run_id bigint, page_num int, fetched_at timestamp_ntz,
    receipts array<struct<
        receipt_key: string, brand_id: bigint, created_date: string, inn: string, kkt_owner: string>>,
    brands array<struct<id: bigint, name: string, description: string>>,
    has_more boolean
"""

FISCAL_DOCS_SCHEMA = """
    body_id bigint, receipt_key string, fetched_at timestamp_ntz,
    line_items array<struct<name: string, price: double, quantity: double>>
"""

INPUT_SCHEMAS = {
    "receipt_pages": RECEIPT_PAGES_SCHEMA,
    "fiscal_docs": FISCAL_DOCS_SCHEMA,
    "check_headers": "check_id bigint, shop_name string, check_datetime string, check_sum double",
    "check_lines": "check_id bigint, name string, category string, price double, item_count double",
    "json_drops": "line_id bigint, feed string, raw_text string",
    "csv_drops": "file_id bigint, feed string, raw_text string",
    "name_vectors": "name_id bigint, name string, category string, embedding array<float>",
    "encoder_grams": "gram string, weights array<float>",
    "sentence_model": "file_id bigint, file_name string, content binary",
    "type_updates": "update_id bigint, name string, category string, decided_at timestamp_ntz",
    "lookup_requests": "request_id bigint, receipt_key string",
    "browse_requests": """
        request_id bigint, kind string, date_from date, date_to date, inn string, kkt_owner string,
        page_num int, search_text string, page_offset int, page_size int
    """,
}

# Purchase columns shared by both sources, and lineage columns that identify each line's source record.
PURCHASE_COLUMNS = (
    "timestamp",
    "brand_name",
    "brand_type",
    "item",
    "item_price",
    "item_quantity",
    "item_type",
    "total",
)
LINEAGE_COLUMNS = ("source", "source_key", "line_no")
