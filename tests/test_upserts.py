"""Tests that upserts have low write amplification and keep tables correct across repeated merges."""

import random

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    timestamp_at,
    make_body_row,
    create_df,
    make_listing_row,
    make_page_row,
)
from tillroll.plans import merging
from tillroll.plans.refreshing import ScrapedLines
from tillroll.sources import tables
from tillroll.sources.tables import Table
from tillroll.streaming import bodies, matching, pages

STORED, DELIVERED = range(3000), range(2990, 3010)


def listed(spark, keys):
    return create_df(
        spark,
        "receipt_pages",
        [make_page_row(keys.start, [make_listing_row(f"k{key}") for key in keys])],
    )


def fetched(spark, keys):
    return create_df(
        spark,
        "fiscal_docs",
        [make_body_row(keys.start, f"k{key}", f"item {key}") for key in keys],
    )


def create_check_lines_df(spark, keys):
    return create_df(
        spark, "check_lines", [(key, f"item {key}", None, 1.0, 1.0) for key in keys]
    )


def create_input_stream(spark, folder, name, df):
    df.write.json(f"{folder}/{name}", mode="append")
    return spark.readStream.schema(df.schema).json(f"{folder}/{name}")


def merge_bodies(spark, folder, keys):
    table = Table(spark, f"{folder}/table")
    if keys is STORED:
        return merging.store_current_bodies(fetched(spark, keys), table)
    lines = create_df(
        spark,
        "line_id bigint, raw_text string",
        [(key, f'{{"key": "k{key}"}}') for key in keys],
    )
    return merging.merge_body_delivery(
        lines, table, Table(spark, f"{folder}/quarantine")
    )


def merge_checks(spark, folder, keys):
    table = Table(spark, f"{folder}/table")
    headers = [(key, "А", None, 1.0) for key in keys]
    if keys is STORED:
        return merging.store_checks(
            create_df(spark, "check_headers", headers),
            create_check_lines_df(spark, keys),
            table,
        )
    csv_text = "\n".join(
        ["check_id,shop_name,datetime,sum", *(f"{key},Б,," for key in keys)]
    )
    header_files = create_df(spark, "file_id bigint, raw_text string", [(0, csv_text)])
    return merging.merge_check_delivery(
        header_files, header_files.limit(0), table, f"{folder}/quarantine"
    )


def decide_types(spark, folder, keys):
    table = Table(spark, f"{folder}/table")
    if keys is STORED:
        return merging.store_typed_lines(
            create_check_lines_df(spark, range(3010)), table
        )
    updates = create_df(
        spark,
        "type_updates",
        [(key, f"item {key}", "Чай", timestamp_at(1)) for key in keys],
    )
    return merging.merge_type_updates(updates, table).rows


def refresh_lines(spark, folder, keys):
    return ScrapedLines(spark, folder).load(listed(spark, keys), fetched(spark, keys))


def upsert_receipts(spark, folder, keys):
    return pages.upsert_receipts(
        create_input_stream(spark, folder, "pages", listed(spark, keys)),
        Table(spark, f"{folder}/table"),
    )


def match_bodies(spark, folder, keys):
    streams = (
        create_input_stream(spark, folder, make_df.__name__, make_df(spark, keys))
        for make_df in (listed, fetched)
    )
    return matching.match_bodies(
        *streams, Table(spark, f"{folder}/table"), Table(spark, f"{folder}/retries")
    )


def queue_names(spark, folder, keys):
    stream = create_input_stream(spark, folder, "bodies", fetched(spark, keys))
    empty_vectors = create_df(spark, "name_vectors", [])
    return bodies.enqueue_new_names(
        stream, empty_vectors, Table(spark, f"{folder}/table")
    )


@pytest.mark.parametrize(
    "job",
    [
        merge_bodies,
        merge_checks,
        decide_types,
        refresh_lines,
        upsert_receipts,
        match_bodies,
        queue_names,
    ],
)
def test_small_delivery_has_bounded_write_amplification(spark, tmp_path, job):
    job(spark, str(tmp_path), STORED)
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert job(spark, str(tmp_path), DELIVERED).count() == (
        3020 if job is match_bodies else 3010
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(tmp_path.rglob("*.parquet")) - initial_files
    )
    assert len(DELIVERED) <= rows_written <= 5 * len(DELIVERED)


def test_repeated_upserts_and_deletes_keep_rows_correct_and_folder_count_bounded(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path)
    rng = random.Random(0)
    schema = "key string, value bigint"
    expected = [
        (None, -1),
        *((f"k{key % 400}", rng.getrandbits(60)) for key in range(800)),
    ]
    table.replace(create_df(spark, schema, expected))
    for size in (3, 3, 3, 300, 3):
        rows = [
            (f"k{rng.randrange(10 * size)}", rng.getrandbits(60))
            for _ in range(2 * size)
        ] + [(None, size)]
        deleted_keys = {f"k{rng.randrange(30)}" for _ in range(5)}
        updates = create_df(spark, schema, rows).coalesce(1)
        deletes = create_df(spark, "key string", zip(deleted_keys))
        merged = table.upsert(updates, "key", removed=deletes)
        expected = [
            row
            for row in expected
            if row[0] not in deleted_keys | {key for key, _ in rows[:-1]}
        ] + rows
        assert_rows_equal(merged, expected)
        assert len(table.last_commit().folders) <= 2

    lookup_keys = create_df(
        spark, "key string", [("k1",), ("k399",), ("k399",), ("absent",), (None,)]
    )
    for limit in (10, 1):
        monkeypatch.setattr(tables, "FILTERED_KEYS", limit)
        assert_rows_equal(
            Table(spark, tmp_path).read_keys(lookup_keys),
            [row for row in expected if row[0] in ("k1", "k399")],
        )
    with pytest.raises(ValueError, match="keyed by"):
        table.append(create_df(spark, schema, []))
