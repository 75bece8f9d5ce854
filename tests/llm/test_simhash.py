"""Tests that SimHash fingerprints and groups match brute force and that blocking keys miss no close pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    read_table_rows,
    make_edge_case_rows,
    find_component_roots,
    split_words,
)
from tests.support.compare import assert_rows_equal
from tillroll.llm import simhash
from tillroll.llm.components import union_find
from tillroll.llm.queries import simhash_components


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def expected_hamming_components(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    return find_component_roots(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def expected_simhash_groups(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    roots = expected_hamming_components(
        {fingerprint for _, fingerprint in fingerprints}
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


def test_simhash_components_match_brute_force(spark, medium_dir):
    assert_rows_equal(
        simhash_components(spark, medium_dir),
        expected_simhash_groups(
            read_table_rows(medium_dir, "documents", "doc_id", "text")
        ),
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "Two  Words"), (2, "two\nwords")]
    documents_df = create_documents_df(spark, rows)
    groups_df = simhash.assign_simhash_groups(documents_df)
    assert_rows_equal(
        groups_df.selectExpr(
            "doc_id", "lpad(lower(hex(fingerprint)), 16, '0')", "component_id"
        ),
        expected_simhash_groups(rows),
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 900, 903, 904, 905, 906, 906, None)],
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
@pytest.mark.parametrize("count", [10, 10**6, 10**8, 10**11])
def test_close_pairs_share_blocking_key_and_pass_chain_filter(distance, count):
    ring = simhash.SegmentRing(distance)
    rng = random.Random(1)
    keys = ring.keys(count)
    for _ in range(200):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            all(
                (diff_bits & ring.mask(start, n)).bit_count() <= ring.budget(n)
                for n in range(ring.size)
            )
            for start, mask in keys
            if not diff_bits & mask
        )


def test_tiling_skewed_buckets_preserves_components(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    variants = (
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        for _ in range(400)
    )
    fingerprints = {value - 2**63 for value in variants}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (node, root)
        for node, root in expected_hamming_components(fingerprints).items()
        if node != root
    ]
    assert 50 < len(expected) < 390
    assert_rows_equal(
        simhash.find_hamming_components(fingerprints_df, 4, count=10**6), expected
    )


def test_union_find_handles_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 520)),
        (7, 7),
        (800, 800),
    ]
    components_df = union_find(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_rows_equal(
        components_df,
        [(node, 0) for node in range(1, 40)]
        + [(node, 500) for node in [*range(501, 520), 999]],
    )


def test_handles_empty_input(spark):
    assert simhash.assign_simhash_groups(create_documents_df(spark, [])).isEmpty()
