"""Tests that line deduplication matches an all-pairs comparison, has high LSH recall, and uses no Python UDFs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    read_table_rows,
    make_edge_case_rows,
    prose,
    find_component_roots,
    split_words,
)
from tests.support.compare import assert_rows_equal
from tillroll.llm import line_dedup, minhash, steps
from tillroll.llm.minhash import (
    SIGNATURE_SIZE,
    to_code_units,
    explode_bands,
    with_signatures,
)
from tillroll.llm.queries import deduplicated_lines
from tillroll.operators import skew


def get_shingles(line):
    return {line[start : start + 9] for start in range(max(len(line) - 8, 1))}


def expected_line_dedup(rows):
    first_occurrences = {}
    inverted_index = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line_number, line in enumerate((text or "").split("\n")):
            first_occurrences.setdefault(line, (doc_id, text, line_number))
    shingle_sets = [get_shingles(line) for line in first_occurrences]
    locations = list(first_occurrences.values())
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indexes in inverted_index.values() for pair in combinations(indexes, 2)
    )
    edges = (
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap) >= 0.8
    )
    canonical_locations = {
        locations[root]
        for root in find_component_roots(range(len(shingle_sets)), edges).values()
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        deduped_lines = [
            line
            for i, line in enumerate(lines)
            if not split_words(line) or (doc_id, text, i) in canonical_locations
        ]
        yield doc_id, text and "\n".join(deduped_lines), sum(
            bool(split_words(line)) for line in lines
        ), len(lines) - len(deduped_lines)


def test_deduplicates_sample_dataset_without_python_udfs(spark, small_dir, monkeypatch):
    intermediate_dfs = []
    original_as_parquet = steps.as_parquet
    monkeypatch.setattr(
        steps,
        "as_parquet",
        lambda df: intermediate_dfs.append(df) or original_as_parquet(df),
    )
    result_df = deduplicated_lines(spark, small_dir)
    assert_rows_equal(
        result_df,
        expected_line_dedup(read_table_rows(small_dir, "documents", "doc_id", "text")),
    )
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in [*intermediate_dfs, result_df]
    )
    assert not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cross")
    )


def test_handles_edge_cases_and_many_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PIVOTS", 3)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 4)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    rng = random.Random(0)
    original = prose("original", 50, line_words=50)
    rows = make_edge_case_rows(20_000) + [
        (1, "short\n\nshort\n \n" + "ha " * 500),
        (2, "ha " * 300),
        (3, "short"),
    ]
    for doc_id in range(10, 50):
        edited = list(original)
        for pos in rng.sample(range(0, len(edited), 20), rng.randint(1, 5)):
            edited[pos] = "#"
        rows.append((doc_id, "".join(edited) + "\n" + prose(doc_id, 9)))
    assert_rows_equal(
        line_dedup.dedup_lines(create_documents_df(spark, rows)),
        expected_line_dedup(rows),
    )


def test_signature_is_bottom_k_distinct_hashes_regardless_of_repetition(spark):
    rng = random.Random(2)
    segments = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéя ", k=size))
        for size in range(1, 400, 3)
    ]
    lines = [
        (segment * 9)[: int(len(segment) * repeats)]
        for segment in segments
        for repeats in (1, 1.3, 1.6, 2, 9)
    ]
    lines_df = spark.createDataFrame(
        enumerate(lines), "id long, text string"
    ).withColumn("units", to_code_units("text"))
    hashes_sql = (
        "transform(sequence(1, greatest(length(text) - 8, 1)), at -> hash({}) >>> 1)"
    )
    shingle_sql = "encode(substring(text, at, 9), 'UTF-16BE')"
    signature_rows = (
        with_signatures(lines_df, 9)
        .selectExpr("signature", hashes_sql.format(shingle_sql))
        .collect()
    )
    assert len(signature_rows) == len(lines)
    assert all(
        signature == sorted(set(hashes))[:SIGNATURE_SIZE]
        for signature, hashes in signature_rows
    )


def test_lsh_bands_have_high_recall_at_threshold(spark):
    rng, lines = random.Random(1), []
    for _ in range(1500):
        shingle_count = 5 * rng.choice([1, 2, 4, 8, 16, 32, 100])
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé ", k=shingle_count + 8))
        lines += [line, line[shingle_count // 5 :]]
    assert len(get_shingles(lines[1])) / len(get_shingles(lines[0])) == 0.8
    lines_df = create_documents_df(spark, enumerate(lines)).select(
        F.col("doc_id").alias("id"), to_code_units("text").alias("units")
    )
    bands = dict(
        explode_bands(with_signatures(lines_df, 9))
        .groupBy("id")
        .agg(F.collect_set("key"))
        .collect()
    )
    assert (
        sum(not set(bands[i]).isdisjoint(bands[i + 1]) for i in range(0, 3000, 2))
        / 1500
        >= 0.99
    )


def test_singleton_bands_are_not_materialized_as_rows(spark, monkeypatch):
    materialized_dfs = []
    original_as_parquet = steps.as_parquet
    monkeypatch.setattr(
        steps,
        "as_parquet",
        lambda df: materialized_dfs.append(original_as_parquet(df))
        or materialized_dfs[-1],
    )
    rows = [(doc_id, prose(doc_id, 25)) for doc_id in range(200)] + [
        (200, prose(0, 25) + "!")
    ]
    original_conf = spark.conf.getAll
    assert_rows_equal(
        line_dedup.dedup_lines(create_documents_df(spark, rows)),
        expected_line_dedup(rows),
    )
    assert max(df.count() for df in materialized_dfs) == len(rows)
    assert spark.conf.getAll == original_conf


def test_buckets_are_exact_when_keys_and_ids_share_high_or_low_32_bits(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LIST_BANDS", 512)
    monkeypatch.setattr(line_dedup, "TASK_BANDS", 512)
    rng = random.Random(3)
    values = [
        (high << 32) + low
        for high in range(-60, 60)
        for low in (0, 1, 5, 2**31, 2**32 - 1)
    ]
    lines = [
        (line_id, 1, pos, rng.sample(values, 3))
        for pos, line_id in enumerate(rng.sample(values, 150))
    ]
    bucket_sizes = Counter(key for *_, keys in lines for key in keys)
    expected = [
        (key, line_id, bucket_sizes[key])
        for line_id, *_, keys in lines
        for key in keys
        if bucket_sizes[key] > 1
    ]
    lines_df = spark.createDataFrame(
        lines, "id long, copies long, first int, bands array<long>"
    )
    assert_rows_equal(
        line_dedup._find_bucket_members(line_dedup._candidates(lines_df)).select(
            "key", "id", "size"
        ),
        expected,
    )


def test_pair_verification_is_exact_at_threshold_and_uses_distinct_shingles(spark):
    line = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyzé ", k=108))
    lines = [
        line,
        line[20:],
        line[21:],
        line * 3,
        line[:40] * 5,
        line[:40] * 2,
        line[:72],
        "short",
        "other",
    ]
    shingle_sets = [get_shingles(line) for line in lines]
    pairs = list(permutations(range(len(lines)), 2))
    assert len(shingle_sets[1]) / len(shingle_sets[0]) == 0.8
    lines_df = spark.createDataFrame(
        enumerate(lines), "id long, text string"
    ).withColumn("units", to_code_units("text"))
    verified_df = minhash.verify_candidate_pairs(
        spark.createDataFrame(pairs, "a long, b long"), lines_df, 0.8, 9
    )
    assert_rows_equal(
        verified_df,
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b])
                >= 0.8,
            )
            for a, b in pairs
        ],
    )


def test_handles_empty_input(spark):
    assert line_dedup.dedup_lines(create_documents_df(spark, [])).isEmpty()
