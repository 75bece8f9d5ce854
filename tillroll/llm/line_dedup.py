"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations.

Exact duplicates are merged first. Distinct lines that share a MinHash band are then compared exactly, and only the
earliest occurrence in each connected component of similar lines is retained. Since only the components matter,
all-pairs comparison is unnecessary: a bucket's lines are compared with a few pivots at a time, until all remaining
lines belong to one component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import union_find, with_root
from tillroll.llm.documents import doc_key, packed
from tillroll.llm.minhash import (
    NUM_BANDS,
    to_code_units,
    may_reach_threshold,
    let,
    build_sketches,
    explode_bands,
    with_signatures,
    verify_candidate_pairs,
)
from tillroll.llm.steps import stored, materialize_and_count
from tillroll.operators.skew import find_hot_keys, get_shuffle_partitions
from tillroll.sources.scratch import configured

# Pivot quota per bucket for the round after the initial pivot. It grows by a factor of 16 in each later round.
PIVOTS = 64
# Large buckets are split into tiles of about this many lines for the join with their pivots.
TILE_LINES = 256
# Approximate number of bands per sorted list and per task when searching for duplicate band keys.
LIST_BANDS = 1 << 18
TASK_BANDS = 1 << 21

_HASHING_SETTINGS = {
    # List aggregation eventually falls back to sorting anyway; starting with hash aggregation would sort twice.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # The JVM does not JIT-compile methods above this size, and the block and sketch expressions are long.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Intermediate tables hold hashes, for which Parquet would build dictionaries only to fall back to plain encoding.
_TABLE_SETTINGS = {"parquet.enable.dictionary": "false"}
# A 4 MB Bloom filter drops most unmatched rows before a join's shuffle.
_BLOOM_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(1 << 23),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(1 << 23),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 25),
}


def dedup_lines(
    documents: DataFrame, threshold: float = 0.8, shingle_chars: int = 9
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, original line count ``n_lines`` and ``n_removed``.

    Lines are split on ``\\n`` and linked if their character shingle sets have a Jaccard similarity of at least
    ``threshold``; the bands are tuned for thresholds of 0.8 and above. Each connected component retains its first
    line, ordered by ``doc_id`` (nulls last) and position. Lines and shingles are identified by 64-bit hashes.

    Blank lines are treated as formatting: they are always retained and never counted. Null and empty texts are
    unchanged, and lines of any length are shingled in full. Duplicate rows count as one document and each gets the
    same result. Empty input produces an empty result.
    """
    cleaned = _with_cleaned_text(
        documents.select("doc_id", "text"), threshold, shingle_chars
    )
    return cleaned.select("doc.doc_id", "cleaned.*")


def drop_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, shingle_chars: int = 9
) -> DataFrame:
    """Deduplicate as in :func:`dedup_lines`, preserving all columns and dropping documents that lose every line."""
    cleaned = _with_cleaned_text(documents, threshold, shingle_chars)
    should_keep = F.col("numbers").isNotNull() | _is_blank(
        F.coalesce("row.text", F.lit(""))
    )
    updated_row = F.col("row").withField("text", F.col("cleaned.text"))
    return cleaned.filter(should_keep).select(updated_row.alias("row")).select("row.*")


def _with_cleaned_text(
    documents: DataFrame, threshold: float, shingle_chars: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_chars < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_chars positive"
        )
    texts = documents.select(doc_key(), "text")
    with configured(documents.sparkSession, _TABLE_SETTINGS):
        retained_lines = _find_retained_lines(texts, threshold, shingle_chars)
    cleaned = let(
        F.split(F.coalesce("row.text", F.lit("")), "\n"), _filter_lines_by_number
    )
    return (
        packed(documents)
        .join(retained_lines.hint("shuffle_hash"), "doc", "left")
        .withColumn("cleaned", cleaned)
    )


def _find_retained_lines(
    texts: DataFrame, threshold: float, shingle_chars: int
) -> DataFrame:
    """Return the retained line ``numbers`` for each ``doc`` that retains at least one line."""
    hashed_lines = with_signatures(_distinct_lines(texts), shingle_chars).drop(
        "signature"
    )
    lines = stored(
        hashed_lines,
        {
            **_HASHING_SETTINGS,
            "spark.sql.files.maxRecordsPerFile": str(TASK_BANDS // NUM_BANDS),
        },
    )
    candidates = _candidates(lines)
    forest = _find_connected_components(
        _find_bucket_members(candidates),
        _fetch_line_texts(texts, candidates),
        threshold,
        shingle_chars,
    )
    with_roots = with_root(candidates.select("id", "first"), forest, "id")
    earliest = with_roots.groupBy("root").agg(F.min_by("id", "first").alias("id"))
    retained_lines = _group_line_numbers_by_document(
        lines, but=candidates.join(earliest, "id", "left_anti")
    )
    return stored(retained_lines.filter("size(numbers) > 0"), _HASHING_SETTINGS)


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's ``id``, ``units``, number of ``copies`` and ``first`` position."""
    occurrences = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    deduplicated = (
        occurrences.filter(~_is_blank(F.col("line")))
        .groupBy(F.xxhash64("line").alias("id"))
        .agg(
            F.min(F.struct("doc", "number", "line")).alias("at"),
            F.count("*").alias("copies"),
        )
    )
    first_position = F.struct("at.doc", "at.number")
    return deduplicated.select(
        "id",
        to_code_units("at.line").alias("units"),
        "copies",
        first_position.alias("first"),
    )


def _candidates(lines: DataFrame) -> DataFrame:
    """Return lines that may share a bucket, with only their candidate ``bands``. There are no false negatives."""
    collisions = (
        _find_colliding_bands(lines)
        .withColumn("tag", _low_32_bits(F.col("mark")))
        .repartition("tag")
    )
    collisions = _materialise_lookup(
        collisions.groupBy("tag").agg(F.collect_list("mark").alias("marks")), "marks"
    )
    matched_lines = lines.withColumn("tag", _low_32_bits(F.col("id"))).join(
        collisions, "tag"
    )
    shared_bands = F.filter(
        "bands", lambda key: F.array_contains("marks", _pack_band(key))
    )
    candidates = stored(
        matched_lines.select("id", "copies", "first", shared_bands.alias("bands")),
        _BLOOM_FILTER_SETTINGS,
    )
    return candidates.filter("size(bands) > 0")


def _materialise_lookup(df: DataFrame, array_col: str) -> DataFrame:
    """Materialise the small side of a join that runs under ``_BLOOM_FILTER_SETTINGS``.

    It grows with the corpus, so it is never broadcast; a shuffle hash join avoids sorting the large side. Spark only
    derives a Bloom filter from a side that has a filter predicate.
    """
    return (
        stored(df, _HASHING_SETTINGS).filter(F.size(array_col) > 0).hint("shuffle_hash")
    )


def _find_colliding_bands(lines: DataFrame) -> DataFrame:
    """Return the packed value (``mark``) of every band with a duplicate key, plus a few false positives.

    Nearly all keys are unique, and with one row each the row overhead would far exceed the payload. Bands are
    therefore shuffled as integer arrays, where sorting makes equal keys adjacent. Hot keys are known duplicates and
    skip this step.
    """
    key = F.col("key")
    band_count = lines.count() * NUM_BANDS
    bands = explode_bands(lines).select(key, _pack_band(key).alias("mark"))
    is_hot = key.isin(*find_hot_keys(bands, "key"))
    grouped = bands.filter(~is_hot).groupBy(
        _low_32_bits(key) % (band_count // LIST_BANDS + 1)
    )
    sorted_bands = grouped.agg(F.sort_array(F.collect_list("mark")).alias("marks"))
    exploded = sorted_bands.select(
        "marks", F.posexplode_outer("marks").alias("at", "mark")
    )
    shared_bands = exploded.filter(
        "(mark ^ get(marks, at - 1)) >>> 32 = 0 OR (mark ^ get(marks, at + 1)) >>> 32 = 0"
    )
    settings = {
        # Without whole-stage codegen, the array is copied for every exploded element.
        "spark.sql.codegen.wholeStage": "true",
        # Lists built by hash aggregation cannot spill, so keep the tasks on both sides of the shuffle small.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": TASK_BANDS // 8,
        "spark.sql.files.maxPartitionBytes": 8 * TASK_BANDS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * TASK_BANDS,
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(lines.sparkSession), band_count // TASK_BANDS + 1
        ),
    }
    collisions = shared_bands.select("mark").union(bands.filter(is_hot).select("mark"))
    return stored(collisions, {name: str(value) for name, value in settings.items()})


def _pack_band(key: Column) -> Column:
    """Pack a band into one integer: the high 32 bits of its key, then the low 32 bits of its line's ``id``."""
    return key.bitwiseAND(-(2**32)).bitwiseOR(_low_32_bits(F.col("id")))


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(2**32 - 1)


def _find_bucket_members(candidates: DataFrame) -> DataFrame:
    """Return ``key``, ``id``, ``size`` and ``pivot`` (the most frequent line) for buckets with multiple lines."""
    members = explode_bands(candidates).select("key", "id", "copies")
    pivot = F.max_by("id", F.col("copies") + F.col("id") / 2.0**65)
    pivots = members.groupBy("key").agg(
        pivot.alias("pivot"), F.count("*").alias("size")
    )
    return stored(members.join(stored(pivots.filter("size > 1")), "key").drop("copies"))


def _fetch_line_texts(texts: DataFrame, requested_lines: DataFrame) -> DataFrame:
    """Return the ``id`` and ``units`` of each requested line, read from its first occurrence."""
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform("numbers", lambda index: lines[index]),
    )
    positions = _materialise_lookup(
        _group_line_numbers_by_document(requested_lines), "numbers"
    )
    line_texts = (
        texts.join(positions, "doc")
        .select(F.explode(selected_lines).alias("line"))
        .distinct()
    )
    return stored(
        line_texts.select(
            F.xxhash64("line").alias("id"), to_code_units("line").alias("units")
        ),
        _BLOOM_FILTER_SETTINGS,
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_chars: int
) -> DataFrame:
    """Build the union-find forest of all similar lines that share a bucket."""

    def find_edges(pairs: DataFrame) -> DataFrame:
        distinct_pairs = pairs.select(
            F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")
        ).distinct()
        compared_pairs = verify_candidate_pairs(
            stored(distinct_pairs, _HASHING_SETTINGS), texts, threshold, shingle_chars
        )
        return (
            stored(compared_pairs, _HASHING_SETTINGS)
            .filter("is_similar")
            .select("a", "b")
        )

    members = members.filter("id != pivot")
    forest = union_find(find_edges(members))
    sketches = None
    pivot_quota = PIVOTS
    members = members.filter("size > 2")
    while (members := _with_next_pivots(members, forest, pivot_quota)) is not None:
        if sketches is None:
            sketches = stored(
                build_sketches(texts.join(members, "id", "left_semi"), shingle_chars),
                _HASHING_SETTINGS,
            )
        forest = union_find(
            find_edges(
                _generate_candidate_pairs(members.join(sketches, "id"), threshold)
            ),
            forest,
        )
        members = members.filter("NOT is_pivot")
        pivot_quota = 16 * pivot_quota
    return forest


def _with_next_pivots(
    members: DataFrame, forest: DataFrame, pivot_quota: int
) -> DataFrame | None:
    """Return the members of buckets that still span multiple components, or None if there are none.

    The next pivots are sampled from outside each bucket's largest component and flagged with ``is_pivot``.
    """
    with_roots = with_root(members.select("key", "id"), forest, "id")
    buckets = (
        with_roots.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("root", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.ceil(F.sum("count") / TILE_LINES).alias("tiles"),
        )
    )
    unresolved_buckets, count = materialize_and_count(buckets.filter("strays > 0"))
    is_pivot = (F.col("root") != F.col("largest")) & (
        F.pmod(F.xxhash64("id"), "strays") < pivot_quota
    )
    return (
        stored(
            with_roots.join(unresolved_buckets, "key").withColumn("is_pivot", is_pivot)
        )
        if count
        else None
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each pivot with the lines in its bucket that belong to another component and pass the sketch filter."""
    pivots = members.filter("is_pivot").select(
        "key",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.col("id").alias("pivot"),
        F.col("root").alias("pivot_root"),
        F.col("sketch").alias("pivot_sketch"),
    )
    pairs = members.withColumn("tile", F.pmod("id", "tiles")).join(
        pivots, ["key", "tile"]
    )
    is_new_pair = F.expr("root != pivot_root AND (NOT is_pivot OR id < pivot)")
    return pairs.filter(
        is_new_pair
        & may_reach_threshold(threshold, F.col("sketch"), F.col("pivot_sketch"))
    )


def _group_line_numbers_by_document(
    lines: DataFrame, but: DataFrame | None = None
) -> DataFrame:
    """Collect the line ``numbers`` of ``first`` occurrences per ``doc``, excluding the lines in ``but``."""
    positions = lines.select("first", F.lit(True).alias("is_wanted"))
    line_number = F.col("first.number")
    line_numbers = F.collect_list(line_number)
    if but is not None:
        positions = positions.union(but.select("first", F.lit(False)))
        line_numbers = F.array_except(
            line_numbers, F.collect_list(F.when(~F.col("is_wanted"), line_number))
        )
    # A document's lines are spread across partitions, so partial aggregation before the shuffle would gain little.
    # The grouping keys sort much faster with a leading numeric column.
    positions = positions.withColumns(
        {"text_hash": F.col("first.doc.text_hash"), "doc": F.col("first.doc")}
    )
    grouped = positions.repartition("doc").groupBy("text_hash", "doc")
    return grouped.agg(line_numbers.alias("numbers")).select("doc", "numbers")


def _filter_lines_by_number(lines: Column) -> Column:
    """Rebuild the text from blank lines and those in ``numbers``, and count the original non-blank and removed lines."""
    line_numbers = F.coalesce("numbers", F.array())
    blank_indices = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1), lambda index: _is_blank(lines[index])
    )

    def build_result(retained_indices: Column) -> Column:
        text = F.when(
            F.col("row.text").isNotNull(),
            F.array_join(
                F.transform(retained_indices, lambda index: lines[index]), "\n"
            ),
        )
        removed_count = (F.size(lines) - F.size(retained_indices)).cast("bigint")
        return F.struct(
            text.alias("text"),
            (removed_count + F.size(line_numbers)).alias("n_lines"),
            removed_count.alias("n_removed"),
        )

    return let(F.sort_array(F.concat(line_numbers, blank_indices)), build_result)


def _is_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) == ""
