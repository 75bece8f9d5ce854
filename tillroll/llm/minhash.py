"""Character shingling, MinHash LSH banding and exact Jaccard similarity for lines, using only built-in functions.

A line's signature consists of its smallest shingle hashes (Broder's bottom-k MinHash), which costs one hash per
shingle instead of one per shingle and permutation. A band is a run of consecutive signature values. Band starts are
content-defined, so an edit does not shift the other bands. Each band matches between two lines with a probability
of about ``similarity ** ROWS_PER_BAND``; at a similarity of 0.8, over 99% of pairs share at least one band.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BANDS = 16
ROWS_PER_BAND = 4
SIGNATURE_SIZE = NUM_BANDS * ROWS_PER_BAND
# Number of 64-bit words in a sketch.
SKETCH_WORDS = 32

# Hash 32 shingles per row so that the work runs in generated code. A higher-order function would be interpreted,
# at eight times the cost, and aggregating one row per shingle would cost as much again.
_HASH_COLUMNS = [f"hash_{i}" for i in range(32)]
# 31-bit hashes suffice for signatures, which only generate candidate pairs. Similarity uses 64-bit hashes.
_SHORT_HASH = "shiftrightunsigned(hash({}), 1)"
_FULL_HASH = "xxhash64({})"
# Expected number of a line's hashes below its cutoff: 1.5 times the signature size.
_EXPECTED_SMALL_HASHES = SIGNATURE_SIZE * 3 // 2
# Number of smallest hashes to take before deduplication; almost always enough for a full signature.
_NUM_SMALLEST_HASHES = SIGNATURE_SIZE * 5 // 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def to_code_units(line: Column | str) -> Column:
    """Encode a line as UTF-16 so substrings can be taken by offset. A surrogate pair counts as two characters."""
    return F.encode(line, "UTF-16BE")


def with_signatures(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Replace the ``units`` column with the MinHash ``signature`` and its LSH band keys, ``bands``.

    ``id`` must be unique. A line shorter than a shingle is treated as a single shingle.
    """
    extra_cols = [name for name in lines.columns if name not in ("id", "units")]
    payload = F.col("head")
    fraction = F.least(
        _EXPECTED_SMALL_HASHES / _shingle_count(F.col("units"), shingle_chars), F.lit(1)
    )
    # The cutoff is never null. Coalescing marks it non-nullable, so Spark sorts the hashes as unboxed integers.
    cutoff = F.coalesce((fraction * (2**31 - 1)).cast("int"), F.lit(0))

    # Collect only the hashes below the cutoff. Mask the others to -1 with the sign bit, because comparing random
    # values causes branch mispredictions. A line's other columns are attached to its last block only.
    hashed = _with_shingle_hashes(
        lines.withColumn("highest", cutoff - 1), shingle_chars, _SHORT_HASH
    )
    masked = F.array(
        *(
            F.expr(f"{name} | shiftright(highest - {name}, 31)")
            for name in _HASH_COLUMNS
        )
    )
    last_block_payload = F.when(
        F.col("remaining") <= len(_HASH_COLUMNS), F.struct("units", *extra_cols)
    )
    blocks = hashed.select(
        "id", "remaining", masked.alias("block"), last_block_payload.alias("head")
    )
    # The aggregation needs this sort anyway. Filtering after it generates a short method that JIT-compiles better.
    blocks = blocks.sortWithinPartitions("id").withColumn(
        "block", F.array_remove(_trimmed_block(), -1)
    )
    sorted_hashes = F.sort_array(F.flatten(F.collect_list("block")))
    grouped = blocks.groupBy("id").agg(
        F.first(payload, True).alias("head"), sorted_hashes.alias("ranked")
    )
    grouped = grouped.withColumn(
        "small", _distinct_prefix("ranked", _NUM_SMALLEST_HASHES)
    )

    # A repetitive line can end up with too few distinct hashes; fall back to rehashing all of its shingles.
    rehash = (F.size("small") < SIGNATURE_SIZE) & (
        _shingle_count(payload["units"], shingle_chars) > _NUM_SMALLEST_HASHES
    )
    hashes = F.when(
        rehash, F.sort_array(_distinct_shingle_hashes("head.units", shingle_chars))
    ).otherwise(F.col("small"))
    signature = F.slice(hashes, 1, SIGNATURE_SIZE)
    signatures = grouped.select(
        "id",
        *(payload[name].alias(name) for name in extra_cols),
        signature.alias("signature"),
    )
    return _with_band_keys(signatures)


def explode_bands(signatures: DataFrame) -> DataFrame:
    """Explode each line into about ``NUM_BANDS`` rows, one per bucket ``key``, and drop ``signature`` and ``bands``."""
    # With a plain explode, the optimiser would recompute every signature just to check that it is non-empty.
    return signatures.select("*", F.explode_outer("bands").alias("key")).drop(
        "signature", "bands"
    )


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_chars: int
) -> DataFrame:
    """Return ``a``, ``b`` and ``is_similar``: whether the pair's exact Jaccard similarity is at least ``threshold``.

    ``texts`` provides the ``id`` and ``units`` of each line.
    """
    pair_texts = (
        pairs.withColumn("id", F.explode(F.array("a", "b")))
        .join(texts, "id")
        .repartition("a", "b")
    )
    hash_lists = (
        F.expr(f"flatten(collect_list(if(id = {side}, block, NULL))) AS in_{side}")
        for side in ("a", "b")
    )
    grouped = (
        _with_hash_blocks(pair_texts, shingle_chars).groupBy("a", "b").agg(*hash_lists)
    )

    # array_distinct preserves first-occurrence order, so the separator's position gives the distinct count of line a.
    unions = grouped.selectExpr(
        "a", "b", "in_b", "array_distinct(concat(in_a, array(0L), in_b)) AS united"
    )
    union_size = F.size("united") - 1
    size_a = F.array_position("united", 0) - 1

    def is_similar(hashes_b: Column) -> Column:
        return (size_a + F.size(hashes_b) - union_size) / union_size >= threshold

    # Counting line b without deduplicating gives an upper bound on the similarity that prunes most dissimilar pairs.
    return unions.select(
        "a",
        "b",
        (is_similar(F.col("in_b")) & is_similar(F.array_distinct("in_b"))).alias(
            "is_similar"
        ),
    )


def build_sketches(texts: DataFrame, shingle_chars: int) -> DataFrame:
    """Return ``id`` and ``sketch``: a line's distinct shingle count and a bitmap where each shingle toggles one bit."""
    blocks = _with_hash_blocks(texts.repartition("id"), shingle_chars)
    hash_sets = blocks.groupBy("id").agg(
        _collect_distinct_hashes(F.col("block")).alias("hashes")
    )
    words = hash_sets.select("id", F.explode("hashes").alias("h")).groupBy(
        "id", F.pmod("h", SKETCH_WORDS).alias("word")
    )
    words = words.agg(
        F.count("*").alias("size"),
        F.bit_xor(F.expr("shiftleft(1L, int(h >>> 58))")).alias("bits"),
    )
    word_indices = F.sequence(F.lit(0), F.lit(SKETCH_WORDS - 1))
    bitmap = let(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))),
        lambda bits_by_word: F.transform(
            word_indices, lambda i: F.coalesce(bits_by_word[i], F.lit(0))
        ),
    )
    return words.groupBy("id").agg(
        F.struct(F.sum("size").alias("size"), bitmap.alias("bitmap")).alias("sketch")
    )


def may_reach_threshold(threshold: float, left: Column, right: Column) -> Column:
    """Prefilter a pair of sketches with no false negatives: each differing bit implies an unshared shingle."""
    bit_diffs = [
        F.bit_count(left["bitmap"][i].bitwiseXOR(right["bitmap"][i]))
        for i in range(SKETCH_WORDS)
    ]
    max_distance = (left["size"] + right["size"]) * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )
    # Short-circuit on the first quarter of the bitmap, which already prunes most pairs.
    return (reduce(add, bit_diffs[: SKETCH_WORDS // 4]) <= max_distance) & (
        reduce(add, bit_diffs) <= max_distance
    )


def _with_band_keys(signatures: DataFrame) -> DataFrame:
    """Add ``bands``. A band always starts at index 0. Bands wrap around, so a short signature has one per value."""
    size = F.size("signature")
    wraparound = F.array(
        *(F.col("signature")[i % size] for i in range(ROWS_PER_BAND - 1))
    )
    padded = signatures.withColumns(
        {"_ring": F.concat("signature", wraparound), "_size": size}
    )

    def key_sql(i: int) -> str:
        band_hash = f"xxhash64(slice(_ring, {i + 1}, {ROWS_PER_BAND}))"
        return (
            f"if({i} < _size AND (get(_ring, {i}) & 255) * _size < {256 * NUM_BANDS}, {band_hash}, 0L)"
            if i
            else band_hash
        )

    return padded.withColumn(
        "bands", _array_without(map(key_sql, range(SIGNATURE_SIZE)), "0L")
    ).drop("_ring", "_size")


def _distinct_prefix(column: str, count: int) -> Column:
    """Deduplicate the first ``count`` hashes of a sorted array. Duplicates are adjacent, so no set is needed."""
    masked = (
        f"if(get({column}, {i}) > get({column}, {i - 1}), get({column}, {i}), -1)"
        for i in range(1, count)
    )
    return _array_without([f"coalesce(get({column}, 0), -1)", *masked], "-1")


def _array_without(values: Iterable[str], sentinel: str) -> Column:
    return F.expr(f"array_remove(array({', '.join(values)}), {sentinel})")


def _shingle_count(units: Column, shingle_chars: int) -> Column:
    return F.greatest(F.shiftright(F.length(units), 1) - (shingle_chars - 1), F.lit(1))


def _with_shingle_hashes(
    lines: DataFrame, shingle_chars: int, hash_sql: str
) -> DataFrame:
    """Explode lines into shingle blocks, each with ``_HASH_COLUMNS`` and the count ``remaining`` from its start."""
    counted = lines.withColumn(
        "shingles", _shingle_count(F.col("units"), shingle_chars)
    )
    blocks = counted.withColumn(
        "at",
        F.explode(
            F.sequence(F.lit(0), F.col("shingles") - 1, F.lit(len(_HASH_COLUMNS)))
        ),
    )
    chunk = F.substring(
        "units", 2 * F.col("at") + 1, 2 * (len(_HASH_COLUMNS) + shingle_chars)
    )
    chunks = blocks.withColumns(
        {"piece": F.coalesce(chunk, F.lit(b"")), "remaining": F.expr("shingles - at")}
    )
    shingles = (
        f"substring(piece, {2 * i + 1}, {2 * shingle_chars})"
        for i in range(len(_HASH_COLUMNS))
    )
    return chunks.selectExpr(
        "*",
        *(
            f"{hash_sql.format(expr)} AS {name}"
            for expr, name in zip(shingles, _HASH_COLUMNS)
        ),
    )


def _with_hash_blocks(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Compute the 64-bit hashes of all shingles, with one ``block`` array per row."""
    hashed = _with_shingle_hashes(lines, shingle_chars, _FULL_HASH)
    return hashed.withColumn("block", F.array(*_HASH_COLUMNS)).withColumn(
        "block", _trimmed_block()
    )


def _trimmed_block() -> Column:
    """Return ``block`` without the entries past the end of its line."""
    return F.expr(
        f"if(remaining < {len(_HASH_COLUMNS)}, slice(block, 1, remaining), block)"
    )


def _collect_distinct_hashes(block: Column) -> Column:
    """Aggregate a group's blocks into an array of distinct hashes."""
    return F.array_distinct(F.flatten(F.collect_list(block)))


def _distinct_shingle_hashes(units: str, shingle_chars: int) -> Column:
    starts = f"sequence(1, length(held) - {2 * shingle_chars - 1}, 2)"
    hash_sql = _SHORT_HASH.format(f"substring(held, start, {2 * shingle_chars})")
    return F.array_distinct(
        F.expr(
            f"transform(array({units}), held -> transform({starts}, start -> {hash_sql}))[0]"
        )
    )
