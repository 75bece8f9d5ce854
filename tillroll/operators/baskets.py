"""Market basket analysis: products that are frequently bought together.

Pair generation is quadratic in basket size. Three optimizations limit the cost while keeping the result exact:

* Products below the support threshold cannot be part of a frequent pair, so they are pruned.
* A frequent pair must also occur outside the ``threshold - 1`` largest baskets, so those generate no candidates.
  Each product has a membership bitmask for these baskets, and the number of shared bits is added to pair counts.
* Other large baskets are split into chunks, and chunk pairs are distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import row_index
from tillroll.operators.relational import drop_null_rows
from tillroll.operators.skew import find_hot_keys, lookup_join, get_shuffle_partitions
from tillroll.sources.scratch import checkpoint

CHUNK_PRODUCTS = 256
_BASKET_BITS = 16


def items_bought_together(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product name pairs that co-occur in at least ``min_baskets`` checks, with their counts and lift."""
    basket_items = checkpoint(
        drop_null_rows(
            lines.select("check_id", "name"), ["check_id", "name"]
        ).distinct()
    )
    sizes = checkpoint(basket_items.groupBy("check_id").count())
    largest_baskets = sizes.orderBy(F.desc("count"), "check_id").take(
        min(min_baskets - 1, _BASKET_BITS)
    )
    largest_basket_ids = [row.check_id for row in largest_baskets]
    products = _encode_frequent_products(basket_items, min_baskets, largest_basket_ids)

    candidate_items = basket_items.filter(~F.col("check_id").isin(*largest_basket_ids))
    pair_counts = (
        _generate_pairs(_chunk_baskets(candidate_items, products, sizes))
        .groupBy("code_a", "code_b")
        .count()
    )
    shared_bits = F.bit_count(
        F.col("code_a").bitwiseAND(F.col("code_b")) % (1 << _BASKET_BITS)
    )
    pairs = pair_counts.withColumn("together", F.col("count") + shared_bits)
    enriched_pairs = frequent_pairs = checkpoint(
        pairs.filter(F.col("together") >= min_baskets)
    )
    for side in "ab":
        product_lookup = products.toDF(
            *(f"{column}_{side}" for column in products.columns)
        )
        enriched_pairs = lookup_join(
            enriched_pairs,
            product_lookup,
            f"code_{side}",
            hot=find_hot_keys(frequent_pairs, f"code_{side}"),
        )
    lift = (
        F.col("together")
        * float(sizes.count())
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return enriched_pairs.select(
        "name_a", "name_b", "together", "count_a", "count_b", lift.alias("lift")
    )


def _encode_frequent_products(
    basket_items: DataFrame, min_baskets: int, largest_basket_ids: list[int]
) -> DataFrame:
    """Assign frequent products a ``code`` that sorts like ``name``; low bits flag membership in the largest baskets."""
    bits = (
        F.when(F.col("check_id") == basket_id, 1 << bit)
        for bit, basket_id in enumerate(largest_basket_ids)
    )
    counts = basket_items.groupBy("name").agg(
        F.count("*").alias("count"), F.bit_or(F.coalesce(*bits, F.lit(0))).alias("bits")
    )
    indexed = row_index(
        counts.filter(F.col("count") >= min_baskets), ["name"], "number"
    )
    return indexed.select(
        (F.shiftleft("number", _BASKET_BITS) + F.col("bits")).alias("code"),
        "name",
        "count",
    )


def _chunk_baskets(
    basket_items: DataFrame, products: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Split each basket's frequent products into sorted arrays of up to roughly ``CHUNK_PRODUCTS`` codes."""
    large_baskets = sizes.filter(F.col("count") > CHUNK_PRODUCTS)
    chunk_counts = large_baskets.select(
        "check_id", F.ceil(F.col("count") / CHUNK_PRODUCTS).alias("chunks")
    )
    encoded = lookup_join(basket_items, products.select("name", "code"), "name")
    with_chunk_counts = lookup_join(
        encoded,
        chunk_counts,
        "check_id",
        "left",
        find_hot_keys(basket_items, "check_id"),
    ).fillna({"chunks": 1})
    chunk_id = F.pmod(F.xxhash64("code"), F.col("chunks")).alias("chunk")
    return with_chunk_counts.groupBy("check_id", "chunks", chunk_id).agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )


def _generate_pairs(chunks: DataFrame) -> DataFrame:
    """Generate product pairs within and across the chunks of each basket, with the smaller code first."""
    exploded = chunks.select("codes", F.posexplode("codes").alias("place", "code_a"))
    following_codes = F.slice("codes", F.col("place") + 2, F.array_size("codes"))
    intra_chunk_pairs = exploded.select(
        "code_a", F.explode(following_codes).alias("code_b")
    )

    replicated = chunks.filter("chunks > 1").withColumn(
        "other", F.explode(F.expr("sequence(0, chunks - 1)"))
    )
    join_keys = ["check_id", "low", "high"]
    left_chunks = replicated.filter("chunk < other").selectExpr(
        "check_id", "chunk low", "other high", "codes ours"
    )
    right_chunks = replicated.filter("chunk > other").selectExpr(
        "check_id", "other low", "chunk high", "codes theirs"
    )
    chunk_pairs = left_chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), *join_keys
    ).join(right_chunks, join_keys)
    cross_chunk_pairs = chunk_pairs.selectExpr(
        "explode(ours) AS one", "theirs"
    ).selectExpr("one", "explode(theirs) AS other")
    return intra_chunk_pairs.union(
        cross_chunk_pairs.select(F.least("one", "other"), F.greatest("one", "other"))
    )
