"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Document sampling rates stay as close to 1 as possible in relative entropy, subject to each source's token target
and the copy limit. The solution is ``rate = min(max_copies, exp(tilt * size))``, where a source's ``tilt`` is the
Lagrange multiplier of its target. Rates therefore change most for long documents, which meets a target while affecting
the fewest documents. The multipliers minimise a convex dual whose gradient is the sampled tokens minus the target and
whose Hessian is diagonal. It is solved by Newton's method, with one aggregation over the corpus per iteration.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import null_safe_join_key
from tillroll.llm.steps import stored, materialize_and_count
from tillroll.llm.words import Words, slice_batches
from tillroll.operators.ordering import with_sliced_running_aggregates
from tillroll.operators.skew import find_hot_keys, lookup_join

# A DataFrame of ``source`` and ``weight``, or a function building one from the corpus's ``source`` and ``source_size``.
Weights = DataFrame | Callable[[DataFrame], DataFrame]

# Newton's method stops when every source is within this relative tolerance of its target.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100


def compute_sampling_rates(
    documents: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute each document's sampling rate and copy count from the weight of its ``source``.

    Returns ``doc_id``, ``source``, ``size`` (word count), the source's ``source_size`` and ``target``, and the
    document's ``rate`` and ``copies`` (the rate rounded up or down). ``budget`` times the total word count is
    allocated to sources by weight; each target is capped at ``max_copies`` times the source size and the excess is
    redistributed. A source's sampled word count is within half a document of its target. Results are deterministic.

    A null source is treated as a regular source; a source without a weight is not sampled. Null, empty or blank text
    has size 0 and is not sampled; long texts are not truncated. Duplicate rows each count and get the same number of
    copies, which widens the error bound to their combined size. ``doc_id`` may be null. Empty input gives empty output.
    """
    doc_sizes = stored(_with_size_and_draw(documents, F.col("doc_id")))
    plan = _build_sampling_plan(doc_sizes, weights, budget, max_copies)
    rates = _with_copies(lookup_join(doc_sizes, plan, "key"), max_copies)
    return rates.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    documents: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Resample documents per :func:`compute_sampling_rates`, adding or overwriting a 1-based ``copy`` column."""
    doc_sizes = stored(_with_size_and_draw(documents))
    plan = _build_sampling_plan(doc_sizes, weights, budget, max_copies)
    # Recomputing the word counts is cheaper than shuffling the texts to join them back.
    rows = lookup_join(
        _with_size_and_draw(documents, F.struct("*").alias("row")),
        plan,
        "key",
        hot=find_hot_keys(doc_sizes, "key"),
    )
    copy_number = F.explode(
        F.slice(F.sequence(F.lit(1), F.lit(max_copies)), 1, F.col("copies"))
    )
    replicated = _with_copies(rows, max_copies).select("row", copy_number.alias("copy"))
    return replicated.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _with_size_and_draw(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's source, join key, size and ``draw``, a deterministic pseudorandom number in (0, 1)."""
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12) + 0.5) / 2**52
    size = F.arrow_udf(_count_words, "bigint")("text")
    join_key = null_safe_join_key("source")
    return documents.select(
        *extra_cols,
        "source",
        join_key.alias("key"),
        size.alias("size"),
        draw.alias("draw"),
    )


def _count_words(texts: pa.Array) -> pa.Array:
    batches = slice_batches([pa.record_batch({"text": texts})], "text")
    return pa.array(
        np.concatenate(
            [np.zeros(0, np.int64), *(Words(batch["text"]).counts for batch in batches)]
        )
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Return one row per source with the parameters that determine its documents' copy counts."""
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    # Documents with the same source and size share a rate, so the solver only needs to scan this histogram.
    histogram = stored(
        doc_sizes.groupBy("key", "source", "size").agg(F.sum("size").alias("tokens"))
    )
    sources = histogram.groupBy("key", "source").agg(
        F.sum("tokens").alias("source_size"),
        F.max("size").alias("longest"),
        F.try_divide(
            F.sum(F.col("tokens").cast("double") * F.col("size")), F.sum("tokens")
        ).alias("typical"),
    )
    if not isinstance(weights, DataFrame):
        weights = weights(sources.select("source", "source_size"))
    weights = weights.groupBy(null_safe_join_key("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = stored(
        sources.join(weights.filter("weight > 0"), "key", "left").fillna(
            {"weight": 0.0}
        )
    )
    tilts = _solve_dual(
        histogram, _with_targets(weighted, budget, max_copies), max_copies
    )
    return stored(
        tilts.join(_rounding_cutoffs(doc_sizes, tilts, max_copies), "key", "left")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's token ``target``, redistributing the excess from capped sources to the others by weight."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        num_capped, total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = max(
            scale, (budget * total_tokens - (capped_tokens or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _solve_dual(histogram: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt`` by Newton's method in log-log space, which is near-linear for heavy-tailed sizes.

    The ``weak`` and ``strong`` columns bracket the root; a step that leaves the bracket falls back to bisection.
    """
    tilt, target, sampled, curvature = map(
        F.col, ("tilt", "target", "taken", "curvature")
    )
    log_ratio = F.coalesce(F.log(F.try_divide(target, "source_size")), F.lit(0.0))
    is_capped = target >= F.col("source_size") * max_copies
    initial_tilt = F.when(is_capped, math.log(max_copies) + 1).otherwise(
        log_ratio / F.col("typical")
    )
    state = sources.withColumns(
        {
            "tilt": initial_tilt,
            "weak": F.try_divide(log_ratio, "longest"),
            "strong": log_ratio,
        }
    )
    state = state.select("key", "source_size", "target", "tilt", "weak", "strong")

    expected_tokens = F.col("tokens") * _sampling_rate(max_copies)
    unconverged = F.abs(sampled - target) > TOLERANCE * target
    overshoots = (sampled - target) * tilt > 0
    inner_bound = F.when(overshoots, F.col("weak")).otherwise(tilt)
    outer_bound = F.when(overshoots, tilt).otherwise(F.col("strong"))
    newton = tilt * F.exp(
        F.try_divide((F.log(target) - F.log(sampled)) * sampled, tilt * curvature)
    )
    bisection = F.signum(tilt) * F.sqrt(inner_bound * outer_bound)
    next_tilt = (
        F.when(~unconverged, tilt)
        .when(F.abs(newton).between(F.abs(inner_bound), F.abs(outer_bound)), newton)
        .otherwise(bisection)
    )

    for _ in range(MAX_NEWTON_STEPS):
        moments = (
            histogram.join(state, "key")
            .groupBy(*state.columns)
            .agg(
                F.sum(expected_tokens).alias("taken"),
                F.sum(
                    F.when(
                        _sampling_rate(max_copies) < max_copies,
                        expected_tokens * F.col("size"),
                    )
                ).alias("curvature"),
            )
        )
        moments, num_unconverged = materialize_and_count(moments, unconverged)
        if not num_unconverged:
            return moments.select("key", "source_size", "target", "tilt")
        state = moments.withColumns(
            {"tilt": next_tilt, "weak": inner_bound, "strong": outer_bound}
        ).select(*state.columns)
    raise RuntimeError(
        f"{num_unconverged} sources missed their targets after {MAX_NEWTON_STEPS} Newton steps"
    )


def _rounding_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Return, per source, the largest Pareto sort key at which rounding up brings the total closer to the target."""
    candidates = lookup_join(doc_sizes.filter("size > 0"), tilts, "key").select(
        "key",
        "size",
        "target",
        _pareto_sort_key(max_copies).alias("place"),
        F.floor(_sampling_rate(max_copies)).alias("sure"),
    )
    candidates = candidates.withColumn("sure", F.col("sure") * F.col("size"))
    order = [F.asc_nulls_last("place"), "size"]
    totals = with_sliced_running_aggregates(
        candidates,
        ["key"],
        order,
        {"extra": ("sum", "size")},
        {"base": ("sum", "sure")},
    )
    return (
        totals.filter("base + extra - size / 2 <= target")
        .groupBy("key")
        .agg(F.max("place").alias("cutoff"))
    )


def _with_copies(docs_with_plan: DataFrame, max_copies: int) -> DataFrame:
    extra_copy = F.when(_pareto_sort_key(max_copies) <= F.col("cutoff"), 1).otherwise(0)
    rate = _sampling_rate(max_copies)
    return docs_with_plan.withColumns(
        {"rate": rate, "copies": F.floor(rate).cast("int") + extra_copy}
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when((F.col("size") > 0) & (F.col("target") > 0), capped_rate).otherwise(
        0.0
    )


def _pareto_sort_key(max_copies: int) -> Column:
    """Return the sort key for Pareto sampling (Rosén, 1997), or null for an integer rate.

    In this order, a rate is rounded up with a probability close to its fractional part.
    """
    fraction = _sampling_rate(max_copies) % 1
    draw = F.col("draw")
    return F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)
