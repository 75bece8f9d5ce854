"""Rule-based quality filtering at the document and host level.

A document that passes every rule is still dropped if most documents from its host fail. Raw failure rates are
unreliable for hosts with few documents, so rates are shrunk towards a beta prior fitted to all hosts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import doc_key, exclude_documents
from tillroll.llm.measures import TEXT_METRICS_SCHEMA, measure
from tillroll.llm.steps import stored
from tillroll.llm.words import map_texts
from tillroll.operators.skew import lookup_join

# Maps each rule name to a SQL predicate over the text metrics that is true when a document fails the rule.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    **BASE_RULES,
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
}

# Bounds the prior's effective sample size to between one and a million documents.
_CORRELATION_RANGE = (1e-6, 0.5)


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterised by its mean and effective sample size (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, num_failed: Column, num_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (num_failed + self.mean * self.strength) / (
            num_documents + self.strength
        )


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lowercased host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def evaluate_documents(
    documents: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    min_pass_ratio: float = 0.5,
) -> DataFrame:
    """Return each document's ``doc``, ``doc_id``, ``host``, text metrics, ``failed_rules`` and filter results.

    ``host_failure_rate`` is the smoothed fraction of the host's documents that fail any rule. ``host_rejected`` is
    true if the host's pass rate is below ``min_pass_ratio`` times the corpus pass rate. ``kept`` is true if no rule
    failed and the host is not rejected. For web pages, pass ``host=extract_domain("url")``.

    Null or empty text has no words and fails as too short; long texts are not truncated. Documents with a null host
    are not grouped, so only document-level rules apply and their host rate is null. Duplicate rows are each counted
    and returned. A rate exactly at the threshold passes. Empty input gives empty output.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics = map_texts(
        documents.select(doc_key(), host.alias("host"), "text"),
        measure,
        TEXT_METRICS_SCHEMA,
    )
    failures = F.array(
        *(F.when(F.expr(condition), name) for name, condition in rules.items())
    )
    rule_results = stored(metrics.withColumn("failed_rules", F.array_compact(failures)))
    host_results = evaluate_hosts(rule_results, list(rules), min_pass_ratio)
    joined = lookup_join(
        rule_results,
        host_results.select("host", "host_failure_rate", "host_rejected"),
        "host",
        "left",
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    is_accepted = (F.size("failed_rules") == 0) & ~host_rejected
    return joined.withColumns(
        {
            "doc_id": F.col("doc.doc_id"),
            "host_rejected": host_rejected,
            "kept": is_accepted,
        }
    )


def drop_rejected(documents: DataFrame, **options) -> DataFrame:
    """Return the documents that pass :func:`evaluate_documents`, preserving all their columns."""
    return exclude_documents(
        documents, evaluate_documents(documents, **options).filter(~F.col("kept"))
    )


def evaluate_hosts(
    rule_results: DataFrame, rule_names: list[str], min_pass_ratio: float
) -> DataFrame:
    """Return each host's document count, failure counts (overall and per rule), smoothed rate and rejection flag."""
    failure_counts = (
        F.count_if(F.array_contains("failed_rules", name)).alias(name)
        for name in rule_names
    )
    host_stats = stored(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failed"),
            F.struct(*failure_counts).alias("failures"),
        )
    )
    prior = fit_prior(host_stats)
    failure_rate = prior.shrink(F.col("failed"), F.col("documents"))
    host_rejected = 1 - failure_rate < min_pass_ratio * (1 - prior.mean)
    return host_stats.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": host_rejected}
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``failed`` and ``documents`` by the method of moments (Kleinman, 1973).

    The overdispersion of the failure rates gives the within-host correlation, ``1 / (strength + 1)``.
    """
    size = F.col("documents").cast("double")
    failed = F.col("failed").cast("double")
    sums = (F.sum(term) for term in (size, failed, size * size, failed * failed / size))
    num_hosts, num_docs, num_failed, sum_sq_sizes, weighted_sq_rates = host_stats.agg(
        F.count("*"), *sums
    ).first()
    min_corr, max_corr = _CORRELATION_RANGE
    mean = num_failed / num_docs if num_hosts else 0.0
    correlation = min_corr
    if 0 < mean < 1 and 1 < num_hosts < num_docs:
        overdispersion = (weighted_sq_rates - num_failed * mean) / (
            mean * (1 - mean)
        ) - (num_hosts - 1)
        correlation = min(
            max(
                overdispersion / (num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)),
                min_corr,
            ),
            max_corr,
        )
    return BetaPrior(mean, 1 / correlation - 1)
