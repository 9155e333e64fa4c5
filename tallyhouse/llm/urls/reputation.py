"""Host reputation scoring from labelled page outcomes, with empirical-Bayes shrinkage.

A site's bad-page rate has a beta prior centred on its registered domain's rate, a domain's on its suffix's,
and a suffix's on the global rate. Prior strengths are estimated from the data by the method of moments.
Counts are aggregated up this hierarchy and posteriors are propagated down it. A site with two bad pages
is shrunk towards its siblings, one with hundreds is dominated by its own data, and a new one uses its domain.

All steps are DataFrame operations, and counts are partially aggregated before each shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.common.beta import beta_quantile
from tallyhouse.llm.common.frames import join_lookup
from tallyhouse.llm.urls import addresses
from tallyhouse.llm.urls.addresses import (
    ALLOW,
    BLOCK,
    COMPOUND_SUFFIXES,
    UrlRule,
    extract_host,
    extract_path,
    normalize_host,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

# Bounds on prior strength, as page pseudo-counts. The lower bound is also the default when no estimate is possible.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0

_HIERARCHY_LEVELS = ("criterion", "suffix", "domain", "site")


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[UrlRule] = (),
    max_bad_rate: float = 0.4,
    credibility: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Assign each row's `url` a verdict from the longest matching rule, falling back to host reputation.

    A host is blocked if the lower posterior bound on its bad-page rate exceeds `max_bad_rate` for any
    criterion, so hosts without evidence are allowed. URLs that are null or lack ``://`` have an empty
    host and path and share one reputation. Duplicate rows are preserved and each gets a verdict.

    Args:
        outcomes: See `site_reputation`.

    Returns:
        The pages with host, path, rule and verdict, and the host's worst criterion with its
        posterior mean `bad_rate` and `bad_rate_bound`.
    """
    reputation = site_reputation(pages, outcomes, credibility, compound_suffixes)
    worst = reputation.groupBy("site").agg(
        F.max(struct("bad_rate_bound", "bad_rate", "criterion")).alias("worst")
    )
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    scored = join_lookup(
        parsed,
        checkpoint(worst.select("site", "worst.*")),
        normalize_host(col("host")),
        spread_by=col("url"),
    )

    rule_match = addresses.match_longest_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumns(
        {
            "rule": rule_match.rule,
            "verdict": coalesce(rule_match.verdict, reputation_verdict),
        }
    )


def site_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    credibility: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return (site, criterion, bad_rate, bad_rate_bound) for every site in the `url` column of either input.

    Args:
        outcomes: A `url` column and one boolean column per criterion: true if the page is bad, null if
            unknown. Rows are deduplicated by URL, and a URL is bad if any of its rows is.
    """
    criteria = [name for name, dtype in outcomes.dtypes if dtype == "boolean"]
    if not criteria:
        raise ValueError("the outcomes need a boolean column for each criterion")
    url_outcomes = outcomes.groupBy("url").agg(
        *(bool_or(name).alias(name) for name in criteria)
    )
    all_urls = url_outcomes.unionByName(pages.select("url"), allowMissingColumns=True)
    unpivoted = all_urls.withColumn("url", normalize_host(extract_host("url"))).unpivot(
        "url", criteria, "criterion", "bad"
    )
    sites = unpivoted.groupBy("criterion", col("url").alias("site")).agg(
        count("bad").cast("double").alias("pages"),
        count_if("bad").cast("double").alias("bad"),
    )
    nodes = checkpoint(
        sites.select(
            "*",
            inline(
                array(addresses.extract_domain_parts(col("site"), compound_suffixes))
            ),
        )
    )

    levels = {}
    for depth in range(len(_HIERARCHY_LEVELS), 1, -1):
        levels[depth], nodes = _aggregate_to_parents(
            nodes, _HIERARCHY_LEVELS[: depth - 1]
        )
    # Use the Jeffreys prior for the global rate.
    posterior = nodes.select(
        "criterion",
        (col("bad") + 0.5).alias("alpha"),
        (col("pages") + 1).alias("total"),
    )
    for depth in sorted(levels):
        posterior = _propagate_posteriors(
            checkpoint(posterior), levels[depth], _HIERARCHY_LEVELS[:depth]
        )

    alpha, total = col("alpha"), col("total")
    lower_bound = beta_quantile(1 - credibility, alpha, total - alpha, places=3)
    # Rows are small but the bound is expensive to compute, so prevent AQE from coalescing these partitions.
    repartitioned = posterior.repartition(
        get_shuffle_partitions(pages.sparkSession), "site"
    )
    return repartitioned.select(
        "site",
        "criterion",
        (alpha / total).alias("bad_rate"),
        lower_bound.alias("bad_rate_bound"),
    )


def _aggregate_to_parents(
    nodes: DataFrame, parent_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with prior `strength` and per-page `weight` added, and the weighted counts per parent.

    Pages within a node are correlated, so their effective sample size for the parent is capped at
    ``strength + 1``. This prevents one very large site from dominating its domain.
    """
    strengths = checkpoint(_estimate_prior_strengths(nodes, parent_keys))
    # Safe to broadcast: one row per criterion, and each criterion is a column of the outcomes.
    nodes = nodes.join(broadcast(strengths), "criterion", "left").fillna(
        {"strength": WEAKEST_PRIOR}
    )
    nodes = nodes.withColumn(
        "weight", (col("strength") + 1) / (col("strength") + col("pages"))
    )
    weighted_sums = (
        _exact_sum(col(name) * col("weight")).alias(name) for name in ("pages", "bad")
    )
    return nodes, checkpoint(nodes.groupBy(*parent_keys).agg(*weighted_sums))


def _estimate_prior_strengths(
    nodes: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Estimate (criterion, strength) by the method of moments, weighting nodes equally regardless of size.

    Under a prior of strength s, two pages from the same node disagree s / (s + 1) times as often as two
    pages from sibling nodes.
    """
    pages = col("pages")
    rate = col("bad") / col("pages")
    num_siblings = count("*")
    discordant_pairs = _exact_sum(rate) * _exact_sum(1 - rate) - _exact_sum(
        rate * (1 - rate)
    )
    by_parent = nodes.filter(pages >= 2).groupBy(*parent_keys)
    by_parent = by_parent.agg(
        _exact_sum(rate * (1 - rate) * pages / (pages - 1)).alias("within"),
        try_divide(discordant_pairs, num_siblings - 1).alias("between"),
    )
    within = _exact_sum(col("within"))
    between = _exact_sum(col("between"))
    strength = least(
        when(between > within, within / (between - within)), lit(STRONGEST_PRIOR)
    )
    by_criterion = by_parent.filter(col("between") > 0).groupBy("criterion")
    return by_criterion.agg(greatest(strength, lit(WEAKEST_PRIOR)).alias("strength"))


def _propagate_posteriors(
    parents: DataFrame, nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each node's beta posterior from its parent's, as `alpha` and `total` (alpha + beta)."""
    parent_key = struct(*keys[:-1])
    nodes = join_lookup(
        nodes,
        parents.select(parent_key.alias("parent"), "alpha", "total"),
        parent_key,
        spread_by=col(keys[-1]),
    )
    # Subtract the node's own contribution to its parent (leave-one-out). Parent uncertainty widens the prior.
    alpha = col("alpha") - col("bad") * col("weight")
    total = col("total") - col("pages") * col("weight")
    strength = col("strength") * total / (col("strength") + total + 1)
    posterior = {
        "alpha": strength * alpha / total + col("bad"),
        "total": strength + col("pages"),
    }
    return nodes.withColumns(posterior).select(*keys, *posterior)


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result is independent of row order."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")
