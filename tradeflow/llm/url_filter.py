"""URL filtering with explicit allow/block rules, falling back to host reputation.

A host's bad-page rate has a beta prior centred on its registered domain, the domain's on its public
suffix, and the suffix's on the global rate. Each prior's strength is estimated from the variance
between siblings (empirical Bayes), so hosts with few labels are shrunk towards their parent's rate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    when,
)

from tradeflow.llm.corpus import ascii_lower
from tradeflow.operators.skew import join_skewed_groups
from tradeflow.sources.workspace import materialize

# Public suffix: a common second-level domain under a country-code TLD, or else the last label.
PUBLIC_SUFFIX = r"(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"(?:(?:^|\.)[0-9]+|\])\z"
_LEVELS = ("site", "domain", "suffix", "web")
# Prior strength as a pseudo-count of pages. The default applies when there are no siblings to compare.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


class Rule(NamedTuple):
    """Applies `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` and the `path`. Both are empty if the URL is null or lacks `://`."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    public_suffix: str = PUBLIC_SUFFIX,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`) as allowed or blocked, given labelled `outcomes` (`url`, `bad`).

    The longest matching rule applies, with ties going to the longer host and then to `block`. If no
    rule matches, a page is blocked when the lower bound of its host's bad-page rate, `z_score`
    posterior standard deviations below the mean, exceeds `max_bad_rate`.

    Returns one row per input row: `page_id`, `host`, `path`, `rule`, `verdict`, `bad_rate` and
    `bad_rate_bound`.

    Null or malformed URLs map to the empty host, which is scored like any other. Rules match the host
    as written; reputation ignores its userinfo, port and trailing dot. Null outcomes are ignored and
    duplicate outcomes are all counted. Null ids and duplicate pages are preserved. Without outcomes,
    every rate is 0.5. Empty `pages` produces empty output.
    """
    parsed_pages = pages.select("page_id", *split_url(col("url")))
    bad = col("bad").cast("boolean").cast("int")
    host_labels = outcomes.select(
        split_url(col("url"))[0], lit(0).alias("pages"), bad.alias("bad")
    )
    hosts = materialize(
        parsed_pages.select("host", lit(1).alias("pages"))
        .unionByName(host_labels, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.sum("pages").alias("pages"),
            count("bad").alias("n"),
            count_if(bad == 1).alias("bad"),
        )
        .withColumns(_host_hierarchy(col("host"), public_suffix))
    )
    rate = col("bad_rate")
    lower_bound = greatest(
        rate - z_score * sqrt(rate * (1 - rate) / (col("strength") + 1)), lit(0.0)
    )
    host_rates = materialize(
        with_host_reputation(hosts).select(
            "host", "pages", rate, lower_bound.alias("bad_rate_bound")
        )
    )

    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce("fit.verdict", reputation_verdict).alias("verdict")
    return (
        join_skewed_groups(parsed_pages, host_rates, "host", "pages")
        .withColumn("fit", _best_rule(rules))
        .select(
            "page_id", "host", "path", "fit.rule", verdict, "bad_rate", "bad_rate_bound"
        )
    )


def with_host_reputation(hosts: DataFrame) -> DataFrame:
    """Add each host's beta posterior: its mean `bad_rate` and its `strength` as a pseudo-count of pages.

    `hosts` needs the `_LEVELS` columns and counts of labelled (`n`) and `bad` pages. Counts are
    aggregated bottom-up, then priors are propagated top-down. Each child's contribution is capped by
    the prior strength, so one very large host cannot dominate its domain's reputation. That
    contribution is then excluded from the child's own prior to avoid double-counting labels.
    """
    level_counts = [_aggregate_evidence(hosts, _LEVELS, lit(1.0))]
    strengths = []
    for parent in range(1, len(_LEVELS)):
        strengths.append(_estimate_prior_strength(level_counts[-1], _LEVELS[parent]))
        level_counts.append(
            _aggregate_evidence(
                level_counts[-1], _LEVELS[parent:], _evidence_weight(strengths[-1])
            )
        )

    posteriors = level_counts.pop().withColumns(_posterior(lit(0.5), _MIN_STRENGTH))
    for counts, strength, parent in reversed(
        list(zip(level_counts, strengths, _LEVELS[1:]))
    ):
        parents = posteriors.select(
            parent, struct("bad_rate", "strength", "members").alias("parent")
        )
        child_bad, child_pages = (
            col(name) * _evidence_weight(strength) for name in ("bad", "n")
        )
        parent_strength = col("parent.strength")
        prior = (col("parent.bad_rate") * parent_strength - child_bad) / (
            parent_strength - child_pages
        )
        children = join_skewed_groups(counts, parents, parent, "parent.members")
        posteriors = materialize(children.withColumns(_posterior(prior, strength)))
    sites = posteriors.select("site", "members", "bad_rate", "strength")
    return join_skewed_groups(hosts, sites, "site", "members").drop("members")


def _posterior(prior: Column, strength: float) -> dict[str, Column]:
    posterior_strength = col("n") + strength
    return {
        "bad_rate": (col("bad") + strength * prior) / posterior_strength,
        "strength": posterior_strength,
    }


def _evidence_weight(strength: float) -> Column:
    """Return the weight of each child page in its parent's counts: the inverse beta-binomial design effect."""
    return (strength + 1) / (strength + col("n"))


def _aggregate_evidence(
    children: DataFrame, levels: Sequence[str], weight: Column
) -> DataFrame:
    weighted_sums = (F.sum(col(name) * weight).alias(name) for name in ("n", "bad"))
    return materialize(
        children.groupBy(*levels).agg(*weighted_sums, count("*").alias("members"))
    )


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """Estimate the beta prior's alpha + beta from overdispersion among siblings (method of moments)."""
    n, bad = col("n"), col("bad")
    rate = F.sum(bad) / F.sum(n)
    dof = count("*") - 1
    sum_of_squares = F.sum(bad * bad / n) - rate * F.sum(bad)
    sibling_groups = children.filter(n > 0).groupBy(parent)
    moments = sibling_groups.agg(
        (sum_of_squares - rate * (1 - rate) * dof).alias("excess"),
        (rate * (1 - rate) * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias(
            "possible"
        ),
    )
    excess, max_excess = moments.agg(F.sum("excess"), F.sum("possible")).first()
    if max_excess is None or max_excess < 1e-6:
        return _DEFAULT_STRENGTH
    if excess <= 0:
        return _MAX_STRENGTH
    return min(max(max_excess / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _host_hierarchy(host: Column, public_suffix: str) -> dict[str, Column]:
    """Derive the `_LEVELS` columns from a host. An IP address is its own domain, with an empty suffix."""
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", "")
    is_ip_address = site.rlike(_IP_ADDRESS)
    suffix = regexp_extract(site, rf"(?:^|\.)({public_suffix})\z", 1)
    domain = call_function(
        "substring_index", site, lit("."), -size(split(suffix, r"\.")) - 1
    )
    return {
        "site": site,
        "domain": when(is_ip_address | (suffix == ""), site).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "web": lit(0),
    }


def _best_rule(rules: Sequence[Rule]) -> Column:
    """Return the highest-priority `rule` matching `host` and `path` with its `verdict`, or null."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = concat(lit("."), "host")
    ranked_rules = sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    )
    cases = (
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked_rules
    )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
