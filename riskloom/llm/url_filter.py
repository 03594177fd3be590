"""Filter URLs by explicit allow/block rules and by host reputation.

Most hosts have too few labelled pages for a reliable estimate, so each host's bad-page rate gets a
beta prior centred on its registered domain's rate. Domain rates are shrunk towards the public suffix
rate, and suffix rates towards the global rate. Each prior's strength is estimated from the
between-group variance at that level. A host is blocked if the lower bound of its posterior rate
exceeds the threshold.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate
from riskloom.llm.documents import lower_ascii
from riskloom.llm.salting import join_salted
from riskloom.sources.scratch import materialize, working_tables

# Common multi-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = tuple("""
    ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx
    com.sg com.tr com.tw com.vn edu.au github.io gov.au gov.uk ne.jp net.au or.jp org.au org.uk
    """.split())

# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0

_PARENT_LEVELS = {"site": ["domain", "suffix"], "domain": ["suffix"], "suffix": []}
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation.

    ``pages_df`` has ``page_id`` and ``url``; ``outcomes_df`` has the ``url`` and ``bad`` flag of each
    labelled page. The longest matching rule applies, and block rules take precedence on ties. If no
    rule matches, a page is blocked when its host's ``bad_rate_bound`` exceeds ``max_bad_rate``.

    A null or malformed URL has an empty host and path, and the empty host is scored like any other.
    Null outcomes are ignored, and with no outcomes the prior allows every page. Rows are not
    deduplicated, ids are passed through unchanged, other columns are ignored, and empty input gives
    an empty result.
    """
    url = F.col("url")
    parsed_df = pages_df.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    reputations_df = compute_host_reputations(
        parsed_df.select("host"), outcomes_df, confidence, suffixes
    )
    scored_df = join_salted(parsed_df, reputations_df, "host", ["page_id", "path"])
    scored_df = scored_df.withColumn("fit", _longest_matching_rule(rules))
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", reputation_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "fit.rule", verdict, "bad_rate", "bad_rate_bound"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    match_exprs = []
    for verdict, host, path in sorted_rules:
        matches_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        match_exprs.append(
            F.when(matches_host & F.col("path").startswith(path), rule_struct)
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def compute_host_reputations(
    hosts_df: DataFrame,
    outcomes_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each distinct ``host`` with its posterior ``bad_rate`` and lower bound ``bad_rate_bound``.

    The bound is the normal approximation to the beta posterior's quantile. A host, domain or suffix
    with no labelled pages inherits the rate of its parent level.
    """
    labelled_df = outcomes_df.select(
        url_host(F.col("url")).alias("host"), F.col("bad").cast("double")
    ).dropna()
    host_counts_df = labelled_df.groupBy("host").agg(
        F.sum("bad").alias("bad"), F.count("*").cast("double").alias("n")
    )
    observations_df = with_domain_hierarchy(host_counts_df, suffixes)

    with working_tables(hosts_df.sparkSession) as store:
        levels = []
        for level, parent_cols in _PARENT_LEVELS.items():
            counts_df = store(
                aggregate(
                    observations_df,
                    [level, *parent_cols],
                    {"bad": "sum(bad)", "n": "sum(n)"},
                )
            )
            strength = estimate_prior_strength(counts_df, parent_cols)
            levels.append((level, counts_df.select(level, "bad", "n"), strength))
            discount = _discount_factor(strength)
            observations_df = counts_df.withColumns(
                {"bad": F.col("bad") * discount, "n": F.col("n") * discount}
            )
        bad_count, total_count = observations_df.agg(F.sum("bad"), F.sum("n")).first()

        global_rate = ((bad_count or 0) + 1) / ((total_count or 0) + 2)
        rates_df = with_domain_hierarchy(hosts_df.distinct(), suffixes).withColumn(
            "bad_rate", F.lit(global_rate)
        )
        for level, counts_df, strength in reversed(levels):
            concentration = strength + F.col("n")
            posterior = {
                "bad_rate": (strength * F.col("bad_rate") + F.col("bad"))
                / concentration,
                "mass": concentration,
            }
            rates_df = rates_df.join(counts_df, level, "left").fillna(0, ["bad", "n"])
            rates_df = rates_df.withColumns(posterior).drop("bad", "n")

        margin = NormalDist().inv_cdf(confidence) * F.expr(
            "sqrt(bad_rate * (1 - bad_rate) / (mass + 1))"
        )
        lower_bound = F.greatest(F.col("bad_rate") - margin, F.lit(0.0))
        return materialize(
            rates_df.select("host", "bad_rate", lower_bound.alias("bad_rate_bound"))
        )


def with_domain_hierarchy(
    hosts_df: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Add ``site`` (the host without user info, port or trailing dot), registered ``domain`` and ``suffix``.

    An IP address is its own domain and has an empty suffix.
    """
    site = F.col("site")
    num_suffix_labels = F.lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = F.substring_index(site, ".", -num_labels).isin(*suffixes)
        num_suffix_labels = F.when(is_known_suffix, num_labels).otherwise(
            num_suffix_labels
        )

    def get_last_labels(num_labels: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -num_labels)

    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    return hosts_df.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                get_last_labels(num_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                get_last_labels(num_suffix_labels)
            ),
        }
    )


def _discount_factor(strength: float) -> Column:
    """Return the per-page weight in a group of ``n`` correlated pages, capping its effective sample size."""
    return (strength + 1) / (strength + F.col("n"))


def estimate_prior_strength(counts_df: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the beta prior's alpha + beta by the reweighted method of moments (Kleinman, 1973).

    Group rates ``bad / n`` vary around their parent's rate. The variance beyond binomial sampling
    noise gives the intraclass correlation, ``1 / (strength + 1)``. Groups are weighted by effective
    sample size, so that even one with a third of the crawl does not dominate the prior.
    """
    initial_strength = _match_moments(counts_df, parent_cols, DEFAULT_STRENGTH)
    return _match_moments(counts_df, parent_cols, initial_strength)


def _match_moments(
    counts_df: DataFrame, parent_cols: Sequence[str], assumed_strength: float
) -> float:
    weighted_df = counts_df.withColumns(
        {
            "rate": F.expr("bad / n"),
            "w": F.col("n") * _discount_factor(assumed_strength),
        }
    )
    parent_stats_df = weighted_df.groupBy(*parent_cols).agg(
        F.expr("sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) AS scatter"),
        F.expr("sum(w * rate) * sum(w * (1 - rate)) / pow(sum(w), 2) AS variance"),
        F.expr("sum(w) - sum(w * w) / sum(w) AS spread"),
        F.expr("sum(w / n) - sum(w * w / n) / sum(w) AS chance"),
        F.expr("count(*) AS members"),
    )
    moments_df = parent_stats_df.filter("members > 1").selectExpr(
        "sum(scatter - variance * chance)", "sum(variance * (spread - chance))"
    )
    excess_variance, max_excess_variance = moments_df.first()
    if (max_excess_variance or 0) < 1e-9:
        return DEFAULT_STRENGTH
    strength = (
        max_excess_variance / excess_variance - 1
        if excess_variance > 0
        else MAX_STRENGTH
    )
    return min(max(strength, MIN_STRENGTH), MAX_STRENGTH)
