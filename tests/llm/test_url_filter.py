"""Tests for URL rules and host reputation. All addresses and user names are fictitious."""

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.url_filter import (
    MAX_STRENGTH,
    Rule,
    classify_urls,
    estimate_prior_strength,
    with_domain_hierarchy,
)
from riskloom.sources.tables import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows, table


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        table(spark, "page_id long, url string", enumerate(urls))
    )


def make_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", n < bad_count)
        for host, (bad_count, total) in counts.items()
        for n in range(total)
    ]
    return with_conflicting_columns(
        table(spark, "url string, bad boolean", [*rows, (None, None)])
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://com/de/\n"
        + "y" * 100_000: ("com", "/de/\n" + "y" * 100_000, "com/de/", "block"),
        "https://Édition.telecom/de/": ("Édition.telecom", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = classify_urls(
        make_pages_df(spark, expected), make_outcomes_df(spark, {}), queries.URL_RULES
    )
    assert [row[1:5] for row in collect_sorted_rows(result_df)] == list(
        expected.values()
    )


def test_host_reputation_requires_evidence_and_inherits_from_domain(spark):
    counts = {f"h{n}.fine{n % 6}.example": (n % 4, 30) for n in range(36)}
    counts |= {f"h{n}.spam.test": (26 + n % 5, 30) for n in range(12)}
    counts |= {"unlucky.fine0.example": (1, 1), "hijacked.fine1.example": (300, 300)}
    expected = {
        "h1.fine1.example/": "allow",
        "unlucky.fine0.example/": "allow",
        "hijacked.fine1.example/": "block",
        "new.fine1.example/": "allow",
        "someone@h1.spam.test:8080/": "block",
        "new.spam.test/": "block",
        "h2.spam.test/pardoned": "allow",
        "never.seen.invalid/": "allow",
    }
    rules = [Rule("allow", "spam.test", "/pardoned")]
    pages_df = make_pages_df(spark, (f"https://{address}" for address in expected))
    rows = sorted(
        classify_urls(
            pages_df.union(pages_df), make_outcomes_df(spark, counts), rules
        ).collect()
    )
    assert [row.verdict for row in rows[::2]] == list(expected.values())
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 1 for row in rows)


def test_estimates_prior_strength_from_data(spark):
    rng = np.random.default_rng(1)
    totals = rng.integers(5, 80, 3000)

    def estimate(rates):
        rows = zip(rng.binomial(totals, rates).astype(float), totals.astype(float))
        return estimate_prior_strength(table(spark, "bad double, n double", rows), [])

    assert estimate(rng.beta(4, 16, 3000)) == pytest.approx(20, rel=0.15)
    assert estimate(0.2) == MAX_STRENGTH


def test_prior_strength_is_not_dominated_by_one_large_host(spark):
    rng = np.random.default_rng(2)
    rows = [
        (float(bad_count), 40.0)
        for bad_count in rng.binomial(40, rng.beta(4, 16, 3000))
    ]
    counts_df = table(spark, "bad double, n double", [*rows, (30_000.0, 60_000.0)])
    assert estimate_prior_strength(counts_df, []) == pytest.approx(20, rel=0.15)


def test_hosts_roll_up_to_registered_domains_and_suffixes(spark):
    expected = {
        "10.0.0.1:80": ("10.0.0.1", ""),
        "a.b.example.co.uk": ("example.co.uk", "co.uk"),
        "localhost": ("localhost", "localhost"),
        "www.example.com.": ("example.com", "com"),
    }
    actual = collect_sorted_rows(
        with_domain_hierarchy(table(spark, "host string", zip(expected))),
        "host",
        "domain",
        "suffix",
    )
    assert {host: tuple(hierarchy) for host, *hierarchy in actual} == expected


def test_query_classifies_every_page_and_handles_empty_input(spark, corpus_dir):
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert collect_sorted_rows(result_df, "page_id") == collect_sorted_rows(
        read_table(spark, corpus_dir, "pages"), "page_id"
    )
    assert set(collect_sorted_rows(result_df, "verdict")) == {("allow",), ("block",)}
    assert len(set(collect_sorted_rows(result_df, "bad_rate"))) > 10
    assert classify_urls(
        make_pages_df(spark, []), make_outcomes_df(spark, {})
    ).isEmpty()
