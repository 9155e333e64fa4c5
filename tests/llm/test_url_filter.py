"""Tests for URL filter rules and host reputation. All URLs are synthetic."""

import re

import numpy as np

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import URL_RULES
from tallyhouse.llm.definitions import load_sql_statement
from tallyhouse.llm.urls.addresses import (
    extract_domain_parts,
    extract_host,
    normalize_host,
)
from tallyhouse.llm.urls.outcomes import page_outcomes
from tallyhouse.llm.urls.reputation import filter_urls, site_reputation
from tests.llm.support import documents, with_conflicting_columns
from tests.support.compare import (
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)

PAGES = "page_id long, url string"
OUTCOMES = "url string, spam boolean"


def select_rule_verdicts(verdicts_df):
    return verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )


def test_sample_rule_verdicts_match_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
    assert_matches_sql(
        select_rule_verdicts(verdicts_df),
        connect_duckdb(sample_dir),
        load_sql_statement("url_rule_matches"),
    )


def test_handles_edge_case_and_duplicate_urls_without_labels(spark, tmp_path):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://ORG",
        "http://org/",
        "http://borg/",
        "x://Example.ORG/en/12?#",
    ]
    urls += [
        "http://a.example.org/en/",
        "http://notexample.org/es/",
        "http://É.com/de/\n/",
        "http://a.com/DE/",
    ]
    urls += [
        "http://example.org:80/es/",
        "?to=http://a.com/fr/://b",
        "http://a.com#/de/",
        "http://" + "a." * 50_000,
    ]
    pages_df = spark.createDataFrame(
        2 * [*enumerate(urls), (None, "http://a.com/de/")], PAGES
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = filter_urls(
        with_conflicting_columns(pages_df),
        spark.createDataFrame([], OUTCOMES),
        URL_RULES,
    )
    assert_matches_sql(
        select_rule_verdicts(verdicts_df),
        connect_duckdb(tmp_path),
        load_sql_statement("url_rule_matches"),
    )
    assert set(collect_rows(verdicts_df.filter("rule IS NULL"), "verdict", "_key")) == {
        ("allow", "extra")
    }


def test_empty_input_returns_no_verdicts(spark):
    assert (
        filter_urls(
            spark.createDataFrame([], PAGES), spark.createDataFrame([], OUTCOMES)
        ).collect()
        == []
    )


def test_extracts_normalized_host_domain_and_suffix(spark):
    expected = {
        "http://me:pw@WWW.Shop.Example.co.uk.:8080/x": (
            "shop.example.co.uk",
            ("co.uk", "example.co.uk"),
        ),
        "http://a.b.example.com": ("a.b.example.com", ("com", "example.com")),
        "http://10.0.0.1:80": ("10.0.0.1", ("", "10.0.0.1")),
        "http://[::1]:80": ("[::1]", ("", "[::1]")),
        "http://localhost": ("localhost", ("localhost", "localhost")),
    }
    host_col = normalize_host(extract_host("url"))
    rows = (
        spark.createDataFrame(zip(expected), "url string")
        .select("url", host_col, extract_domain_parts(host_col))
        .collect()
    )
    assert {url: (host, tuple(parts)) for url, host, parts in rows} == expected


def test_domain_prior_dominates_small_samples_but_not_large_ones(spark, as_if_large):
    host_counts = {f"s{n}.good{n % 8}.com": (2, 20) for n in range(200)} | {
        f"s{n}.farm.com": (19, 20) for n in range(8)
    }
    host_counts |= {
        "unlucky.good0.com": (2, 2),
        "lucky.farm.com": (0, 1),
        "huge.good1.com": (600, 600),
    }
    outcomes = [
        (f"http://{host}/{n}", n < spam_count)
        for host, (spam_count, page_count) in host_counts.items()
        for n in range(page_count)
    ]
    outcomes += 50 * [
        ("http://unlucky.good0.com/0", True),
        ("http://lucky.farm.com/9", None),
        (None, True),
    ]
    expected = {
        "http://unlucky.good0.com/": "allow",
        "http://huge.good1.com/": "block",
        "http://new.good1.com/": "allow",
        "http://lucky.farm.com/": "block",
        "http://new.farm.com/": "block",
        "http://new.farm.com/fr/": "allow",
        "http://unknown.net/": "allow",
    }
    pages_df = spark.createDataFrame(enumerate(expected), PAGES)
    verdicts_df = filter_urls(
        pages_df, spark.createDataFrame(outcomes, OUTCOMES), URL_RULES
    )
    assert dict(collect_rows(verdicts_df, "url", "verdict")) == expected


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for domain, mean in enumerate(rng.beta(2, 4, 60)):
        true_rates |= {
            f"s{n}.d{domain}.com": rate
            for n, rate in enumerate(rng.beta(20 * mean, 20 - 20 * mean, 10))
        }
    observations = {
        site: rng.random(rng.integers(2, 12)) < rate
        for site, rate in true_rates.items()
    }
    rows = [
        (f"http://{site}/{n}", bool(is_spam))
        for site, spam_flags in observations.items()
        for n, is_spam in enumerate(spam_flags)
    ]
    outcomes_df = spark.createDataFrame(rows, OUTCOMES)

    estimates = site_reputation(outcomes_df, outcomes_df).collect()
    raw_mse = np.mean(
        [(observations[site].mean() - rate) ** 2 for site, rate in true_rates.items()]
    )
    assert (
        np.mean([(row.bad_rate - true_rates[row.site]) ** 2 for row in estimates])
        < 0.35 * raw_mse
    )
    assert (
        0.9
        <= np.mean([row.bad_rate_bound <= true_rates[row.site] for row in estimates])
        <= 0.99
    )


def test_joins_labels_to_pages_on_main_text(spark):
    docs_df = documents(
        spark, ["Fish & chips, 2 €", "Fish & chips, 2 €", "Fine words.", "!!", None]
    )
    label_rows = [
        (0, True, False),
        (1, False, None),
        (2, True, True),
        (3, False, True),
        (4, False, True),
    ]
    page_rows = [
        (
            "a",
            "<nav>Casino</nav><article><h1>Menu</h1><p>Fish &amp; <b>chips</b>, 2 &euro;</article>Ad",
        ),
        (
            "b",
            "<head><title>T</title></head><!-- <p>x --><p>Fine words.<script>if (a<b) go()</script>",
        ),
        ("c", "<p>Alphabets"),
        ("d", "<hr>"),
        ("e", None),
    ]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id long, good boolean, toxic boolean"
    )
    assert collect_rows(
        page_outcomes(
            spark.createDataFrame(page_rows, "url string, html string"),
            docs_df,
            labels_df,
        )
    ) == [
        ("a", True, False, True),
        ("b", False, True, False),
        ("c", None, None, False),
        ("d", None, None, False),
        ("e", None, None, None),
    ]
