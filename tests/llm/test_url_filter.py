"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from kerbstone.llm.queries import URL_RULES, url_verdicts
from kerbstone.llm.url_examples import build_seed_examples
from kerbstone.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(build_seed_examples(spark))


def pages(spark, urls):
    return with_conflicting_columns(
        make_df(spark, "url string, host int", [(url, 0) for url in urls])
    )


def test_parses_host_and_path(spark, model):
    expected = [
        (
            "HTTP://Me@WWW.Ünï.Example.ORG:80/A/b?c=/d#e",
            "me@www.Ünï.example.org:80",
            "/A/b",
        ),
        ("a://b?c://d/e", "b", ""),
        ("x/y://h#/f", "h", ""),
        (":///only\npath", "", "/only\npath"),
        ("https://h/" + "p" * 1_000_000, "h", "/" + "p" * 1_000_000),
        *((url, "", "") for url in (None, None, "", "example.com/en/", "a:/b")),
    ]
    classified_df = classify_urls(
        pages(spark, [url for url, *_ in expected]), model, URL_RULES
    )
    assert_rows_equal(classified_df.select("url", "host", "path"), expected)
    assert classified_df.filter(
        "rule IS NULL AND verdict IN ('allow', 'block')"
    ).count() == len(expected)


def test_longest_matching_rule_overrides_model(spark, model):
    expected = [
        ("http://casino-bonus.example.com/de/", "com/", "allow"),
        ("http://com/", "com/", "allow"),
        ("http://example.com/en/1", "example.com/en/", "block"),
        ("http://news.EXAMPLE.com/en/", "example.com/en/", "block"),
        ("http://a.www.example.com/en/?x", "www.example.com/en/", "allow"),
        ("http://awww.example.com/en/", "example.com/en/", "block"),
        ("http://anexample.com/en/", "com/", "allow"),
        ("http://example.com/EN/", "com/", "allow"),
        ("http://library.example.net/fr/", "net/fr/", "block"),
        ("http://library.example.net/fr", None, "allow"),
        ("http://casino-bonus.example.com", None, "block"),
        ("http://casino-bonus.example.com:80/", None, "block"),
    ]
    classified_df = classify_urls(
        pages(spark, [url for url, *_ in expected]), model, URL_RULES
    )
    assert_rows_equal(classified_df.select("url", "rule", "verdict"), expected)


def test_first_rule_takes_precedence_on_equal_length(spark, model):
    rules = [Rule("block", "b.org", "/x/"), Rule("allow", "a.b.org", "/")]
    classified_df = classify_urls(pages(spark, ["http://a.b.org/x/"]), model, rules)
    assert_rows_equal(classified_df.select("rule", "verdict"), [("b.org/x/", "block")])


def test_held_out_accuracy(spark):
    examples_df = build_seed_examples(spark)
    holdout_filter = "crc32(binary(url)) % 3 = 1"
    classified_df = classify_urls(
        examples_df.filter(holdout_filter),
        train_url_model(examples_df.filter(f"NOT {holdout_filter}")),
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.95
    )


def test_host_and_path_features_are_weighted_separately(spark):
    labelled = [(f"http://site{n}.example/login/{n}", True) for n in range(40)]
    labelled += [(f"http://login{n}.example/site/{n}", False) for n in range(40)]
    examples_df = make_df(
        spark, "url string, blocked boolean", [*labelled, (None, True), ("a", None)]
    )
    urls = ["http://other.example/login/", "http://login.example/other/"]
    classified_df = classify_urls(
        pages(spark, urls), train_url_model(examples_df, max_examples=50)
    )
    assert_rows_equal(
        classified_df.select("url", "verdict"), list(zip(urls, ["block", "allow"]))
    )


def test_classifies_held_out_sites_by_path(spark, model):
    examples_df = build_seed_examples(spark)
    holdout_filter = "crc32(binary(site)) % 3 = 1"
    topic_urls_df = examples_df.filter(holdout_filter).filter(
        r"url RLIKE '[a-z]/[a-z]+[/-][a-z]+[/-][a-z]+$'"
    )
    classified_df = classify_urls(
        topic_urls_df, train_url_model(examples_df.filter(f"NOT {holdout_filter}"))
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.95
    )
    urls = [
        f"https://news.example.org/{path}"
        for path in ("casino/porn/viagra", "world/europe")
    ]
    classified_df = classify_urls(pages(spark, urls), model)
    assert_rows_equal(
        classified_df.select("url", "verdict"), list(zip(urls, ["block", "allow"]))
    )


def test_fit_on_labelled_table_matches_newtons_method_on_unhashed_ngrams(
    spark, tmp_path
):
    url_parts = [
        (f"{site}.test", path)
        for site in ("shop", "shoe", "wiki")
        for path in ("/a", "/b")
    ]
    labels = np.array([1, 1, 1, 0, 0, 0])
    urls = [f"http://{host}{path}" for host, path in url_parts]
    features = []
    for host_and_path in url_parts:
        features.append({"bias": 1.0})
        for part_index, text in enumerate(f"<{text}>" for text in host_and_path):
            ngrams = {
                text[start : start + n]
                for n in (3, 4, 5)
                for start in range(len(text) - n + 1)
            }
            features[-1] |= {
                (part_index, ngram): len(ngrams) ** -0.5 for ngram in ngrams
            }
    feature_names = list({name for row in features for name in row})
    x = np.array([[row.get(name, 0) for name in feature_names] for row in features])
    weights = np.zeros(len(feature_names))
    penalty = np.diag([1e-4 * (name != "bias") for name in feature_names])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (probabilities * (1 - probabilities)) @ x / 6 + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - labels) / 6 + penalty @ weights
        )
    rows = list(zip(range(6), urls, map(bool, labels)))
    for name in ("url_labels", "pages"):
        df = make_df(spark, "page_id long, url string, blocked boolean", rows)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    predictions = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row.block_score for row in predictions] == pytest.approx(
        probabilities, abs=0.003
    )


def test_empty_tables(spark, model):
    assert classify_urls(pages(spark, []), model, URL_RULES).isEmpty()
    untrained_model = train_url_model(make_df(spark, "url string, blocked boolean", []))
    classified_df = classify_urls(
        pages(spark, ["http://casino.example/"]), untrained_model
    )
    assert_rows_equal(classified_df.select("block_score", "verdict"), [(0.5, "allow")])
