"""Tests for URL rules against a Python reference, and the model on held-out data. URLs are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lapledger.llm import urls
from tests.comparing import create_df, collect_sorted_rows
from tests.llm.corpora import ngram_hash, generate_text

PAGES_SCHEMA = "page_id bigint, url string, host int, Verdict int, extra string"
EXAMPLES_SCHEMA = "url string, blocked boolean"


def reference_apply_rules(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in urls.RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def test_parses_and_classifies_edge_case_urls(spark):
    cases = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://ORG/",
        "http://org",
        "http://notorg/",
        "https://WWW.Example.ORG/es/x?a=/b#c",
        "https://example.org/ES/",
        "https://example.org/en/17",
        "https://example.org/en/17",
        "https://example.org:80/es/",
        "https://İ.COM/de/\nnext",
        "https://a.com?x=http://b.com/de/",
        "?q=x://a.com/fr/#",
        "https://example.net/" + "long/" * 50_000,
    ]
    pages = create_df(
        spark, PAGES_SCHEMA, [(n, url, 1, 1, "theirs") for n, url in enumerate(cases)]
    )
    untrained_model = urls.fit_url_model(
        create_df(spark, EXAMPLES_SCHEMA, [("http://a.test/", None)])
    )

    classified = urls.classify_urls(pages, untrained_model, urls.RULES)

    assert collect_sorted_rows(
        classified, "page_id", "host", "path", "rule", "verdict", "extra"
    ) == [
        (n, host, path, rule, verdict or "allow", "theirs")
        for n, (host, path, rule, verdict) in enumerate(
            map(reference_apply_rules, cases)
        )
    ]
    assert (
        collect_sorted_rows(
            urls.classify_urls(create_df(spark, PAGES_SCHEMA, []), untrained_model)
        )
        == []
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [urls.Rule("allow", "a.test", "/"), urls.Rule("block", "test", "/ab")]

    result = urls.apply_rules(
        create_df(spark, "url string", [("x://a.test/abc",)]), rules
    )

    assert collect_sorted_rows(result, "rule", "verdict") == [("test/ab", "block")]
    with pytest.raises(ValueError):
        urls.Rule("maybe", "test")


def test_accuracy_on_held_out_urls(spark):
    rng, examples = random.Random(1), []
    for n in range(1200):
        topic = rng.choice(
            [["news", "museum", "recipes"], ["casino", "pills", "warez"]][n % 2]
        )
        site, page = rng.sample([topic + generate_text(n, 1), generate_text(-n, 1)], 2)
        examples.append((f"https://{site}.test/{page}/{n}", bool(n % 2)))
    train_df = create_df(
        spark, EXAMPLES_SCHEMA, [*examples[:900], (None, True), *examples[:5]]
    )

    model = urls.fit_url_model(train_df, sample_rows=600)

    predictions = urls.classify_urls(
        create_df(spark, EXAMPLES_SCHEMA, examples[900:]), model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions])
        >= 0.98
    )


def test_job_applies_rules_and_falls_back_to_model(spark, sample_dir):
    pages = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "url"
        )
    )

    verdicts = collect_sorted_rows(urls.url_verdicts(spark, sample_dir))

    assert [row[0] for row in verdicts] == sorted(pages)
    for page_id, *actual, score in verdicts:
        *expected_fields, verdict = reference_apply_rules(pages[page_id])
        assert actual == [
            *expected_fields,
            verdict or ("block" if score > 0.5 else "allow"),
        ]


def test_job_scores_match_ngram_reference(spark, corpus_dir):
    pages = collect_sorted_rows(
        spark.read.parquet(f"{corpus_dir}/pages.parquet"), "page_id", "url"
    )
    examples = [
        (url, verdict == "block")
        for _, url in pages
        if (verdict := reference_apply_rules(url)[3])
    ]
    model = urls.fit_url_model(create_df(spark, EXAMPLES_SCHEMA, examples))
    expected = []
    for _, url in pages:
        margin = model.bias[0]
        for part, weights in zip(
            reference_apply_rules(url), np.split(model.weights, 2)
        ):
            ngrams = [
                part[i : i + n] for n in (3, 4, 5) for i in range(len(part) - n + 1)
            ]
            margin += (
                sum(weights[ngram_hash(g) >> 16] for g in ngrams) / len(ngrams) ** 0.5
            )
        expected.append(1 / (1 + np.exp(-margin)))

    actual = collect_sorted_rows(
        urls.url_verdicts(spark, corpus_dir), "page_id", "block_score"
    )

    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-9)
