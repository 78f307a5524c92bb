"""Test URL parsing, allow/block rules and the URL classifier. All URLs are synthetic."""

import random
from functools import reduce
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from levyline.llm import jobs, url_filter
from levyline.llm.url_filter import Rule
from tests.compare import collect_dicts, table, collect_sorted_tuples
from tests.llm.corpus import words

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("allow", "a.test"),
    Rule("block", "a.test"),
]


def generate_labelled_urls(seed):
    templates = {
        "https://{}-casino.test/a": True,
        "https://{}.test/pills/1": True,
        "https://{}.test/news": False,
    }
    return [
        (template.format(name), blocked)
        for name in words(seed, 150)
        for template, blocked in templates.items()
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return url_filter.train_url_model(
        table(spark, LABELLED_URL_SCHEMA, [(None, True), ("https://a.test/", None)])
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = [
        (
            "https://WWW.Example.ORG/es/X?q=/a#b",
            "www.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://example.org.test/es/", "example.org.test", "/es/", None, "allow"),
        ("x?y://É.a.test/b://c\n#", "É.a.test", "/b://c\n", "a.test/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (
            f"https://b.test/{'x' * 500_000}",
            "b.test",
            f"/{'x' * 500_000}",
            None,
            "allow",
        ),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = table(
        spark, "page_id int, url string", [(n, case[0]) for n, case in enumerate(cases)]
    )
    result = url_filter.classify_urls(
        pages.selectExpr("*", "1 AS host", "2 AS rule"), untrained, RULES
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert url_filter.classify_urls(pages.limit(0), untrained).isEmpty()


def test_scores_and_verdicts_match_python_reference(spark):
    rng = random.Random(1)
    weights = np.random.default_rng(1).normal(0, 0.3, 1000)
    hosts, paths = ["org", "example", "a", "test", "Org", "é𠀋"], [
        "/",
        "es",
        "/es/",
        "?",
        "#",
        "aaaa",
    ]
    urls = [
        f"x://{'.'.join(rng.choices(hosts, k=2))}{''.join(rng.choices(paths, k=3))}"
        for _ in range(500)
    ]

    def hash_ngrams(namespace, part):
        for ngram in (
            part[start : start + length]
            for length in (3, 4, 5)
            for start in range(len(part) - length + 1)
        ):
            hash_value = reduce(
                lambda acc, char: (acc ^ ord(char)) * 0x9E3779B97F4A7C15 % 2**64,
                ngram,
                namespace << 32,
            )
            yield (hash_value >> 32) % len(weights)

    model = url_filter.UrlModel(weights, np.array([0.1]))
    for page in collect_dicts(
        url_filter.classify_urls(table(spark, "url string", zip(urls)), model, RULES)
    ):
        host, slash, path = (
            page["url"][4:].split("?")[0].split("#")[0].lower().partition("/")
        )
        score = 1 / (
            1
            + np.exp(
                -0.1
                - weights[
                    [
                        *{
                            *hash_ngrams(0, f"^{host}$"),
                            *hash_ngrams(1, f"^{slash}{path}$"),
                        }
                    ]
                ].sum()
            )
        )
        matching_rules = [
            r
            for r in RULES
            if f".{host}".endswith(f".{r.host}") and (slash + path).startswith(r.path)
        ]
        model_fallback = Rule("block" if score > 0.5 else "allow", "")
        verdict = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            default=model_fallback,
        ).verdict
        assert (page["block_score"], page["verdict"]) == (pytest.approx(score), verdict)


def test_classifies_unseen_urls_by_host_and_path_unless_a_rule_matches(spark):
    model = url_filter.train_url_model(
        table(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1))
    )
    test_df = table(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2))
    accuracy_df = url_filter.classify_urls(test_df, model).agg(
        F.expr("avg(int(blocked = (verdict = 'block')))")
    )
    assert accuracy_df.first()[0] > 0.98
    assert set(
        collect_sorted_tuples(
            url_filter.classify_urls(test_df, model, [Rule("allow", "test")]), "verdict"
        )
    ) == {("allow",)}


def test_job_has_high_precision_and_recall_on_unseen_hosts(spark):
    training_hosts = {urlsplit(url).hostname for url, _ in generate_labelled_urls(1)}
    held_out = [
        example
        for example in generate_labelled_urls(3)
        if urlsplit(example[0]).hostname not in training_hosts
    ]
    pages = table(
        spark, "page_id int, url string", enumerate(url for url, _ in held_out)
    )
    verdicts = collect_sorted_tuples(
        jobs.url_verdicts(
            pages, table(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1))
        ),
        "page_id",
        "verdict",
    )
    is_true_positive = [
        held_out[page_id][1] for page_id, verdict in verdicts if verdict == "block"
    ]
    assert np.mean(is_true_positive) > 0.98 and sum(is_true_positive) > 0.98 * sum(
        blocked for _, blocked in held_out
    )
