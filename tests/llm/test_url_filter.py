"""Tests for URL filter rules and the fallback classifier. All sites are fictional."""

import numpy as np
import pytest

from tallyhouse.llm.logistic import bounded_sample, fit_logistic
from tallyhouse.llm.url_filter import UrlRule, classify_urls, train_url_model
from tests.helpers import rows
from tests.llm.helpers import uses_python_udf

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "com", "/de/"),
]


def test_parses_urls_and_applies_longest_matching_rule(frame):
    expected = {
        "https://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "://com/de/\n"
        + "x" * 200_000: ("com", "/de/\n" + "x" * 200_000, "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*expected, *expected]
    pages = frame("url string, host int, verdict int", *((url, 1, 2) for url in urls))
    result = classify_urls(pages, train_url_model(frame(LABELLED_SCHEMA)), RULES)
    assert rows(result.select("host", "path", "rule", "verdict")) == [
        expected[url] for url in urls
    ]
    assert not uses_python_udf(result)


def test_classifier_handles_unseen_sites_unless_a_rule_matches(frame):
    topics = {"casino": True, "poker": True, "library": False, "garden": False}
    url_templates = (
        "http://{}.example.net/",
        "https://my-{}.example.com/a",
        "https://example.com/{}/7",
    )
    examples = [
        (template.format(topic), blocked)
        for topic, blocked in topics.items()
        for template in url_templates
    ]
    model = train_url_model(
        frame(LABELLED_SCHEMA, *examples, (None, True), ("http://a.example/", None))
    )
    expected = {
        "https://royalcasinos.example.io/play": "block",
        "https://example.io/poker-night": "block",
        "https://gardening.example.io/play": "allow",
        "https://casino.example.org/history": "allow",
    }
    result = classify_urls(frame("url string", *zip(expected)), model, RULES)
    assert dict(rows(result.select("url", "verdict"))) == expected
    assert rows(classify_urls(frame("url string"), model)) == []


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 3))
    targets = (features @ [2, -1, 0] + rng.logistic(size=400) > 1).astype(float)
    model = fit_logistic(*features.nonzero(), features.ravel(), targets, 3, penalty=0.5)
    residuals = targets - 1 / (1 + np.exp(-features @ model.weights - model.intercept))
    assert residuals @ features == pytest.approx(0.5 * model.weights, abs=1e-2)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), 20, "id"))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 20


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("deny", "example.org")
