"""Test URL filtering against a brute-force reference that checks every rule on every URL."""

import random
import re

import pytest

from gleanery.llm.queries import URL_RULES, url_verdicts
from gleanery.llm.url_filter import apply_url_rules, create_rules_df
from gleanery.operators.joins import BROADCAST_THRESHOLD_CONF
from tests.llm.tables import read
from tests.support import make_df, sort_rows, recorded_plans, collect_sorted_rows


def judge(
    url: str | None, rules: dict[str, str], default_verdict: str = "allow"
) -> tuple:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host = host.encode().lower().decode()
    path = slash + path
    matches = []
    for rule, verdict in rules.items():
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            matches.append((len(rule), len(domain), rule, verdict))
    return host, path, *max(matches, default=(0, 0, None, default_verdict))[2:]


def test_url_verdicts_match_reference_without_python_on_executors(spark, corpus_dir):
    pages = read(corpus_dir, "pages", "page_id", "url")
    with recorded_plans(spark) as plans:
        actual = collect_sorted_rows(url_verdicts(spark, corpus_dir))
    assert actual == sort_rows(
        (page_id, *judge(url, URL_RULES)) for page_id, url in pages
    )
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "ExistingRDD")
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_many_overlapping_rules(spark, settings, broadcast_bytes):
    settings({BROADCAST_THRESHOLD_CONF: broadcast_bytes})
    rng = random.Random(3)

    def generate_address(max_length: int) -> str:
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_length)))
        return f"{host}/{''.join(rng.choices('x/é', k=rng.randint(0, max_length)))}"

    rules = {generate_address(3): rng.choice(["allow", "block"]) for _ in range(40)} | {
        "c.a": "allow"
    }
    urls = [f"http://{generate_address(5)}" for _ in range(400)] + [
        "http://a.b/x"
    ] * 200
    pages_df = make_df(
        spark, "url string, host int, outcome int", [(url, 1, 2) for url in urls]
    )
    verdicts_df = apply_url_rules(pages_df, create_rules_df(spark, rules), "block")
    actual = collect_sorted_rows(
        verdicts_df.select("url", "outcome", "host", "path", "rule", "verdict")
    )
    assert actual == sort_rows((url, 2, *judge(url, rules, "block")) for url in urls)


def test_hash_prefix_collision_is_not_a_match(spark, monkeypatch):
    monkeypatch.setattr("gleanery.llm.url_filter._PREFIX_BYTES", 0)
    rules = [
        ("A.org/", "allow"),
        ("a.org/", "block"),
        (None, "block"),
        ("b.org/", None),
    ]
    pages_df = make_df(spark, "url string", [("http://a.org/",), ("http://b.org/",)])
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, "rule string, verdict string", rules)
    )
    assert collect_sorted_rows(verdicts_df.select("host", "verdict")) == [
        ("a.org", "block"),
        ("b.org", "allow"),
    ]


def test_uses_default_verdict_when_rules_are_empty(spark):
    verdicts_df = apply_url_rules(
        make_df(spark, "url string", [("x://y/z",)]), create_rules_df(spark, {})
    )
    assert collect_sorted_rows(verdicts_df) == [("x://y/z", "y", "/z", None, "allow")]
