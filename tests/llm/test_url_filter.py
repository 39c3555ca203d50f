"""Test URL rule matching and block propagation across aliases. All URLs are synthetic."""

import random
import re

import pytest

from siftmill.llm.jobs import URL_RULES, filter_urls
from siftmill.llm.url_filter import UrlRule, apply_url_rules, create_rules_df
from siftmill.runtime import create_local_df
from tests.llm.support import (
    ascii_lower,
    sort_rows,
    connected_component_roots,
    table,
    collect_sorted_tuples,
)
from tests.support import collect_by_key, read_table_rows


def canonical(target: str) -> str:
    return f"<html><head><LINK href='{target}' REL=canonical></head>"


def refresh(target: str) -> str:
    return f'<meta content="0; URL={target}" http-equiv="Refresh">'


def plainly_ruled(url: str | None) -> tuple[str, str, str | None, str | None]:
    """Return the URL's host and path, and the name and verdict of the longest matching rule."""
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        *(
            (longest_rule.host + longest_rule.path, longest_rule.verdict)
            if longest_rule
            else (None, None)
        ),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/x?y=/de/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://other.net?to=http://b.org/fr/": ("other.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://É.org/fr/\nx#": ("É.org", "/fr/\nx", "org/fr/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [{"page_id": i or None, "url": url} for i, url in enumerate(cases)] * 2
    pages[-1] = pages[-1] | {
        "html": canonical("http://example.com/de/") + "<!-- <link " * 20_000
    }
    result_df = apply_url_rules(
        table(spark, "pages", pages), create_rules_df(spark, URL_RULES)
    )
    expected = [(page["page_id"], *cases[page["url"]]) for page in pages]
    assert collect_sorted_tuples(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        ("http://a.test/1", refresh("//b.test/x/y/2"), "block"),
        ("https://b.test/x/y/2#top", canonical("../3?p=1&amp;q=2"), "block"),
        ("https://b.test/x/3?p=1&q=2", canonical("http://uncrawled.net/4"), "block"),
        ("https://www.a.test/1/?utm_source=feed", None, "block"),
        ("http://short.test/r", "", "block"),
        ("http://site.org/fr/5", canonical("http://a.test/1"), "allow"),
        ("https://b.test/x/3?p=2", None, "allow"),
        (
            "http://c.test/6",
            f"<!-- {canonical('http://a.test/1')} --><link rel=icon href='http://a.test/1'>",
            "allow",
        ),
        ("http://c.test/7", canonical("/8"), "allow"),
        ("http://c.test/8", canonical("7"), "allow"),
    ]
    pages_df = table(
        spark,
        "pages",
        [
            {"page_id": n, "url": url, "html": html}
            for n, (url, html, _) in enumerate(cases)
        ],
    )
    redirects = [
        {"url": "http://short.test/r", "target": "http://a.test/1"},
        {"url": "http://c.test/7"},
    ]
    redirects_df = create_local_df(spark, redirects, "url string, target string")
    results_by_id = collect_by_key(
        apply_url_rules(pages_df, create_rules_df(spark, URL_RULES), redirects_df),
        "page_id",
    )
    assert [results_by_id[page_id]["verdict"] for page_id in range(len(cases))] == [
        verdict for *_, verdict in cases
    ]
    assert (
        results_by_id[0]["rule"],
        results_by_id[0]["blocked_by"],
        results_by_id[5]["blocked_by"],
    ) == (None, "net/", None)


def test_allow_wins_ties_and_unknown_verdicts_raise(spark):
    rules_df = create_rules_df(
        spark, [UrlRule("block", "a.test"), UrlRule("allow", "A.test")]
    )
    assert (
        apply_url_rules(table(spark, "pages", [{"url": "http://a.test/"}]), rules_df)
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="verdict"):
        create_rules_df(spark, [UrlRule("deny", "test")])


def test_handles_many_path_rules_for_one_host(spark):
    rule_exprs = (
        "if(id % 2 = 0, 'block', 'allow') verdict",
        "'big.test' host",
        "'/é' || id path",
    )
    rules_df = spark.range(200_000).selectExpr(*rule_exprs)
    paths = ["/é7", "/é78/x", "/é199998", "/é1999990", "/é200001", "/é", ""]
    pages_df = table(
        spark,
        "pages",
        [
            {"url": f"http://u{user}.big.test{path}"}
            for user in range(150)
            for path in paths
        ],
    )
    assert set(
        collect_sorted_tuples(
            apply_url_rules(pages_df, rules_df), "path", "rule", "verdict"
        )
    ) == {
        ("/é7", "big.test/é7", "allow"),
        ("/é78/x", "big.test/é78", "block"),
        ("/é199998", "big.test/é199998", "block"),
        ("/é1999990", "big.test/é199999", "allow"),
        ("/é200001", "big.test/é20000", "block"),
        ("/é", None, "allow"),
        ("", None, "allow"),
    }


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        apply_url_rules(table(spark, "pages", []), create_rules_df(spark, [])).collect()
        == []
    )


def test_block_propagation_matches_reference_on_random_alias_graph(spark):
    rng = random.Random(1)
    hosts = ["a.test"] * 25 + ["b.net", "example.net", "example.com", "c.org", "d.org"]
    urls = [
        f"http://{rng.choice(hosts)}/{rng.choice(['en', 'de', 'fr'])}/{i}"
        for i in range(500)
    ]
    alias_targets = {url: rng.choice(urls) for url in rng.sample(urls[:400], 150)}
    redirects = [
        {"url": rng.choice(urls), "target": rng.choice(urls)} for _ in range(80)
    ]
    html_by_url = {
        url: rng.choice([canonical, refresh])(target)
        for url, target in alias_targets.items()
    }
    pages_df = table(
        spark,
        "pages",
        [
            {"page_id": n, "url": url, "html": html_by_url.get(url)}
            for n, url in enumerate(urls[:400])
        ],
    )
    roots = connected_component_roots(
        urls, [*alias_targets.items(), *(redirect.values() for redirect in redirects)]
    )
    blocked_roots = {roots[url] for url in urls if plainly_ruled(url)[3] == "block"}
    blocked_via_alias = {
        url
        for url in urls[:400]
        if roots[url] in blocked_roots and not plainly_ruled(url)[3]
    }
    result_df = apply_url_rules(
        pages_df,
        create_rules_df(spark, URL_RULES),
        create_local_df(spark, redirects, "url string, target string"),
    )
    expected = [
        "block" if url in blocked_via_alias else plainly_ruled(url)[3] or "allow"
        for url in urls[:400]
    ]
    assert (
        collect_by_key(result_df, "page_id", "verdict") == dict(enumerate(expected))
        and len(blocked_via_alias) > 30
    )


def test_handles_host_with_thirty_thousand_labels(spark):
    urls = [
        f"http://{'a.' * 30_000}example.net/{language}/{'b/' * 30_000}"
        for language in ("en", "de")
    ]
    pages_df = table(
        spark, "pages", [{"url": url, "html": canonical(urls[0])} for url in urls]
    )
    results = collect_sorted_tuples(
        apply_url_rules(pages_df, create_rules_df(spark, URL_RULES)),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert results == sort_rows(map(plainly_ruled, urls))


def test_job_assigns_verdict_to_every_page(spark, small_data):
    expected_by_id = {
        row["page_id"]: plainly_ruled(row["url"])
        for row in read_table_rows(small_data, "pages")
    }
    results = collect_sorted_tuples(
        filter_urls(spark, small_data), "page_id", "host", "path", "rule", "verdict"
    )
    assert results == sort_rows(
        (page_id, *fields, verdict or "allow")
        for page_id, (*fields, verdict) in expected_by_id.items()
    )
