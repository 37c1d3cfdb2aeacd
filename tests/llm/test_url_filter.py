"""Tests for URL rules, link extraction and block propagation. All URLs are synthetic."""

import random
import re
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from axlewatch.llm.joins import create_literal_table
from axlewatch.llm.queries import URL_RULES, url_verdicts
from axlewatch.llm.url_filter import RULE_SCHEMA, classify_urls
from axlewatch.llm.urls import extract_canonical_and_refresh_links, resolve_url
from axlewatch.queries.inputs import table
from tests.llm.corpus import make_df, to_sorted_tuples, lower, pages, uses_python_udf


def make_canonical_link_html(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


def match_rules_brute_force(url: str | None, rules) -> tuple:
    """Return the host, path, best-matching rule and its verdict by checking every rule."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    matches = [
        (
            len(domain + prefix),
            verdict == "allow",
            len(domain),
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matches, default=(None, None))[-2:]


def test_verdicts_match_union_find_on_random_graph(spark):
    rng = random.Random(0)
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "ok.test", "/"),
        ("allow", "bad.test", "/1"),
    ]
    hosts = rng.choices(["free.test", "www.bad.test", "ok.test"], [40, 2, 2], k=600)
    urls = [f"http://{host}/{i}" for i, host in enumerate(hosts)]
    links = [rng.sample(urls[100:], 2) for _ in range(250)] + [*zip(urls, urls[1:100])]
    verdicts = {url: match_rules_brute_force(url, rules)[-1] for url in urls}
    parents = {}

    def find_root(url: str) -> str:
        return find_root(parents[url]) if url in parents else url

    for a, b in links:
        if find_root(a) != find_root(b) and "allow" not in (verdicts[a], verdicts[b]):
            parents[find_root(a)] = find_root(b)
    blocked = sorted((url for url in urls if verdicts[url] == "block"), reverse=True)
    min_blocked_by_root = {
        find_root(url): url.removeprefix("http://") for url in blocked
    }
    aliases = {
        url: None if verdicts[url] else min_blocked_by_root.get(find_root(url))
        for url in urls
    }
    expected = [
        (u, verdicts[u] or ("block" if a else "allow"), a) for u, a in aliases.items()
    ]

    classified_df = classify_urls(
        pages(spark, [(None, url, None) for url in urls]),
        create_literal_table(spark, rules, RULE_SCHEMA),
        make_df(spark, links, source=pa.string(), target=pa.string()),
    )
    assert any(aliases.values())
    assert to_sorted_tuples(
        classified_df.select("url", "verdict", "blocked_alias")
    ) == to_sorted_tuples(expected)


def test_url_verdicts_match_brute_force_without_shuffle(spark, fleet_dir):
    page_rows = table(spark, fleet_dir, "pages").select("page_id", "url").collect()
    matches = (
        (page_id, *match_rules_brute_force(url, URL_RULES))
        for page_id, url in page_rows
    )
    classified_df = url_verdicts(spark, fleet_dir).drop("blocked_alias")
    assert (
        "hashpartitioning"
        not in classified_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_tuples(classified_df) == to_sorted_tuples(
        (*row, verdict or "allow") for *row, verdict in matches
    )


@pytest.mark.parametrize("tried_in_turn", [0, 10])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, tried_in_turn):
    monkeypatch.setattr("axlewatch.llm.url_filter._RULES_TRIED_IN_TURN", tried_in_turn)
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/de/?u=http://x.org/", "É.com", "/de/", "com/de/", "block"),
        ("http://x.com/de", "x.com", "/de", None, "allow"),
        ("http://tie.net/a", "tie.net", "/a", "tie.net", "allow"),
        ("http://tie.net/a", "tie.net", "/a", "tie.net", "allow"),
        (
            "http://" + "a." * 5000 + "com/fr/",
            "a." * 5000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("block", "TIE.net", ""),
        ("allow", "tie.net", None),
        ("block", None, ""),
    ]
    rules_df = create_literal_table(
        spark, [*URL_RULES, *URL_RULES, *edge_case_rules], RULE_SCHEMA
    )
    classified_df = classify_urls(
        pages(spark, [(None, case[0], None) for case in cases]), rules_df
    )
    assert not uses_python_udf(classified_df)
    assert to_sorted_tuples(
        classified_df.drop("page_id", "blocked_alias")
    ) == to_sorted_tuples(cases)


def test_blocks_propagate_to_aliases_but_not_through_allowed_urls(spark):
    rules = [("block", "bad.test", "/"), ("allow", "ok.test", "/")]
    rules_df = create_literal_table(spark, rules, RULE_SCHEMA)
    rows = [
        (
            1,
            "http://mirror.test/a",
            "<p>x" * 10**6 + make_canonical_link_html("https://bad.test/uncrawled"),
        ),
        (2, "http://hop.test/0", None),
        (3, "https://mirror.test/a#part", ""),
        (4, "http://ok.test/hub", make_canonical_link_html("//bad.test")),
        (5, "http://fan.test/", make_canonical_link_html("http://ok.test/hub")),
        (
            6,
            "http://bad.test/x",
            '<meta http-equiv="Refresh" content="0; URL=http://next.test">',
        ),
        (7, "http://next.test/", make_canonical_link_html("/")),
        (8, "http://loop.test/a", make_canonical_link_html("b")),
        (9, "http://loop.test/b", make_canonical_link_html("a")),
    ]
    redirects = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(12)
    ]
    redirects += [
        ("http://hop.test/12", "http://mirror.test/a"),
        (None, "http://bad.test/"),
    ]
    redirects_df = make_df(spark, redirects, source=pa.string(), target=pa.string())
    classified_df = classify_urls(pages(spark, rows), rules_df, redirects_df)
    assert to_sorted_tuples(
        classified_df.select("page_id", "verdict", "blocked_alias")
    ) == [
        (1, "block", "bad.test/uncrawled"),
        (2, "block", "bad.test/uncrawled"),
        (3, "block", "bad.test/uncrawled"),
        (4, "allow", None),
        (5, "allow", None),
        (6, "block", None),
        (7, "block", "bad.test/x"),
        (8, "allow", None),
        (9, "allow", None),
    ]


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.test/b/c/d?q", "https://a.test"]
    links = "g ./g g/ /g //g ?y g?y/../x#s #s . .. ../g ../../../g /./g g/../h ftp://z/".split()
    pairs = [(base, link) for base in bases for link in links]
    links_df = make_df(spark, pairs, base=pa.string(), link=pa.string())
    resolved_df = links_df.select("*", resolve_url(col("base"), col("link")))
    assert to_sorted_tuples(resolved_df) == to_sorted_tuples(
        (*pair, urljoin(*pair)) for pair in pairs
    )


def test_link_extraction_ignores_comments_scripts_and_unrelated_tags(spark):
    html = (
        f"<!-- {make_canonical_link_html('/comment')} --><script>'{make_canonical_link_html('/script')}'</script>"
        "<link rel=stylesheet href=/style><LINK HREF='/x?a=1&amp;b=2' REL=Canonical>"
        """<meta http-equiv=refresh content="30"><meta content="5;url='/y'" http-equiv=refresh>"""
    )
    targets_df = extract_canonical_and_refresh_links(
        pages(spark, [(1, "http://a.test/", html)])
    ).select("target")
    assert to_sorted_tuples(targets_df) == [
        ("http://a.test/x?a=1&b=2",),
        ("http://a.test/y",),
    ]


def test_handles_empty_pages_and_rules(spark):
    assert (
        classify_urls(
            pages(spark, []), create_literal_table(spark, [], RULE_SCHEMA)
        ).collect()
        == []
    )
