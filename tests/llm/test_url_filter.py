"""Tests for URL rule matching and host reputation propagation against an exact linear solve."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm import joins
from riskloom.llm.graphs import personalised_pagerank
from riskloom.llm.queries import URL_RULES
from riskloom.llm.url_filter import (
    PropagationSettings,
    UrlRule,
    filter_urls,
    compute_host_reputation,
)
from riskloom.sources.tables import create_literal_table
from tests.llm.corpus import collect_checking_passthrough, make_documents

SCHEMA = "url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.COM/en/A?x=/fr/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#top": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://example.net/es/": (
            "example.com",
            "",
            None,
            "allow",
        ),
        "ftp://net/es/a\nb": ("net", "/es/a\nb", "net/es/", "block"),
        "http://Ö.example.net:80/fr/": ("Ö.example.net:80", "/fr/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_documents(spark, [(url, None) for url in cases] * 2, SCHEMA)
    rows = collect_checking_passthrough(filter_urls(pages_df, URL_RULES))
    actual = Counter(
        (row.url, (row.host, row.path, row.rule, row.verdict)) for row in rows
    )
    assert actual == dict.fromkeys(cases.items(), 2)


def test_distrust_propagates_along_inlinks_and_trust_along_outlinks(spark):
    links = {
        "bad": ["victim"],
        "good": ["news"],
        "news": ["bad", "news"],
        "farm": ["BAD", "bad"],
        "feeder": ["farm"],
        "victim": [],
        "loner": [],
    }
    anchor = "<A class=x HREF='//{}.test/p'>out</A> <a href=\"/in\">in</a>"
    pages = [
        (f"http://{host}.test/", "".join(map(anchor.format, targets)))
        for host, targets in links.items()
    ]
    rules = [UrlRule("allow", "good.test", "/"), UrlRule("block", "bad.test", "/")]
    rows = filter_urls(make_documents(spark, pages, SCHEMA), rules).collect()
    assert {
        row.host[:-5]: (row.verdict, row.trust, round(row.distrust, 5)) for row in rows
    } == {
        "bad": ("block", 0.85**2, 1),
        "good": ("allow", 1, 0.36125),
        "news": ("allow", 0.85, 0.425),
        "farm": ("block", 0, 0.425),
        "feeder": ("block", 0, 0.36125),
        "victim": ("allow", pytest.approx(0.85**3), 0),
        "loner": ("allow", 0, 0),
    }


def test_isolated_seeds_do_not_affect_other_hosts(spark):
    links = [("feeder", "farm"), ("farm", "bad"), ("good", "news"), ("news", "blog")]
    seeds = [("bad", "block"), ("good", "allow")]
    isolated_seeds = [
        (f"{host}{n}", verdict) for host, verdict in seeds for n in range(3000)
    ]

    def collect_reputation(seeds):
        reputation_df = compute_host_reputation(
            create_literal_table(spark, links, "source string, target string"),
            create_literal_table(spark, seeds, "host string, verdict string"),
        )
        return {host: rest for host, *rest in reputation_df.collect() if host.isalpha()}

    with_isolated_seeds = collect_reputation(seeds + isolated_seeds)
    assert with_isolated_seeds["feeder"] == [0, pytest.approx(0.85**2), "block"]
    assert with_isolated_seeds == collect_reputation(seeds)


def test_distrust_propagates_until_below_low_threshold(spark):
    edges_df = create_literal_table(
        spark, [(n + 1, n) for n in range(4)], "source int, target int"
    )
    seeds_df = create_literal_table(spark, [(0, "block")], "host int, verdict string")
    result_df = compute_host_reputation(
        edges_df, seeds_df, PropagationSettings(damping=0.01, min_distrust=5e-7)
    )
    assert {row.host for row in result_df.collect() if row.verdict == "block"} == {
        0,
        1,
        2,
        3,
    }


def test_pagerank_matches_exact_solution_on_graph_with_cycles_and_hubs(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 6)
    n, damping = 40, 0.3
    adjacency = np.random.default_rng(1).random((n, n)) < 0.05
    adjacency[::3, 0], adjacency[1, ::2], adjacency[5] = True, True, False
    edges_df = create_literal_table(
        spark, np.argwhere(adjacency).tolist(), "source int, target int"
    )
    seeds_df = create_literal_table(spark, [(1,), (2,), (2,)], "node int")
    scores = dict(
        personalised_pagerank(edges_df, seeds_df, damping, tolerance=1e-3).collect()
    )

    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    exact = np.linalg.solve(
        np.eye(n) - damping * transition_matrix.T, np.isin(range(n), (1, 2))
    )
    assert np.abs(exact - [scores.get(node, 0) for node in range(n)]).sum() < 1e-3


def test_empty_pages_and_rules_return_empty_result(spark):
    assert filter_urls(make_documents(spark, [], SCHEMA), []).isEmpty()
