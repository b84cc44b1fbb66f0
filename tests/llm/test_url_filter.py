"""URL filter tests. All hosts and pages defined in this file are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np
import pytest

from skylattice.llm.host_trust import propagate_trust
from skylattice.llm.queries import URL_RULES, url_verdicts
from skylattice.llm.url_filter import UrlRule, extract_host_links, classify_urls
from tests.compare import assert_rows
from tests.llm.samples import read_rows, uses_python_udf, with_conflicting_columns


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_anchor_tags(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.COM/en/X?q#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://b.com?to=http://net/es/": ("b.com", "", None, "allow"),
        "http://net/es/\nx": ("net", "/es/\nx", "net/es/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "http://c.net:80/fr/": ("c.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*enumerate(cases), (None, None), (None, None)]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(*row, None) for row in urls])
    )
    classified_df = classify_urls(pages_df, URL_RULES).drop("trust", "distrust")
    assert_rows(classified_df, [(page_id, *cases[url]) for page_id, url in urls])


def test_extracts_links_to_external_hosts(spark):
    html = (
        """<A class=x HREF = '//B.test?x'><a href=http://c.test><a href="/own"><abbr href="//d">
        <a data-href="//e.test"><a href="https://a.test/self">"""
        + "<a " * 200_000
    )
    links_df = extract_host_links(
        make_pages_df(spark, [(1, "http://a.test/", html), (2, None, html)])
    )
    assert_rows(links_df, [("a.test", "b.test"), ("a.test", "c.test")])


def test_unmatched_hosts_are_classified_by_link_graph(spark):
    html_by_host = {
        "good.test": make_anchor_tags("vouched.test"),
        "bad.test": make_anchor_tags("victim.test"),
        "feeder.test": make_anchor_tags("bad.test"),
        "second.test": make_anchor_tags("feeder.test"),
        "vouched.test": make_anchor_tags("bad.test"),
        "victim.test": "",
        "my-casino.test": "",
        "occasinoal.test": "",
        "fan.test": make_anchor_tags("listed.test"),
    }
    pages_df = make_pages_df(
        spark, [(0, f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    conflicting_rules = [UrlRule("allow", "bad.test"), UrlRule("block", "bad.test")]
    rules = [UrlRule("allow", "good.test"), *conflicting_rules]
    seeds_df = spark.createDataFrame(
        [("listed.test", False)], "host string, trusted boolean"
    )
    blocked_rows = (
        classify_urls(pages_df, rules, seeds_df).filter("verdict = 'block'").collect()
    )
    blocked_hosts = {row.host.removesuffix(".test") for row in blocked_rows}
    assert blocked_hosts == {"bad", "feeder", "second", "my-casino", "fan"}


def test_blocks_hosts_linking_to_blocked_host_with_high_in_degree(spark):
    referrers = {f"feeder{n}.test": make_anchor_tags("bad.test") for n in range(300)}
    html_by_host = referrers | {
        "bad.test": make_anchor_tags("victim.test"),
        "second.test": make_anchor_tags("feeder0.test"),
        "good.test": make_anchor_tags("vouched.test"),
        "vouched.test": make_anchor_tags("bad.test"),
        "directory.test": make_anchor_tags(
            "bad.test", *(f"other{n}.test" for n in range(50))
        ),
        "victim.test": "",
    }
    pages_df = make_pages_df(
        spark, [(0, f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    classified_df = classify_urls(
        pages_df, [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    )
    blocked_hosts = {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    }
    assert blocked_hosts == {"bad.test", "second.test", *referrers}


@pytest.mark.usefixtures("large_data_plans")
def test_trust_scores_match_power_iteration_on_graph_with_hub(spark):
    rng = random.Random(1)
    edges = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(40)) for _ in range(120)
    ]
    seeds = [(0, True), (1, True), (1, True), (2, False), (3, None)]
    adjacency = np.zeros((40, 40))
    for src, dst in edges:
        adjacency[src, dst] = src != dst

    def pagerank(matrix, seed_hosts):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        scores = restart = 0.15 * np.isin(np.arange(40), seed_hosts)
        for _ in range(8):
            scores = restart + 0.85 * scores @ transition_matrix
        return scores.tolist()

    scores_df = propagate_trust(
        spark.createDataFrame([*edges, (None, 1)], "src int, dst int"),
        spark.createDataFrame(seeds, "host int, trusted boolean"),
        steps=8,
    )
    expected = zip(range(40), pagerank(adjacency, [0, 1]), pagerank(adjacency.T, [2]))
    assert_rows(scores_df, [row for row in expected if any(row[1:])])


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    result_df = url_verdicts(spark, sample_dir)
    rows_by_id = {row.page_id: row for row in result_df.collect()}
    for page in read_rows(sample_dir, "pages"):
        url, row = urlsplit(page["url"]), rows_by_id.pop(page["page_id"])
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{url.hostname}".endswith(f".{rule.host}")
            and url.path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert (row.host, row.path, row.rule) == (
            url.hostname,
            url.path,
            rule and rule.name,
        )
        assert rule is None or row.verdict == rule.verdict
    assert not rows_by_id and not uses_python_udf(result_df)


def test_empty_table_without_rules(spark):
    assert classify_urls(make_pages_df(spark, []), [], blocked_words=[]).collect() == []
