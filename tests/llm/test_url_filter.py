"""Tests for URL rules, link extraction and reputation propagation. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from rollbook.llm.__main__ import main
from rollbook.llm.queries import URL_RULES
from rollbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import collect_multiset, data_dir, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
URL_RULE_CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#top",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://bare.net", "bare.net", "", None, ALLOW),
    ("http://port.net:80/", "port.net:80", "/", None, ALLOW),
    ("ftp://É.org/fr/a://b.net/", "É.org", "/fr/a://b.net/", "org/fr/", ALLOW),
    ("http://example.com/de/\n", "example.com", "/de/\n", "example.com/de/", BLOCK),
    ("http://example.com?/de/", "example.com", "", None, ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_matching_rule_takes_precedence(table):
    pages = with_conflicting_columns(
        table(PAGE_SCHEMA, [(None, url, None) for url, *_ in URL_RULE_CASES])
    )
    assert collect_multiset(
        classify_urls(pages, URL_RULES).drop("trust", "distrust")
    ) == Counter((None, *row[1:]) for row in URL_RULE_CASES)


def test_extracts_only_anchor_links_to_other_hosts(table):
    html = """<a href="/own"><a href="http://a.test/self"><A class=x HREF = 'HTTPS://B.test?q'><a href=//c.test>
        <a data-href="http://no.test"><img src="http://no.test"><abbr href="http://no.test">"""
    pages = table(
        PAGE_SCHEMA,
        [
            (1, "http://a.test/", html + "<a " * 50_000 + '<a href="http://d.test">'),
            (2, None, html),
        ],
    )
    assert sorted(collect_rows(extract_host_links(pages))) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
        ("a.test", "d.test"),
    ]


def test_scores_match_matrix_power_series(table):
    rng = random.Random(0)
    edges = {(a, b) for a, b in (rng.sample(range(12), 2) for _ in range(25))}
    adjacency = np.zeros((12, 12))
    adjacency[tuple(zip(*edges))] = 1
    expected = []
    for matrix, seed in (
        (adjacency, np.eye(12)[0]),
        (adjacency.T, 0.5 * np.eye(12)[1]),
    ):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected.append(
            sum(seed @ np.linalg.matrix_power(transition, power) for power in range(5))
        )
    edges_df = table(
        "source string, target string", [(f"{a:02}", f"{b:02}") for a, b in edges]
    )
    seeds_df = table(
        "host string, trust double, distrust double",
        [("00", 1.0, None), ("01", 0.0, 0.5)],
    )
    scores = collect_rows(
        compute_host_reputation(edges_df, seeds_df, tolerance=0, max_steps=4)
    )
    assert len(scores) == 12
    assert np.array([row[1:] for row in sorted(scores)]).T == pytest.approx(
        np.array(expected)
    )


@pytest.fixture
def seeded_cycle(table):
    edges_df = table("source string, target string", [("a", "b"), ("b", "a")])
    return edges_df, table(
        "host string, trust double, distrust double", [("a", 1.0, 0.0)]
    )


def test_propagation_on_cycle_converges_to_tolerance(seeded_cycle):
    # 0.85**43 is the first power of the damping factor below the tolerance.
    expected = {
        host: sum(0.85**step for step in range(first_step, 44, 2))
        for first_step, host in enumerate("ab")
    }
    assert dict(
        collect_rows(compute_host_reputation(*seeded_cycle).select("host", "trust"))
    ) == pytest.approx(expected)


def test_propagation_warns_on_early_stop_and_rejects_non_terminating_options(
    seeded_cycle,
):
    with pytest.warns(UserWarning, match="0.85 to pass on"):
        compute_host_reputation(*seeded_cycle, max_steps=1)
    for invalid_options in ({"damping": 1}, {"tolerance": 0}):
        with pytest.raises(ValueError, match="max_steps"):
            compute_host_reputation(*seeded_cycle, **invalid_options)


def test_distrust_propagates_backward_and_trust_forward(table):
    target_by_host = {
        "good": "friend",
        "friend": "junk",
        "farm": "spam",
        "feeder": "farm",
        "spam": "victim",
        "victim": "x",
    }
    rows = [
        (1, f"http://{host}.test/", f'<a href="http://{target}.test/">')
        for host, target in target_by_host.items()
    ]
    rules = [
        Rule(ALLOW, "good.test"),
        Rule(ALLOW, "spam.test"),
        Rule(BLOCK, "spam.test"),
        Rule(BLOCK, "junk.test"),
    ]
    verdicts = collect_rows(
        classify_urls(table(PAGE_SCHEMA, rows), rules).select("host", "verdict")
    )
    assert len(verdicts) == len(rows)
    assert {host for host, verdict in verdicts if verdict == BLOCK} == {
        "spam.test",
        "farm.test",
        "feeder.test",
    }


def test_empty_table_and_no_rules(table):
    assert collect_rows(classify_urls(table(PAGE_SCHEMA, []), [])) == []


def test_cli_classifies_sample_table(spark, tmp_path):
    main(
        [
            "url_verdicts",
            "--data-dir",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    verdicts = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "verdicts")).select("page_id", "verdict")
        )
    )
    assert sorted(zip(verdicts)) == sorted(read_sample_rows("pages", "page_id"))
    assert set(verdicts.values()) == {ALLOW, BLOCK}
