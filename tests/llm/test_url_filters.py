"""Test URL rules against SQL, and score propagation against an exact linear solve. All hosts are fictional."""

import random
from collections import Counter
from importlib import resources

import numpy as np
import pytest
from pyspark.sql.functions import lit

from keyloom.llm.jobs import URL_RULES, url_verdicts
from keyloom.llm.url_filters import (
    PropagationConfig,
    extract_host_links,
    classify_urls,
    rank_hosts,
)
from keyloom.plans.lineage import Snapshot, scratch_folder
from tests.comparing import as_dict, assert_matches_sql, as_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_longest_matching_rule_takes_precedence(frame):
    cases = {
        "HTTP://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://example.com/de/1://org/fr/": (
            "example.com",
            "/de/1://org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://É.org/FR/": ("É.org", "/FR/", None, "allow"),
        "http://bare.net?to=/": ("bare.net", "", None, "allow"),
        "http://free-casino.example/": ("free-casino.example", "/", None, "block"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = frame(PAGE_SCHEMA, [(None, url, None) for url in cases] * 2)
    classified = classify_urls(
        pages.withColumns(dict.fromkeys(["host", "verdict", "src"], lit("extra"))),
        URL_RULES,
    )
    assert as_multiset(classified.select("host", "path", "rule", "verdict")) == Counter(
        [*cases.values()] * 2
    )


def test_extracts_only_anchor_links_to_other_hosts(frame):
    html = """<A class=x HREF='HTTPS://B.example/1'> <a href=//c.example?x> <a href="/own"> <a href="http://a.example">
        <img src="http://d.example"> <a data-href="http://e.example"> <a href="mailto:f@f.example">"""
    pages = frame(
        PAGE_SCHEMA,
        [(1, "http://a.example/", "<p>" * 100_000 + html * 2), (2, None, html)],
    )
    assert as_multiset(extract_host_links(pages)) == {
        ("a.example", "b.example"): 1,
        ("a.example", "c.example"): 1,
    }


def test_distrust_propagates_backwards_and_trust_outweighs_it(frame):
    links = {
        "good": ["news"],
        "news": ["bad"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
    }
    pages = [
        (0, f"http://{host}/", "".join(f'<a href="//{dst}">' for dst in links[host]))
        for host in links
    ]
    seeds = frame(
        "host string, verdict string",
        [("good", "allow"), ("bad", "block"), ("bad", "allow"), (None, None)],
    )
    classified = classify_urls(frame(PAGE_SCHEMA, pages), [], seeds)
    assert {
        host
        for (host,) in as_multiset(
            classified.filter("verdict = 'block'").select("host")
        )
    } == {"bad", "farm", "feeder"}


def test_unrelated_seeds_do_not_affect_scores_or_verdicts(frame):
    links = frame(
        "src string, dst string",
        [("outer", "feeder"), ("feeder", "farm"), ("farm", "bad")],
    )
    unrelated_seeds = [
        (f"idle-{index}", verdict)
        for index, verdict in enumerate(["allow", "block"] * 2500)
    ]
    baseline, with_unrelated = (
        as_dict(
            rank_hosts(
                links,
                frame("host string, verdict string", [("bad", "block"), *extra_seeds]),
            )
        )
        for extra_seeds in ([], unrelated_seeds)
    )
    assert baseline["outer"] == (0, pytest.approx(0.15 * 0.85**3), "block")
    assert {host: with_unrelated.get(host) for host in baseline} == baseline


@pytest.fixture
def tables_on_disk(spark, monkeypatch) -> list[int]:
    """Record the number of intermediate tables on disk before each snapshot is written."""
    counts = []
    original_init = Snapshot.__init__
    initial_count = len(scratch_folder(spark).names_in(""))

    def counting_init(*args, **kwargs) -> None:
        counts.append(len(scratch_folder(spark).names_in("")) - initial_count)
        original_init(*args, **kwargs)

    monkeypatch.setattr(Snapshot, "__init__", counting_init)
    return counts


@pytest.mark.parametrize("damping, n_cycles", [(0.2, 1), (0.85, 3000)])
def test_scores_converge_in_two_passes_for_any_number_of_cycles(
    frame, tables_on_disk, damping, n_cycles
):
    links = frame(
        "src int, dst int", [(host, host ^ 1) for host in range(2 * n_cycles)]
    )
    seeds = frame(
        "host int, verdict string", [(2 * cycle, "block") for cycle in range(n_cycles)]
    )
    (non_seed_host,) = (
        rank_hosts(links, seeds, PropagationConfig(damping))
        .filter("host = 1")
        .collect()
    )
    assert non_seed_host.distrust == pytest.approx(damping / (1 + damping), abs=1e-6)
    assert len(tables_on_disk) == len(["links", "seeds", "pass", "pass", "result"])


def test_scores_match_personalised_pagerank_and_old_snapshots_are_deleted(
    frame, tables_on_disk
):
    rng = random.Random(4)
    n_hosts = 12
    damping = PropagationConfig().damping
    links = sorted({tuple(rng.sample(range(n_hosts), 2)) for _ in range(30)})
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    seeds = frame("host int, verdict string", [(0, "allow"), (1, "block")])
    ranked = as_dict(
        rank_hosts(frame("src int, dst int", links), seeds, PropagationConfig(damping))
    )
    for seed, matrix in enumerate([adjacency, adjacency.T]):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T,
            (1 - damping) * np.eye(n_hosts)[seed],
        )
        assert [
            ranked.get(host, (0, 0))[seed] for host in range(n_hosts)
        ] == pytest.approx(expected, abs=5e-4)
    assert len(tables_on_disk) > 5 and max(tables_on_disk) == 3


def test_rules_on_sample_data_match_sql(spark, sample_dir):
    matched_rules = url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert (
        assert_matches_sql(
            matched_rules,
            resources.read_text("keyloom.llm", "sql/url_rules.sql"),
            sample_dir,
        )
        > 0
    )
