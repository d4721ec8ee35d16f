"""Tests for URL rule matching and verdict propagation to aliases. All URLs are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import urls
from ledgerloom.llm.url_filter import filter_urls
from tests.llm.support import PAGES_SCHEMA, compute_reference_components
from tests.support import create_df, collect_sorted_rows

RULES = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("block", "bad.test", None),
    ("allow", "good.test", "/"),
    ("block", "a.tie.test", "/"),
    ("allow", "tie.test", "/a/"),
    ("block", "both.test", "/"),
    ("allow", "both.test", "/"),
    ("block", None, "/"),
    ("ponder", "test", "/"),
]


def run_url_filter(spark, pages, **options):
    rules = create_df(spark, "action string, host string, path string", RULES)
    conflicting_columns = {
        name: lit("x") for name in ("host", "rule", "address", "verdict")
    }
    return filter_urls(
        create_df(spark, PAGES_SCHEMA, pages).withColumns(conflicting_columns),
        rules,
        **options,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_longest_matching_rule_takes_precedence(spark, max_broadcast_bytes):
    cases = {
        "http://A.Example.NET/en/X?q#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://other.net?next=http://b/": ("other.net", "", None, "allow"),
        "ftp://Émail.dotnet/#/x": ("Émail.dotnet", "/", None, "allow"),
        "http://x.net:8080/": ("x.net:8080", "/", None, "allow"),
        "://bad.test#x": ("bad.test", "", "bad.test", "block"),
        "http://a.tie.test/a/": ("a.tie.test", "/a/", "tie.test/a/", "allow"),
        "http://both.test/\n": ("both.test", "/\n", "both.test/", "allow"),
        "bad.test/page": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), (1, "http://example.net/EN/"), (None, None)]
    result = run_url_filter(spark, pages, max_broadcast_bytes=max_broadcast_bytes)
    actual = collect_sorted_rows(result, "page_id", "host", "path", "rule", "verdict")
    assert sorted(actual, key=str) == sorted(
        ((n, *cases[url]) for n, url in pages), key=str
    )


@pytest.mark.parametrize("guess", [False, True])
def test_blocks_propagate_to_aliases_unless_a_rule_allows(spark, guess):
    def make_canonical_html(target):
        return f"<html><LINK href='{target}' rel=canonical>"

    refresh_tag = '<meta content="0; URL=http://uncrawled.test/x" http-equiv="refresh">'
    pages = [
        (
            1,
            "http://one.test/a/b",
            "<p>long</p>" * 50_000 + make_canonical_html("../c"),
        ),
        (2, "https://one.test/c", refresh_tag),
        (3, "http://www.one.test/c/?utm_source=feed", ""),
        (4, "http://good.test/", make_canonical_html("//bad.test/2")),
        (5, "http://bad.test/2", None),
        (6, "http://two.test/", make_canonical_html("http://bad.test/2")),
        (
            7,
            "http://three.test/",
            f"<!-- {make_canonical_html('http://bad.test/1')} -->",
        ),
        (8, "http://four.test/", '<link rel="stylesheet" href="http://bad.test/1">'),
        *(
            (n, f"http://m{n}.test/", make_canonical_html("http://bad.test/hub"))
            for n in range(100, 400)
        ),
    ]
    redirect_rows = [
        ("http://uncrawled.test/x", "https://BAD.test/1#top"),
        (None, "http://four.test/"),
    ]
    redirects = create_df(spark, "url string, location string", redirect_rows)
    result = run_url_filter(spark, pages, redirects=redirects, guess_aliases=guess)
    assert collect_sorted_rows(
        result, "page_id", "verdict", "decided_by", "alias_rule"
    ) == [
        (1, "block", "alias", "bad.test"),
        (2, "block", "alias", "bad.test"),
        (3, "block", "guess", "bad.test") if guess else (3, "allow", "default", None),
        (4, "allow", "rule", None),
        (5, "block", "rule", None),
        (6, "allow", "alias", "good.test/"),
        (7, "allow", "default", None),
        (8, "allow", "default", None),
        *((n, "block", "alias", "bad.test") for n in range(100, 400)),
    ]


def test_rules_and_declared_aliases_take_precedence_over_guessed_aliases(spark):
    pages = [
        (1, "http://shop.net", ""),
        (2, "http://www.shop.net/", ""),
        (3, "http://good.test:80/", '<link rel="canonical" href="http://bad.test/">'),
        (4, "http://good.test/", ""),
    ]
    columns = "page_id", "verdict", "decided_by", "alias_links"
    declared_verdicts = [(2, "block", "rule", None), (3, "block", "alias", "canonical")]
    baseline_df, guessed_df = (
        run_url_filter(spark, pages, guess_aliases=guess) for guess in (False, True)
    )
    assert collect_sorted_rows(baseline_df, *columns)[:3] == [
        (1, "allow", "default", None),
        *declared_verdicts,
    ]
    assert collect_sorted_rows(guessed_df, *columns)[:3] == [
        (1, "block", "guess", "guessed"),
        *declared_verdicts,
    ]


def test_verdicts_match_reference_connected_components_on_random_links(spark):
    rng = random.Random(0)
    hosts = [
        "bad.test",
        "x.net",
        "good.test",
        "example.net",
        *[f"free{n}.test" for n in range(26)],
    ]
    addresses = [
        f"{rng.choice(hosts)}/{rng.choice(['en', 'de'])}/{n}" for n in range(900)
    ]
    chain = addresses[700:760]
    cycle = addresses[760:790]
    links = [
        *((src, dst, "redirect") for src, dst in zip(chain, chain[1:])),
        *((src, dst, "redirect") for src, dst in zip(cycle, [*cycle[1:], cycle[0]])),
        *(
            (rng.choice(addresses), rng.choice(addresses), "redirect")
            for _ in range(120)
        ),
        *(
            (src, rng.choice(addresses), "canonical")
            for src in rng.sample(addresses[:720], 150)
        ),
        *(
            (src, rng.choice(addresses), "refresh")
            for src in rng.sample(addresses[:720], 100)
        ),
        *((src, src, "canonical") for src in addresses[:50]),
    ]
    tag_templates = {
        "canonical": '<link rel="canonical" href="https://{}">',
        "refresh": '<meta http-equiv="refresh" content="0; url=//{}">',
        "redirect": "",
    }
    html = defaultdict(str)
    link_types = defaultdict(set)
    for src, dst, link_type in links:
        html[src] += tag_templates[link_type].format(dst)
        for endpoint in {src} ^ {dst}:
            link_types[endpoint].add(link_type)

    def get_rule_action(address):
        host, _, path = address.partition("/")
        matches = [
            (-len(domain + (prefix or "")), action)
            for action, domain, prefix in RULES[:-2]
            if f".{host}".endswith(f".{domain.lower()}")
            and f"/{path}".startswith(prefix or "")
        ]
        return min(matches, default=(0, None))[1]

    components = compute_reference_components(addresses, [link[:2] for link in links])
    actions = defaultdict(set)
    for address in filter(get_rule_action, addresses):
        actions[components[address]].add(get_rule_action(address))
    expected = []
    for n, address in enumerate(addresses[:720]):
        component_actions = actions[components[address]]
        inherited_action = "block" if component_actions == {"block"} else "allow"
        alias_links = (
            " ".join(sorted(link_types[address]))
            if component_actions and not get_rule_action(address)
            else None
        )
        expected.append(
            (
                n,
                get_rule_action(address) or inherited_action,
                components[address],
                alias_links,
            )
        )

    pages = [
        (n, f"http://{address}", html[address])
        for n, address in enumerate(addresses[:720])
    ]
    redirect_rows = [
        (f"http://{src}", f"http://{dst}")
        for src, dst, link_type in links
        if link_type == "redirect"
    ]
    result = run_url_filter(
        spark,
        pages,
        redirects=create_df(spark, "url string, location string", redirect_rows),
    )
    assert (
        collect_sorted_rows(result, "page_id", "verdict", "alias_class", "alias_links")
        == expected
    )
    assert {verdict for _, verdict, _, alias_links in expected if alias_links} == {
        "allow",
        "block",
    }


def test_resolves_relative_links_against_page_url(spark):
    cases = {
        "g": "a.test/b/c/g",
        "./g/../h?x=../y": "a.test/b/c/h?x=../y",
        "../../../g": "a.test/g",
        "..": "a.test/b/",
        " /g#s": "a.test/g",
        "?y": "a.test/b/c/d?y",
        "//G.test": "g.test",
        "mailto:someone": None,
        "#s": None,
    }
    links_df = create_df(spark, "link string", [(link,) for link in cases])
    resolved_df = links_df.select(
        "link", urls.resolve_url(lit("a.test/b/c/d?q"), col("link"))
    )
    assert dict(resolved_df.collect()) == cases
