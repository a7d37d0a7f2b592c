"""Tests for trie- and join-based URL filtering against brute force. All hosts are fictitious."""

import random
import re

import pytest

from refillbook.llm.url_filter import apply_url_rules, create_rule_table
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import with_conflicting_columns

RULES = [
    ("block", "test", "/"),
    ("allow", "Shop.test", "/en/"),
    ("block", "shop.test", "/en/ad"),
    ("allow", "both.example", None),
    ("block", "both.example", ""),
    ("block", None, "/"),
    (None, "example", "/"),
]
BOTH_STRATEGIES = pytest.mark.parametrize(
    "trie_bytes", [1 << 20, 0], ids=["trie", "joins"]
)


def run_url_filter(spark, urls, rules, **options):
    pages_df = make_df(spark, [(url,) for url in urls], "url string")
    conflicting_df = with_conflicting_columns(
        pages_df, "host", "Rule", "verdict", "page", "a.b"
    )
    result_df = apply_url_rules(
        conflicting_df, create_rule_table(spark, rules), **options
    )
    assert result_df.columns == [
        "url",
        "page",
        "a.b",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    return to_multiset(result_df.select("url", "host", "path", "rule", "verdict"))


@BOTH_STRATEGIES
def test_longest_matching_rule_takes_precedence(spark, trie_bytes):
    long_path = "/en/" + "x" * 1_000_000
    expected = [
        (
            "HTTP://A.SHOP.TEST/en/1?q=/x#y",
            "a.shop.test",
            "/en/1",
            "shop.test/en/",
            "allow",
        ),
        (
            "http://shop.test/en/adverts",
            "shop.test",
            "/en/adverts",
            "shop.test/en/ad",
            "block",
        ),
        ("http://shop.test/en", "shop.test", "/en", "test/", "block"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "block"),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "block"),
        ("http://É.test?next=http://b.test/", "É.test", "", None, "allow"),
        ("http://a.test:80/", "a.test:80", "/", None, "allow"),
        ("http://both.example#/", "both.example", "", "both.example", "block"),
        ("x://shop.test" + long_path, "shop.test", long_path, "shop.test/en/", "allow"),
        ("shop.test/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    urls = [row[0] for row in expected]
    assert run_url_filter(spark, urls, RULES, trie_bytes=trie_bytes) == to_multiset(
        expected
    )


@BOTH_STRATEGIES
def test_random_rules_match_brute_force(spark, trie_bytes):
    rng = random.Random(3)

    def random_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    verdicts = ["allow", "block"]
    rules = [
        (rng.choice(verdicts), random_text("ab.", 3), "/" + random_text("xy/", 3)[1:])
        for _ in range(40)
    ]
    urls = [
        f"http://{random_text('ab.', 6)}/{random_text('xy/', 5)}" for _ in range(500)
    ]
    expected = []
    for url in urls:
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((url, host, path, rule, verdict))
    assert sum(row[3] is not None for row in expected) > 100
    assert run_url_filter(spark, urls, rules, trie_bytes=trie_bytes) == to_multiset(
        expected
    )


def test_uses_default_verdict_without_rules(spark):
    expected = [("http://a.test/", "a.test", "/", None, "block")]
    assert run_url_filter(
        spark, ["http://a.test/"], [], otherwise="block"
    ) == to_multiset(expected)


def test_unknown_verdict_raises_value_error(spark):
    with pytest.raises(ValueError, match="'deny'"):
        run_url_filter(spark, [], [("deny", "test", "/")])
