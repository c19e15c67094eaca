import random

import pytest

from podium.llm.url_filter import CORPUS_RULES, RuleTrie, judge_urls


def longest_rule(host, path, rules):
    """Try every rule by itself."""
    fitting = []
    for text, verdict in rules:
        rule_host, slash, rest = text.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            fitting.append((text, verdict))
    return max(fitting, key=lambda rule: len(rule[0]), default=None)


def test_trie_agrees_with_trying_every_rule():
    rng = random.Random(3)
    hosts = ["org", "example.org", "a.example.org", "notexample.org", "com", "x.com", "", "a..org"]
    paths = ["", "/", "/es", "/es/", "/es/1", "/en/1", "/en/12/3", "/en/2", "/de/", "/fr/x", "//", "/es//"]
    for _ in range(2_000):
        host, path = rng.choice(hosts), rng.choice(paths)
        assert RuleTrie(CORPUS_RULES).find(host, path) == longest_rule(host, path, CORPUS_RULES)


def test_rules_without_a_path_and_contradicting_rules():
    trie = RuleTrie([("x.org", "allow"), ("y.org/", "allow"), ("y.org/", "block")])
    assert trie.find("a.x.org", "") == ("x.org", "allow")
    assert trie.find("y.org", "/a") == ("y.org/", "block")
    assert trie.find("org", "/") is None


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://WWW.Example.ORG/es/1?q=/en/#x", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org?x", "example.org", "", None, "allow"),
        ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        ("a://b://c/d", "b:", "//c/d", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_urls_are_parted_and_judged(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "own")], "page_id long, url string, rule string")
    row = judge_urls(pages, CORPUS_RULES).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), CORPUS_RULES).count() == 0
