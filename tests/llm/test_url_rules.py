"""Wildcard rules agree with regular expressions, and host rules with a plain reading of them."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagelens.llm.url_rules import BLOCK, GlobAutomaton, HostRule, host_of, judge, path_of

RULES = [
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
]


def as_regex(glob):
    parts = re.split(r"(\*+|\?)", glob)
    kinds = {"*": "[^/]*", "?": "[^/]", "": ""}
    return "".join(kinds.get(p, ".*" if set(p) == {"*"} else re.escape(p)) for p in parts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab/.*?é", min_size=1, max_size=30), min_size=1, max_size=12),
    st.lists(st.text("ab/.éx", max_size=40), max_size=20),
)
def test_automaton_equals_regular_expressions(globs, texts):
    want = [next((i for i, g in enumerate(globs) if re.fullmatch(as_regex(g), t, re.DOTALL)), -1) for t in texts]
    assert GlobAutomaton.build(globs).first_match(texts).tolist() == want


URLS = [
    ("http://Example.ORG/es/x?q=/en/", "example.org", "/es/x", "example.org/es/", "block"),
    ("https://a.b.example.org/en/17#top", "a.b.example.org", "/en/17", "example.org/en/1", "block"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://x.com/ES/a.org/es/", "x.com", "/ES/a.org/es/", None, "allow"),
    ("https://x.com/fr/setup.zip", "x.com", "/fr/setup.zip", "com/fr/", "allow"),
    ("https://x.com/setup.zip", "x.com", "/setup.zip", None, "block"),
    ("https://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    ("ftp://Ünï.org/://y", "Ünï.org", "/://y", "org/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://" + "a" * 50_000 + ".org/", "a" * 50_000 + ".org", "/", "org/", "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_host_rules(spark):
    urls = spark.createDataFrame([(i, row[0]) for i, row in enumerate(URLS)], "id int, url string")
    parts = urls.select("id", host_of(urls.url).alias("host"), path_of(urls.url).alias("path"))
    judged = parts.withColumn("judged", judge(spark, parts.host, parts.path, RULES)).orderBy("id")
    assert [(r.host, r.path, *r.judged) for r in judged.collect()] == [row[1:] for row in URLS]
    assert judged.limit(0).collect() == []


def test_many_rules_need_many_words(spark):
    rules = [HostRule(f"site{i}.net", "/", BLOCK) for i in range(200)]
    hosts = spark.range(250).selectExpr("concat('www.site', id, '.net') host", "'/x' path", "id")
    judged = hosts.select("id", judge(spark, hosts.host, hosts.path, rules).alias("judged")).collect()
    assert all((r.judged.rule == f"site{r.id}.net/") == (r.id < 200) for r in judged)


def test_wildcards_in_a_host_rule_are_an_error(spark):
    with pytest.raises(ValueError, match="no wildcards"):
        judge(spark, F.lit("x.org"), F.lit("/"), [HostRule("*.org", "/", BLOCK)])
