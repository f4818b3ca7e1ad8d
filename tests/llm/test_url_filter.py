"""Test indexed URL rule matching against a brute-force scan of all rules. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, spark_partition_id

from tests.llm.made_up import ascii_lower, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows, session_settings
from wardlens.llm.queries import SITE_RULES
from wardlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_PATTERNS,
    PatternRule,
    RuleIndex,
    SiteRule,
    classify_urls,
)


def run_url_filter(spark, urls, rules):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    return [row[2:] for row in collect_sorted_rows(classify_urls(pages_df, rules))]


def test_verdicts_for_known_examples(spark, either_join):
    long_path = "/" + "a/" * 300_000 + "ads"
    cases = {
        "https://WWW.Example.NET/en/1?x#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            None,
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", None, BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", None, BLOCK),
        "https://example.net?/en/": ("example.net", "", None, None, ALLOW),
        "https://example.net:80/": ("example.net:80", "/", None, None, ALLOW),
        "http://a.com/?to=http://b.net/": ("a.com", "/", None, None, ALLOW),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", None, ALLOW),
        "http://Casino-win.org/en/": (
            "casino-win.org",
            "/en/",
            None,
            "^casino^",
            BLOCK,
        ),
        "http://É.com/roads\n": ("É.com", "/roads\n", None, None, ALLOW),
        "http://a.com" + long_path: ("a.com", long_path, None, "^ads^", BLOCK),
        "example.net/": ("", "", None, None, ALLOW),
        "": ("", "", None, None, ALLOW),
        None: ("", "", None, None, ALLOW),
    }
    assert run_url_filter(spark, cases, SITE_RULES + BLOCKLIST_PATTERNS) == list(
        cases.values()
    )


def test_index_matches_brute_force_on_random_rules(spark, either_join):
    rng = random.Random(8)

    def generate_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    def find_best_rule(url):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        host_rules = (
            rule for rule in site_rules if f".{host.lower()}".endswith(f".{rule.host}")
        )
        matches = [rule for rule in host_rules if path.startswith(rule.path)]
        matches = matches or [
            rule
            for rule in pattern_rules
            if re.search(to_regex(rule.pattern), ascii_lower(url))
        ]
        best = min(
            matches,
            key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
            default=None,
        )
        return (best.name, best.verdict) if best else (None, ALLOW)

    def to_regex(pattern):
        return "".join(
            {"*": ".*", "^": "(^|[^a-z0-9]|$)"}.get(char, re.escape(char))
            for char in pattern
        )

    verdicts = iter(rng.choices([ALLOW, BLOCK], k=200))
    site_rules = [
        SiteRule(
            next(verdicts), generate_string("ab.", 4), "/" + generate_string("aB/", 3)
        )
        for _ in range(100)
    ]
    pattern_rules = [
        PatternRule(next(verdicts), "b" + generate_string("ab./^^*", 7) + "a")
        for _ in range(100)
    ]
    urls = [
        f"x://{generate_string('aAb.', 6)}/{generate_string('abB/?-', 8)}"
        for _ in range(2000)
    ]
    result = run_url_filter(spark, urls, site_rules + pattern_rules)
    assert [(rule or pattern, verdict) for *_, rule, pattern, verdict in result] == [
        find_best_rule(url) for url in urls
    ]


def test_candidate_rules_are_looked_up_by_rare_tokens_only(spark):
    rules = [SiteRule(BLOCK, f"site{i}.com") for i in range(5000)]
    urls_df = spark.createDataFrame(
        [("http://www.site7.com/",), ("http://other.com/",)], "url string"
    )
    candidates_df = RuleIndex.build(rules, urls_df).candidates(urls_df)
    assert collect_sorted_rows(candidates_df, "url", "token", "name") == [
        ("http://www.site7.com/", "site7", "site7.com")
    ]


def test_large_rule_table_matches_brute_force(spark):
    rules_df = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, 'allow', 'block') AS verdict",
        "if(id % 2 = 0, concat('s', id div 4, '.test'), NULL) AS host",
        "if(id % 4 = 2, concat('/p', id % 3), NULL) AS path",
        "if(id % 2 = 1, concat('/w', id, '/'), NULL) AS pattern",
    )
    rule_rows = [tuple(row) for row in rules_df.collect()]
    site_rules = [
        (f".{host}", path or "", verdict)
        for verdict, host, path, _ in rule_rows
        if host
    ]
    pattern_rules = [
        (pattern, verdict) for verdict, *_, pattern in rule_rows if pattern
    ]

    def find_best_rule(host, path):
        host_rules = [
            (site[1:] + prefix, prefix, verdict)
            for site, prefix, verdict in site_rules
            if host.endswith(site)
        ]
        matches = [
            (name, verdict)
            for name, prefix, verdict in host_rules
            if path.startswith(prefix)
        ]
        matches = matches or [rule for rule in pattern_rules if rule[0] in path]
        return max(matches, key=lambda rule: len(rule[0]), default=(None, ALLOW))

    randrange = random.Random(5).randrange
    url_parts = [
        (f"www.s{randrange(50_000)}.test", f"/p{randrange(3)}/w{randrange(100_000)}/")
        for _ in range(300)
    ]
    pages_df = spark.createDataFrame(
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)],
        ["n", "url"],
    )
    result_df = classify_urls(pages_df, rules_df).select(
        "n", coalesce("rule", "pattern"), "verdict"
    )
    assert [row[1:] for row in sorted(result_df.collect())] == [
        find_best_rule(*parts) for parts in url_parts
    ]


def test_plan_avoids_python_udfs_and_page_shuffle_for_small_decision_table(spark):
    pages_df = spark.range(10).selectExpr("concat('http://a', id, '.net/') AS url")
    plans = [
        get_query_plan(RuleIndex.build(SITE_RULES, pages_df).decisions(pages_df)),
        get_query_plan(classify_urls(pages_df, SITE_RULES)),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian", "".join(plans)
    )
    assert "hashpartitioning" not in plans[1]


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
def test_salted_join_spreads_duplicate_rows_across_partitions(spark, either_join):
    pages_df = spark.range(0, 600, numPartitions=30).selectExpr(
        "'http://a.net/' AS url"
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_counts = Counter(
            classify_urls(pages_df, SITE_RULES)
            .select(spark_partition_id(), "verdict")
            .collect()
        )
    assert {verdict for _, verdict in partition_counts} == {BLOCK}
    assert partition_counts.total() == 600 and max(partition_counts.values()) <= 200


def test_handles_edge_case_rows_in_rule_table(spark):
    schema = "verdict string, host string, path string, pattern string"
    rules = [
        (BLOCK, None, "/", None),
        (BLOCK, "A.test", "/(x)+\\E", None),
        *[(BLOCK, "b.test", "/", "$[1]")] * 2,
    ]
    urls = ["x://a.test/(x)+\\E/", "x://a.test/xx", "x://b.test/", "x://c.test/$[1]"]
    assert [
        row[2:]
        for row in run_url_filter(spark, urls, spark.createDataFrame(rules, schema))
    ] == [
        ("A.test/(x)+\\E", None, BLOCK),
        (None, None, ALLOW),
        (None, None, ALLOW),
        (None, "$[1]", BLOCK),
    ]
    with pytest.raises(ValueError, match="not None"):
        run_url_filter(
            spark, urls, spark.createDataFrame([(None, "a.test", None, None)], schema)
        )


def test_handles_ties_duplicate_rows_conflicting_columns_and_empty_input(
    spark, either_join
):
    internal_columns = ("digest", "name", "_salt", "given_0")
    pages_df = with_conflicting_columns(
        spark.createDataFrame([("x://a/",)] * 2, "url string"),
        "host",
        "verdict",
        *internal_columns,
    )
    result_df = classify_urls(pages_df, [SiteRule(ALLOW, "a"), SiteRule(BLOCK, "a")])
    assert (
        collect_sorted_rows(result_df, "host", "verdict", "text_hash")
        == [("a", BLOCK, "mine")] * 2
    )
    assert (
        collect_sorted_rows(result_df, *internal_columns)
        == [("mine",) * len(internal_columns)] * 2
    )
    assert run_url_filter(spark, [], SITE_RULES) == []
    assert run_url_filter(spark, ["x://a/"], []) == [("a", "/", None, None, ALLOW)]
    with pytest.raises(ValueError, match="not maybe"):
        classify_urls(pages_df, [SiteRule("maybe", "a")])


def test_classifies_url_with_invalid_utf8(spark):
    # The invalid byte is injected deliberately for this test.
    pages_df = spark.sql("SELECT concat('http://a.test/', string(X'FF')) AS url")
    classified_df = classify_urls(pages_df, [SiteRule("block", "a.test")]).select(
        "path", "verdict"
    )
    assert tuple(classified_df.first()) == ("/\ufffd", "block")
