"""Tests for URL filtering, checked against brute-force rule matching. All hosts are synthetic."""

import re
from random import Random

import pytest

from tests.llm.support import create_df_with_conflicts
from tests.support import assert_same_rows, get_physical_plan
from tiercast.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, create_rules_df
from tiercast.operators.joins import BROADCAST_SETTING

PAGES_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http:///x",
    "x://É.B?q=://a/x",
    "h://a.b#/x",
    "h://a.b:80/x",
    "h://.a..b/x\ny",
]


def reference_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    return (
        (host, path, best_rule.host + best_rule.path, best_rule.verdict)
        if best_rule
        else (host, path, None, ALLOW)
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_longest_matching_rule_takes_precedence(spark, configure, broadcast_bytes):
    configure(BROADCAST_SETTING, broadcast_bytes)
    rng = Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randrange(7)]

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(60)
    ]
    urls = [
        "https://{}{}?x/y".format(*generate_host_and_path()).replace("ab", "AB")
        for _ in range(500)
    ]
    rows = [
        *enumerate([*urls, *EDGE_CASE_URLS, f"h://{'a.' * 5000}b{'/x' * 50_000}"]),
        (0, urls[0]),
        (None, urls[1]),
    ]
    invalid_rules = [
        Rule(BLOCK, None, "/"),
        Rule(None, "a", "/"),
        Rule(BLOCK, "", "/"),
        Rule(BLOCK, "a", "b"),
    ]
    pages_df = create_df_with_conflicts(
        spark, rows, PAGES_SCHEMA, ["id", "host", "prefix", "verdict"]
    )
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, [*rules, *rules[:9], *invalid_rules])
    )
    assert_same_rows(
        classified_df,
        [(page_id, *reference_verdict(url, rules)) for page_id, url in rows],
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian",
        get_physical_plan(classified_df).split("\n\n")[0],
    )


def test_hash_prefix_collision_does_not_match_rule(spark):
    # The SHA-256 digests of these two expressions begin with the same four bytes.
    blocked_host = "h52226.test"
    colliding_host = "h70865.test"
    pages_df = create_df_with_conflicts(
        spark,
        [(1, f"http://{blocked_host}/"), (2, f"http://{colliding_host}/")],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, [Rule(BLOCK, blocked_host, "/")])
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"), [(1, BLOCK), (2, ALLOW)]
    )


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_df_with_conflicts(spark, [], PAGES_SCHEMA),
            create_rules_df(spark, [Rule(BLOCK, "a", None)]),
        ).collect()
        == []
    )
    unmatched_df = classify_urls(
        create_df_with_conflicts(spark, [(1, "h://a/x")], PAGES_SCHEMA),
        create_rules_df(spark, []),
        default=BLOCK,
    )
    assert_same_rows(unmatched_df, [(1, "a", "/x", None, BLOCK)])


def test_duplicate_rows_are_distributed_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = spark.range(0, 3200, numPartitions=32).selectExpr(
        "bigint(NULL) AS page_id", "'http://a.net/x' AS url"
    )
    blocked_df = classify_urls(
        pages_df, create_rules_df(spark, [Rule(BLOCK, "net", "/")])
    ).where("verdict = 'block'")
    partition_sizes = [
        size
        for _, size in blocked_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) < 1600
