"""Tests for URL filtering against SQL and brute-force rule matching. All URLs and rules are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from churnwell.errors import ConfigurationError
from churnwell.llm import queries, queries_sql
from churnwell.llm.bloom_cascade import BloomCascade, digest, estimate_cascade_bytes
from churnwell.llm.urls import apply_url_rules
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import make_edge_case_df
from tests.made_up import make_df

RULES_SCHEMA = "host string, path string, verdict string"


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    keys = spark.range(60_000).withColumn("key", digest(col("id").cast("string")))
    cascade = BloomCascade.build(
        keys.filter("id % 20 = 0").select("key"), keys.select("key"), 60_000
    )
    table = keys.toArrow()
    assert (
        cascade.contains(table["key"].combine_chunks())
        == (table["id"].to_numpy() % 20 == 0)
    ).all()
    assert (
        len(cascade.levels) > 2
        and cascade.n_bytes <= estimate_cascade_bytes(3_000, 60_000) < 3 * 3_000
    )


def test_url_filter_query_matches_sql_without_join_or_shuffle(spark, corpus_dir):
    result = queries.url_filter(spark, corpus_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan
    assert_matches_sql(result, queries_sql.URL_FILTER, corpus_dir)


@pytest.mark.parametrize("max_bytes", [10_000, 200])
def test_applies_longest_matching_rule_with_single_or_multiple_cascades(
    spark, max_bytes
):
    rng = Random(0)

    def generate_location():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/\U0001f600", k=rng.randint(0, 4)))

    rules = [(*generate_location(), rng.choice(["allow", "block"])) for _ in range(120)]
    locations = [generate_location() for _ in range(600)]
    expected = []
    for host, path in locations:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (host, path, best and best[0] + best[1], best[2] if best else "block")
        )
    pages = make_df(
        spark, [(f"http://{host}{path}?q",) for host, path in locations], "url string"
    )
    result = apply_url_rules(
        pages,
        make_df(spark, rules, RULES_SCHEMA),
        default="block",
        max_cascade_bytes=max_bytes,
    )
    assert_rows(result.drop("url"), expected)


def test_handles_edge_case_rules_duplicate_rows_and_column_collisions(spark):
    pages = make_edge_case_df(
        spark, "ftp://x.Spam.org", "host", "rule", "verdict", "_spelled"
    )
    rules = [
        ("SPAM.org", None, "block"),
        ("spam.org", "", "allow"),
        (None, "", "block"),
        ("", "", "block"),
    ] * 2
    result = apply_url_rules(
        pages, make_df(spark, rules, RULES_SCHEMA), url="text"
    ).select("host", "rule", "verdict", "_spelled")
    assert_rows(
        result,
        [("x.spam.org", "spam.org", "block", "mine")] * 2
        + [("", None, "allow", "mine")] * 3,
    )
    assert_rows(
        apply_url_rules(pages, make_df(spark, [], RULES_SCHEMA), url="text").select(
            "rule", "verdict"
        ),
        [(None, "allow")] * 5,
    )
    with pytest.raises(ConfigurationError):
        apply_url_rules(
            pages, make_df(spark, [("org", "/", None)], RULES_SCHEMA), url="text"
        )
