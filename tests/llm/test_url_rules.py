"""Tests for URL rule matching against a brute-force reference implementation. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from cardlake.llm.filters.prefix_join import join_prefixes
from cardlake.llm.filters.urls import apply_url_rules, create_url_rules
from cardlake.llm.support.sampling import KeyRanges, bounded_sample
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import with_conflicting_columns


def reference_evaluate_url(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if (not domain or f".{host}".endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    return url, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def create_urls_df(spark, urls):
    return create_df(spark, "url string", zip(urls))


def test_applies_longest_matching_rule(spark, chance):
    def generate_host_and_path(length_limit):
        host = ".".join(
            chance.choices(
                ["a", "b", "ab", "a-b", "é"], k=chance.randrange(1, length_limit)
            )
        )
        return host, "/" + "".join(
            chance.choices("ab/😀", k=chance.randrange(length_limit))
        )

    rules = [
        (chance.choice(["allow", "block"]), *generate_host_and_path(4))
        for _ in range(150)
    ] + [("block", "", "/bb")]
    urls = ["http://" + "".join(generate_host_and_path(6)) for _ in range(1500)] + [
        "https://a/a"
    ] * 700
    assert_rows(
        apply_url_rules(create_urls_df(spark, urls), create_url_rules(spark, rules)),
        (reference_evaluate_url(url, rules) for url in urls),
    )


def test_url_and_rule_edge_cases(spark):
    rules = [("block", "NET", "/"), ("allow", "example.net", "/en/")]
    rules += [("allow", "tie.org", None), ("block", "tie.org", "")]
    expected = [
        (
            "HTTP://WWW.Example.NET/en/x?q=/#y",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "block"),
        (
            "http://É.subnet/to/http://net/",
            "É.subnet",
            "/to/http://net/",
            None,
            "block",
        ),
        ("://tie.org", "tie.org", "", "tie.org", "block"),
        ("http://net/" + "a" * 500_000, "net", "/" + "a" * 500_000, "net/", "block"),
        *((url, "", "", None, "block") for url in (None, None, "", "example.net/en/")),
    ]
    rules = create_url_rules(
        spark, [*rules, ("maybe", None, None), (None, "subnet", "/")]
    )
    result_df = apply_url_rules(
        with_conflicting_columns(create_urls_df(spark, [row[0] for row in expected])),
        rules,
        default="block",
    )
    assert_rows(
        result_df.select("url", "host", "path", "rule", "verdict", "stack"),
        [(*row, "mine") for row in expected],
    )


def test_empty_inputs_and_invalid_default(spark):
    assert_rows(
        apply_url_rules(
            create_urls_df(spark, ["x://a/b"]), create_url_rules(spark, [])
        ),
        [("x://a/b", "a", "/b", None, "allow")],
    )
    assert apply_url_rules(
        create_urls_df(spark, []), create_url_rules(spark, [("block", "a", "/")])
    ).isEmpty()
    with pytest.raises(ValueError):
        apply_url_rules(
            create_urls_df(spark, []), create_url_rules(spark, []), default="maybe"
        )


def test_prefix_join_returns_all_matches_across_blocks(spark, chance):
    prefixes = sorted(
        {"".join(chance.choices("ab", k=chance.randrange(8))) for _ in range(60)}
    )
    keys = [
        "".join(chance.choices("ab", k=chance.randrange(9))) for _ in range(600)
    ] + ["abab"] * 300
    keys_df = create_df(spark, "n int, text string", enumerate(keys))
    result_df = join_prefixes(
        keys_df,
        col("text"),
        create_df(spark, "prefix string, value string", zip(prefixes, prefixes)),
    )
    assert_rows(
        result_df,
        [
            (n, key, list(filter(key.startswith, prefixes)))
            for n, key in enumerate(keys)
        ],
    )


def test_key_ranges_are_ordered_and_split_hot_key(spark):
    keys_df = spark.range(30_000).select(
        struct(greatest("id", lit(10_000)).alias("hot"), "id").alias("key")
    )
    blocks_df = keys_df.groupBy(KeyRanges.balancing(keys_df).block_of(col("key"))).agg(
        F.min("key.id"), count("*")
    )
    _, min_ids, sizes = zip(*sorted(blocks_df.collect()))
    assert max(sizes) < 5000 and list(min_ids) == [
        sum(sizes[:n]) for n in range(len(sizes))
    ]


def test_sample_is_bounded_and_deterministic(spark):
    sample = bounded_sample(spark.range(5000), 40).collect()
    assert (
        len(sample) == 40
        and sample == bounded_sample(spark.range(5000).repartition(7), 40).collect()
    )
