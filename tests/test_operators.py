"""Tests for generic operators: results against brute-force references, and query plans under data skew."""

from __future__ import annotations

import fnmatch
import itertools
import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, sha1, when

from cardlake.operators.components import with_group_statistics
from cardlake.operators.execution import run_concurrently, with_columns_once
from cardlake.operators.joins import join_as_of, join_dimension
from cardlake.operators.quantiles import describe_groups
from cardlake.operators.ranking import top_k_per_group
from cardlake.operators.sequences import with_preceding_max, with_preceding_sum
from cardlake.operators.text_search import (
    contains_pattern,
    find_top_k_matches,
    join_on_phrase,
)
from tests.building import make_date, create_df
from tests.comparing import assert_rows


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("continuous", [False, True])
def test_group_statistics_match_numpy(spark, chance, continuous):
    samplers = [
        lambda: float(chance.randrange(-3, 4)),
        lambda: chance.lognormvariate(0, 9) * chance.choice([-1, 1]),
        lambda: 100 + chance.random() / 1000,
        lambda: chance.choice([None, -0.0, 0.0, 1e300, 5e-324]),
    ]
    groups = {
        n: [samplers[n % 4]() for _ in range(chance.choice([1, 2, 3, 4, 9, 200]))]
        for n in range(80)
    }
    groups |= {
        None: [1.0, 2.0, 4.0, 10.0, None],
        -1: [None],
        -2: [chance.random() for _ in range(5000)],
    }
    quantiles = {"p0": 0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1}

    def compute_expected_row(key, values):
        non_null_values = [value for value in values if value is not None]
        stats = (
            [
                min(non_null_values),
                max(non_null_values),
                *np.quantile(non_null_values, list(quantiles.values())).tolist(),
            ]
            if non_null_values
            else [None] * 7
        )
        return (
            key,
            len(values),
            len(non_null_values),
            sum(value > 0 for value in non_null_values),
            *stats,
        )

    df = create_df(
        spark,
        "key int, value double",
        [(key, v) for key, values in groups.items() for v in values],
    )
    result_df = describe_groups(
        df, ["key"], "value", quantiles, {"positive": col("value") > 0}, continuous
    )
    assert_rows(
        result_df.select(
            "key",
            "row_count",
            "value_count",
            "positive",
            "min_value",
            "max_value",
            *quantiles,
        ),
        itertools.starmap(compute_expected_row, groups.items()),
    )


@pytest.mark.parametrize("continuous", [False, True])
def test_quantiles_include_infinite_values(spark, continuous):
    df = create_df(
        spark,
        "key int, value double",
        [(1, value) for value in (math.inf, 1.7e308, 2.0, -math.inf, 1.0)],
    )
    result_df = describe_groups(
        df,
        ["key"],
        "value",
        {"p0": 0, "p50": 0.5, "p75": 0.75, "p90": 0.9},
        None,
        continuous,
    )
    assert_rows(
        result_df.select("p0", "p50", "p75", "p90"),
        [(-math.inf, 2.0, 1.7e308, math.inf)],
    )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    df = create_df(
        spark,
        "name string, term string",
        [("x" * 200 + suffix, "%_" * 25 + "#") for suffix in ("", "#")],
    )
    start_time = time.monotonic()
    assert_rows(
        df.select(contains_pattern(col("name"), col("term"))), [(False,), (True,)]
    )
    assert time.monotonic() - start_time < 20


def test_preceding_sum_accumulates_across_blocks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (key, f"{n:03d}", n)
        for key, count in [("hot", 300), (None, 3)]
        for n in range(count)
    ]
    df = create_df(spark, "key string, name string, n int", rows[::-1])
    result_df = with_preceding_sum(df, ["key"], "name", "n", "sum")
    assert_rows(result_df, [(key, name, n, n * (n - 1) // 2) for key, name, n in rows])


@pytest.mark.parametrize("k", [1, 7, 1500])
def test_top_k_matches_full_sort(spark, chance, k):
    groups = {
        "hot": [chance.randrange(900) for _ in range(4000)],
        "small": [3, 3],
        None: [5],
    }
    df = create_df(
        spark,
        "key string, value int",
        [(key, v) for key, values in groups.items() for v in values],
    )
    expected = [
        (key, v, rank)
        for key, values in groups.items()
        for rank, v in enumerate(sorted(values)[:k], 1)
    ]
    assert_rows(top_k_per_group(df, ["key"], ["value"], k), expected)


def test_top_k_applies_group_limit_before_shuffle(spark, final_plan):
    plan = final_plan(
        top_k_per_group(
            spark.range(1000).withColumn("key", col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert "row_number(), 3, Partial" in plan.split("Exchange")[1]


def test_skew_join_optimization_applies_between_aggregations(
    spark, configure, final_plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    facts_df = spark.range(0, 90_000, 1, 8).select(
        skewed_key, md5(col("id").cast("string")).alias("text")
    )
    dimension_df = (
        spark.range(2000)
        .groupBy((col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("label"))
    )
    joined_df = (
        join_dimension(facts_df, dimension_df, ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.count("label").alias("n"))
    )
    assert "skew=true" in final_plan(joined_df)
    assert joined_df.select(F.sum("n")).first()[0] == 90_000


def test_expensive_column_is_not_inlined_into_filters(spark, final_plan):
    hashed_df = with_columns_once(
        spark.range(10), digest=sha1(col("id").cast("string"))
    )
    assert (
        final_plan(
            hashed_df.filter(col("digest").contains("a") | col("digest").contains("b"))
        ).count("sha1(")
        == 1
    )


def test_as_of_join_never_matches_future_rows(spark):
    rates_df = create_df(
        spark,
        "key string, since date, rate int",
        [("a", make_date(2), 1), ("a", make_date(5), 2), ("b", make_date(0), 9)],
    )
    facts_df = create_df(
        spark,
        "key string, seen date",
        [("a", make_date(n)) for n in (1, 2, 4, 5, 900)] + [(None, make_date(3))],
    )
    joined_df = join_as_of(facts_df, rates_df, ["key"], "seen", "since", "left").select(
        "seen", "rate"
    )
    assert_rows(
        joined_df,
        [
            (make_date(1), None),
            (make_date(2), 1),
            (make_date(4), 1),
            (make_date(5), 2),
            (make_date(900), 2),
            (make_date(3), None),
        ],
    )


def test_preceding_max_propagates_across_blocks(spark, chance):
    rows = [
        (
            key,
            position,
            chance.choice([None, None, None, chance.randrange(50) + position]),
        )
        for key in "ab"
        for position in chance.sample(range(-200, 200), 90)
    ]

    def compute_preceding_max(key, position):
        return max(
            (v for k, p, v in rows if k == key and p < position and v is not None),
            default=None,
        )

    df = create_df(spark, "key string, place int, value int", rows)
    result_df = with_preceding_max(
        df, ["key"], "place", col("value"), "before", block_size=7
    )
    assert_rows(result_df, [(*row, compute_preceding_max(*row[:2])) for row in rows])


def test_connected_components_match_breadth_first_search(spark, chance):
    path_nodes = chance.sample(range(300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
        (7, None),
    ]
    edges += [
        (chance.randrange(2000, 2300), chance.randrange(2000, 2300)) for _ in range(170)
    ] * 2
    neighbours = defaultdict(set)
    for a, b in edges:
        if b not in (a, None):
            neighbours[a].add(b)
            neighbours[b].add(a)
    expected = {}
    for root in sorted(neighbours):
        frontier = {root}
        while frontier := frontier - expected.keys():
            expected |= dict.fromkeys(frontier, root)
            frontier = set().union(*map(neighbours.get, frontier))
    expected[5000] = 5000
    result_df = with_group_statistics(
        create_df(spark, "id int", zip(expected)),
        "id",
        create_df(spark, "a int, b int", edges),
    )
    component_sizes = Counter(expected.values())
    assert_rows(
        result_df,
        [
            (node, component, component_sizes[component])
            for node, component in expected.items()
        ],
    )


def test_top_k_pattern_search_matches_brute_force(spark, chance):
    def make_random_string(alphabet, length_bound):
        return "".join(chance.choices(alphabet, k=chance.randrange(length_bound)))

    texts = sorted({make_random_string("aab.\\😀\n%", 16) for _ in range(400)})
    patterns = {make_random_string("aab.\\😀%%__", 7) for _ in range(300)} | {
        "_" * 14,
        *texts[::40],
    }

    def find_expected_matches(pattern):
        glob = pattern.replace("%", "*").replace("_", "?")
        return [
            (pattern, text) for text in texts if fnmatch.fnmatchcase(text, f"*{glob}*")
        ][:5]

    patterns_df = create_df(spark, "pattern string", zip(patterns))
    texts_df = create_df(spark, "text string", zip(texts))
    assert_rows(
        find_top_k_matches(patterns_df, texts_df, "pattern", "text", ["text"], 5),
        itertools.chain(*map(find_expected_matches, patterns)),
    )


def test_phrase_join_matches_whole_words_without_duplicates(spark):
    texts_df = create_df(
        spark,
        "text string",
        zip(["moss golem and moss golem", "moss golems", "golem moss", ""]),
    )
    phrases_df = create_df(spark, "phrase string", zip(["moss golem", ""]))
    assert_rows(
        join_on_phrase(texts_df, phrases_df, "text", "phrase"),
        [("moss golem and moss golem", "moss golem")],
    )


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
