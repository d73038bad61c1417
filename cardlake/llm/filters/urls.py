"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Reversing the domain labels turns ``blog.example.net`` into ``net.example.blog.``, so a host and all
its subdomains share a key prefix. One range join matches a URL's host to the rule hosts that cover
it, and a second matches its path to the path prefixes under each of those hosts. Rules are a
regular DataFrame, which can be as large as the pages table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    when,
)

from cardlake.llm.filters.prefix_join import join_prefixes
from cardlake.llm.support.columns import ascii_lower, nested_literal
from cardlake.llm.support.steps import store
from cardlake.operators.joins import join_dimension
from cardlake.sources.scratch import working_folder

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    ddl = "array<struct<verdict string, host string, path string>>"
    return spark.range(0, 1, 1, 1).select(inline(nested_literal(records, ddl)))


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the best-matching ``rule`` and a ``verdict`` to each page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. Existing columns with the output names are replaced; others pass through.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path starts
    with the rule's path. A null or empty host or path is a wildcard. Precedence goes to the longest host
    plus path, then the longest host, then ``block`` for conflicting duplicates. Rules with a verdict
    other than ``allow`` or ``block`` are ignored. If no rule matches, ``default`` applies.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    host, path = (
        regexp_extract(_null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = pages_df.drop("rule", "verdict").withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    with working_folder(pages_df.sparkSession) as scratch_dir:
        urls_df = store(parsed_df.select("host", "path").distinct(), scratch_dir)
        verdicts_df = store(
            _find_best_matching_rules(
                urls_df, store(_canonicalize_rules(rules_df), scratch_dir), scratch_dir
            )
        )
    keyed_df = parsed_df.select("host", "path", struct("*").alias("row"))
    # Force a sort-merge join: URLs compress so well that Spark would underestimate the table and broadcast it.
    joined_df = join_dimension(
        keyed_df, verdicts_df.hint("merge"), ["host", "path"], "left"
    )
    return joined_df.select(
        "row.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def _canonicalize_rules(rules_df: DataFrame) -> DataFrame:
    """Normalize and deduplicate valid rules. Conflicts resolve to ``block``, which sorts after ``allow``."""
    key_columns = ascii_lower(_null_to_empty("host")).alias("host"), _null_to_empty(
        "path"
    ).alias("path")
    return (
        rules_df.filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy(*key_columns)
        .agg(F.max("verdict").alias("verdict"))
    )


def _find_best_matching_rules(
    urls_df: DataFrame, rules_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each ``host`` and ``path`` with a match."""
    reversed_host = concat(array_join(reverse(split("host", r"\.")), "."), lit("."))
    rules_df = rules_df.withColumn(
        "scope", when(col("host") != "", reversed_host).otherwise("")
    )
    host_prefixes_df = rules_df.select(
        col("scope").alias("prefix"), col("scope").alias("value")
    ).distinct()
    host_matches_df = join_prefixes(urls_df, reversed_host, host_prefixes_df).select(
        "host", "path", explode("stack").alias("scope")
    )

    # "?" is a safe key separator because it can't appear in a URL's host or path.
    scoped_path = concat("scope", lit("?"), "path")
    rule = concat("host", "path").alias("rule")
    ranked_rule = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        rule,
        "verdict",
    )
    path_prefixes_df = rules_df.select(
        scoped_path.alias("prefix"), ranked_rule.alias("value")
    )
    path_matches_df = join_prefixes(
        store(host_matches_df, scratch_dir), scoped_path, path_prefixes_df
    ).filter(size("stack") > 0)
    best_matches_df = path_matches_df.groupBy("host", "path").agg(
        F.max(element_at("stack", -1)).alias("best")
    )
    return best_matches_df.select("host", "path", "best.rule", "best.verdict")


def _null_to_empty(column: str) -> Column:
    return coalesce(column, lit(""))
