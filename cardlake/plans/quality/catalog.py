"""Completeness and schema drift reports for ingested catalog data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    lit,
    map_contains_key,
    map_keys,
    try_element_at,
    when,
)

from cardlake.operators.validation import null_report
from cardlake.plans.catalog.files import CARD_FIELDS, validate_files
from cardlake.plans.catalog.staging import CARDS, PRICES
from cardlake.sources.landed import STRICT_JSON


def report_nulls(parsed_files: DataFrame) -> DataFrame:
    """Count nulls in parsed rows per staging table, ingestion date and column, before quarantine."""
    card_nulls, price_nulls = (
        null_report(feed.flatten(parsed_files), feed.table, ["ingestion_date"]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, feed in {"cards": CARDS, "card_prices": PRICES}.items()
    )
    return card_nulls.union(price_nulls)


def report_field_drift(files: DataFrame) -> DataFrame:
    """Count populated, null and missing values per ingestion date and top-level card field, expected or not."""
    expected_fields = lit(list(CARD_FIELDS))
    field = col("field_name")
    cards = from_json("payload", "array<map<string, string>>", STRICT_JSON)
    state = (
        when(~map_contains_key("card", field), "missing")
        .when(try_element_at("card", field).isNull(), "null")
        .otherwise("filled")
    )
    state_counts = (
        validate_files(files)
        .select("ingestion_date", explode(cards).alias("card"))
        .withColumn(
            "field_name", explode(array_union(expected_fields, map_keys("card")))
        )
        .groupBy("ingestion_date", "field_name", state.alias("state"))
        .count()
    )
    field_counts = state_counts.groupBy("ingestion_date", "field_name").agg(
        F.sum("count").alias("seen_count"),
        *(
            F.sum(when(col("state") == name, col("count")).otherwise(0)).alias(
                f"{name}_count"
            )
            for name in ("filled", "null")
        ),
    )
    # Every card is counted under each expected field, so the max seen_count is the date's card count.
    card_counts = field_counts.groupBy("ingestion_date").agg(
        F.max("seen_count").alias("card_count")
    )
    return field_counts.join(broadcast(card_counts), "ingestion_date").select(
        "ingestion_date",
        "field_name",
        array_contains(expected_fields, field).alias("is_expected"),
        "filled_count",
        "null_count",
        (col("card_count") - col("filled_count") - col("null_count")).alias(
            "missing_count"
        ),
    )


def report_price_coverage(
    staged_cards: DataFrame, staged_prices: DataFrame
) -> DataFrame:
    """Count total and priced cards per ingestion date and set."""
    join_keys = ["card_id", "ingestion_date"]
    variant_counts = staged_prices.groupBy(*join_keys).agg(
        count_distinct("price_type").alias("variants")
    )
    return (
        staged_cards.select(*join_keys, "set_id")
        .distinct()
        .join(variant_counts, join_keys, "left")
        .groupBy("ingestion_date", "set_id")
        .agg(
            count("*").alias("card_count"),
            count("variants").alias("priced_card_count"),
            coalesce(F.sum("variants"), lit(0)).alias("variant_count"),
        )
        .withColumn("priced_share", col("priced_card_count") / col("card_count"))
    )
