"""Listing quality checks: match funnel drop-off and schema enforcement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from cardlake.functions.logic import any_of, matching_labels
from cardlake.functions.titles import TRUSTED_CONFIDENCES
from cardlake.operators.execution import run_concurrently
from cardlake.operators.validation import cast_to, check_columns, null_rules
from cardlake.plans.listings.titles import OUTCOMES, with_outcome
from cardlake.sources.lake import Lake, get_partitions
from cardlake.tables import VALIDATED_LISTINGS, STAGED_LISTINGS, Table

QUARANTINED_LISTINGS = Table(
    "quarantine",
    "checked_listings",
    f"{STAGED_LISTINGS.ddl}, violations array<string> not null",
    partition_by=STAGED_LISTINGS.partition_by,
)

RULE_ORDER = (
    "listing_id_null",
    "price_value_null",
    "price_value_overflow",
    "currency_null",
    "listing_url_null",
)


def report_match_funnel(raw_listings: DataFrame, cards: DataFrame) -> DataFrame:
    """Count each crawl's listings by match outcome: unknown card, non-card item or confidence level."""
    return (
        with_outcome(raw_listings, cards)
        .groupBy("price_date", "ingestion_date")
        .agg(
            count("*").alias("total_count"),
            *(
                count_if(col("outcome") == name).alias(f"{name}_count")
                for name in OUTCOMES
            ),
            (count_if(col("outcome").isin(*TRUSTED_CONFIDENCES)) / count("*")).alias(
                "usable_share"
            ),
        )
    )


def listing_validation_rules() -> dict[str, Column]:
    """Return the validation rules that seller data can violate. Staging populates the other required columns."""
    price = col("price_value")
    null_checks = null_rules(VALIDATED_LISTINGS)
    cast_price = price.try_cast(VALIDATED_LISTINGS.schema["price_value"].dataType)
    rules = {
        **null_checks,
        "price_value_overflow": price.isNotNull() & cast_price.isNull(),
    }
    return {name: rules[name] for name in RULE_ORDER}


def enforce_listing_types(lake: Lake, staged: DataFrame) -> DataFrame:
    """Publish valid listings, cast to the validated table's decimal types, and quarantine the rest.

    Returns the quarantine table. A rerun overwrites the partitions present in ``staged`` in both tables.
    ``staged`` is scanned once per output table, so it should be materialized.
    """
    staged = check_columns(staged, STAGED_LISTINGS)
    rules = listing_validation_rules()
    valid = cast_to(staged.filter(~any_of(rules.values())), VALIDATED_LISTINGS)
    invalid = staged.filter(any_of(rules.values())).withColumn(
        "violations", matching_labels(rules)
    )
    partitions = (
        get_partitions(staged, STAGED_LISTINGS)
        if lake.exists(VALIDATED_LISTINGS)
        else ()
    )
    run_concurrently(
        lake.spark,
        lambda: lake.replace_partitions(VALIDATED_LISTINGS, valid, covering=partitions),
        lambda: lake.replace_partitions(
            QUARANTINED_LISTINGS, invalid, covering=partitions
        ),
    )
    return lake.read(QUARANTINED_LISTINGS)
