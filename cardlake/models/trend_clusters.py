"""Cluster cards by the shape of their price history, independent of price level.

Uses k-means initialized from quantile buckets of overall slope. Spark's DataFrame k-means only
supports randomized initialization, which often merges two shapes and converges to a far higher cost.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    least,
    lit,
    log,
    median,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cardlake.operators.calendar import all_dates
from cardlake.plans.catalog.history import max_card_prices
from cardlake.sources.scratch import materialize

# Log prices are clipped to this distance from the card's median, so one spike can't dominate a path.
LOG_RATIO_CLIP = 0.5
CONVERGENCE_TOLERANCE = 1e-3


def build_price_paths(quotes: DataFrame) -> DataFrame:
    """Build a series of clipped log(price / median) per pull for cards priced on at least half the pulls.

    Missing pulls are forward-filled; leading gaps are back-filled with the first value.
    """
    valid_quotes = quotes.filter(col("market_price") > 0)
    # There is one price per card and date, so the date count bounds memory for collect_list and the exact median.
    cards = (
        max_card_prices(valid_quotes)
        .groupBy("card_id")
        .agg(
            count("*").alias("observed_count"),
            median("max_market_price").alias("median"),
            sort_array(collect_list(struct("price_date", "max_market_price"))).alias(
                "points"
            ),
        )
        .withColumn("pulls", all_dates(valid_quotes, "price_date"))
        .filter(2 * col("observed_count") >= size("pulls"))
    )

    def forward_fill(point: Column, index: Column) -> Column:
        start = when(index == 0, 1).otherwise(array_position("pulls", point.price_date))
        stop = array_position("pulls", get("points", index + 1).price_date)
        log_ratio = greatest(
            least(log(point.max_market_price) - log("median"), lit(LOG_RATIO_CLIP)),
            lit(-LOG_RATIO_CLIP),
        )
        return array_repeat(
            log_ratio, (coalesce(stop, size("pulls") + 1) - start).cast("int")
        )

    return cards.select(
        "card_id",
        "observed_count",
        flatten(transform("points", forward_fill)).alias("path"),
    )


def cluster_trends(quotes: DataFrame, k: int = 4, max_passes: int = 200) -> DataFrame:
    """Return each card's ``cluster_id`` (0 to ``k - 1``) and its squared distance to the centroid.

    Iterates until the centroids converge, and warns if ``max_passes`` is reached first.
    """
    paths = materialize(build_price_paths(quotes))
    slope = _array_sum(
        transform("path", lambda value, index: value * (index - (size("path") - 1) / 2))
    )
    thresholds = (
        paths.select(
            percentile_approx(slope, [bucket / k for bucket in range(1, k)])
        ).first()[0]
        or []
    )

    cluster_id = sum(
        ((slope > threshold).cast("int") for threshold in thresholds), lit(0)
    )
    centroids = _compute_centroids(paths, cluster_id)
    for _ in range(max_passes):
        if not centroids:
            break
        cluster_id, previous = _nearest_centroid(centroids), centroids
        centroids = _compute_centroids(paths, cluster_id)
        if all(
            np.allclose(centroid, previous[label], rtol=0, atol=CONVERGENCE_TOLERANCE)
            for label, centroid in centroids.items()
        ):
            break
    else:
        warnings.warn(
            f"the clusters have not settled in {max_passes} passes",
            RuntimeWarning,
            stacklevel=2,
        )

    assigned_centroid = get(
        array(*(lit(centroids.get(label)).cast("array<double>") for label in range(k))),
        "cluster_id",
    )
    return paths.withColumn("cluster_id", cluster_id).select(
        "card_id",
        "observed_count",
        "cluster_id",
        _squared_distance(assigned_centroid).alias("squared_distance"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _squared_distance(centroid: Column) -> Column:
    return _array_sum(
        zip_with("path", centroid, lambda x, mean: (x - mean) * (x - mean))
    )


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    candidates = (
        struct(
            _squared_distance(lit(centroid)).alias("distance"),
            lit(label).alias("label"),
        )
        for label, centroid in centroids.items()
    )
    return array_min(array(*candidates))["label"]


def _compute_centroids(paths: DataFrame, cluster_id: Column) -> dict[int, list[float]]:
    exploded = paths.select(cluster_id.alias("label"), "path").select(
        "label", posexplode("path")
    )
    centroids: dict[int, list[float]] = {}
    for label, _, mean in sorted(exploded.groupBy("label", "pos").avg("col").collect()):
        centroids.setdefault(label, []).append(mean)
    return centroids
