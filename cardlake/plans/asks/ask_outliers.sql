-- needs: daily_asks
SELECT card_id, listing_id, grade_value, ask, lower_quartile, upper_quartile,
    CASE WHEN lower_quartile - 1.5 * (upper_quartile - lower_quartile) - ask > 0.001 THEN 'low'
        WHEN ask - (upper_quartile + 1.5 * (upper_quartile - lower_quartile)) > 0.001 THEN 'high' END AS side
FROM (
    SELECT *, count(*) OVER alike AS size,
        quantile_cont(ask, 0.25) OVER alike AS lower_quartile, quantile_cont(ask, 0.75) OVER alike AS upper_quartile
    FROM daily_asks
    WHERE is_latest
    WINDOW alike AS (PARTITION BY card_id, grade_value)
)
WHERE size >= 5 AND side IS NOT NULL
