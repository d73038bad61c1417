-- needs: daily_asks
WITH debuts AS (
    SELECT a.*, ask / market_price < 0.8 AS is_underpriced
    FROM (FROM daily_asks QUALIFY row_number() OVER (PARTITION BY card_id, listing_id ORDER BY ingestion_date) = 1) a
    ASOF JOIN (
        SELECT card_id, ingestion_date, max(market) AS market_price FROM staged_prices WHERE market > 0 GROUP BY ALL
    ) p ON a.card_id = p.card_id AND a.ingestion_date >= p.ingestion_date
    WHERE grade_value IS NULL
), stays AS (
    SELECT d.*, last_seen,
        (SELECT min(ingestion_date) FROM raw_listings r WHERE r.card_id = d.card_id AND r.ingestion_date > last_seen) AS left_on
    FROM debuts d
    JOIN (SELECT card_id, listing_id, max(ingestion_date) AS last_seen FROM raw_listings GROUP BY ALL) USING (card_id, listing_id)
), durations AS (
    SELECT is_underpriced, (coalesce(left_on, last_seen) - ingestion_date)::INT AS duration_days,
        (sum(count(*)) OVER (PARTITION BY is_underpriced ORDER BY duration_days DESC))::BIGINT AS at_risk_count,
        count(left_on) AS left_count, count(*) - count(left_on) AS open_count
    FROM stays
    GROUP BY is_underpriced, duration_days
)
SELECT *, product(1 - left_count / at_risk_count) OVER (PARTITION BY is_underpriced ORDER BY duration_days) AS survival_share
FROM durations
