-- needs: daily_asks
SELECT a.card_id, listing_id, a.ingestion_date, ask, market_date, market_price, ask / market_price AS price_ratio
FROM daily_asks a
ASOF JOIN (
    SELECT card_id, ingestion_date AS market_date, max(market) AS market_price
    FROM staged_prices
    WHERE market > 0
    GROUP BY card_id, ingestion_date
) p ON a.card_id = p.card_id AND a.ingestion_date >= p.market_date
WHERE grade_value IS NULL AND price_ratio < 0.8
