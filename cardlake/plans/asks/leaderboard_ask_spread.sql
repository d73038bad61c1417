-- needs: weekly_top_cards, daily_asks
SELECT price_date, card_id, rank, max_market_price, count(ask) AS listing_count, min(ask) AS min_ask,
    median(ask) AS median_ask, CASE WHEN max_market_price > 0 THEN median(ask) / max_market_price END AS ask_ratio
FROM (
    SELECT t.price_date, t.card_id, t.rank, t.max_market_price, a.ask
    FROM weekly_top_cards t
    LEFT JOIN (SELECT * FROM daily_asks WHERE grade_value IS NULL) a
        ON a.card_id = t.card_id AND a.ingestion_date BETWEEN t.price_date AND t.price_date + 6
    QUALIFY row_number() OVER (PARTITION BY t.price_date, t.card_id, a.listing_id ORDER BY a.ingestion_date DESC) = 1
)
GROUP BY price_date, card_id, rank, max_market_price
