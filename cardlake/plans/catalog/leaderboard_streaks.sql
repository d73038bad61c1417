-- needs: weekly_top_cards
SELECT card_id, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS week_count,
    min(rank) AS best_rank, max(max_market_price) AS peak_price,
    max(price_date) = (SELECT max(price_date) FROM weekly_top_cards) AS is_current
FROM (
    SELECT *, dense_rank() OVER (ORDER BY price_date)
        - row_number() OVER (PARTITION BY card_id ORDER BY price_date) AS streak
    FROM weekly_top_cards
)
GROUP BY card_id, streak
