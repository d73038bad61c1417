-- needs: weekly_top_cards
WITH steps AS (
    SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS earlier_date
    FROM (SELECT DISTINCT price_date FROM weekly_top_cards)
    QUALIFY earlier_date IS NOT NULL
), present AS (
    SELECT price_date, card_id, rank FROM weekly_top_cards JOIN steps USING (price_date)
), earlier AS (
    SELECT s.price_date, card_id, rank AS previous_rank
    FROM weekly_top_cards t JOIN steps s ON t.price_date = s.earlier_date
)
SELECT price_date, card_id, rank, previous_rank, previous_rank - rank AS rank_gain,
    CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
        WHEN rank_gain > 0 THEN 'up' WHEN rank_gain < 0 THEN 'down' ELSE 'same' END AS movement
FROM present FULL JOIN earlier USING (price_date, card_id)
