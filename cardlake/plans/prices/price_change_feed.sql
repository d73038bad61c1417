-- needs: variant_prices
WITH steps AS (
    SELECT price_date, lead(price_date) OVER (ORDER BY price_date) AS next_date
    FROM (SELECT DISTINCT price_date FROM variant_prices)
), earlier AS (
    SELECT card_id, price_type, next_date AS price_date, market_price AS old_price
    FROM variant_prices JOIN steps USING (price_date)
    WHERE next_date IS NOT NULL
)
SELECT card_id, price_type, price_date,
    CASE WHEN old_price IS NULL THEN 'added' WHEN market_price IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old_price, market_price AS new_price
FROM variant_prices FULL JOIN earlier USING (card_id, price_type, price_date)
WHERE old_price IS DISTINCT FROM market_price
