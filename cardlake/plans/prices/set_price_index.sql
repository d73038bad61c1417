-- needs: variant_prices, card_master
WITH prices AS (
    SELECT set_id, card_id, price_type, price_date, market_price,
        dense_rank() OVER (PARTITION BY set_id ORDER BY price_date) AS date_no
    FROM variant_prices JOIN card_master USING (card_id)
    WHERE market_price > 0
), links AS (
    SELECT p.set_id, p.price_date, count(q.market_price) AS matched_count,
        coalesce(sum(p.market_price) FILTER (q.market_price IS NOT NULL) / sum(q.market_price), 1) AS link_ratio
    FROM prices p
    LEFT JOIN prices q ON p.card_id = q.card_id AND p.price_type = q.price_type AND p.date_no = q.date_no + 1
    GROUP BY p.set_id, p.price_date
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY set_id ORDER BY price_date) AS index_value FROM links
