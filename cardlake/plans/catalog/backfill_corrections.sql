-- needs: flattened_cards, flattened_prices, price_staging
WITH runs (run) AS (
    VALUES (1), (2)
), cards AS (
    SELECT card_id, 1 AS since FROM staged_cards
    UNION ALL
    SELECT card_id, if(ends_with(file_path, '_backfill.json'), 2, 1)
    FROM flattened_cards
    WHERE COLUMNS(['card_id', 'card_name', 'supertype', 'number_in_set', 'set_id', 'set_name', 'set_printed_total']) IS NOT NULL
), prices AS (
    SELECT card_id, ingestion_date, market, 1 AS since FROM staged_prices
    UNION ALL
    SELECT card_id, ingestion_date, market, if(ends_with(file_path, '_backfill.json'), 2, 1)
    FROM flattened_prices
    WHERE card_id IS NOT NULL AND tcg_update_date IS NOT NULL
), highest AS (
    SELECT run, ingestion_date AS price_date, card_id, max(market) AS price,
        card_id IN (SELECT card_id FROM cards WHERE cards.since <= run) AS is_known
    FROM prices JOIN runs ON since <= run
    WHERE ingestion_date IN (SELECT ingestion_date FROM price_staging)
    GROUP BY run, ingestion_date, card_id
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY run, price_date, is_known ORDER BY price DESC, card_id))::INT AS place
    FROM highest
), compared AS (
    SELECT price_date, card_id, max(price) FILTER (run = 1) AS old_price, max(price) FILTER (run = 2) AS new_price,
        max(place) FILTER (run = 1 AND is_known AND place <= 200) AS old_rank,
        max(place) FILTER (run = 2 AND is_known AND place <= 200) AS new_rank
    FROM placed
    GROUP BY price_date, card_id
)
SELECT *, CASE WHEN old_price IS NULL THEN 'recovered' WHEN old_price <> new_price THEN 'repriced' ELSE 'reranked' END AS change_type
FROM compared
WHERE old_price IS DISTINCT FROM new_price OR old_rank IS DISTINCT FROM new_rank
