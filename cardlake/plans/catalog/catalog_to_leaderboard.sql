-- needs: card_staging, price_staging
WITH cards AS (
    SELECT card_id, card_name, set_name, concat_ws('/', number_in_set, set_printed_total) AS card_number
    FROM (SELECT * FROM staged_cards UNION ALL BY NAME SELECT * FROM card_staging)
    QUALIFY row_number() OVER (
        PARTITION BY card_id
        ORDER BY ingestion_date, card_name, supertype, set_printed_total, number_in_set, rarity, set_id, set_name
    ) = 1
), prices AS (
    SELECT * FROM staged_prices UNION ALL BY NAME SELECT * FROM price_staging
), dated AS (
    SELECT ingestion_date AS price_date, card_id, max(market) AS max_market_price,
        (sum(count(DISTINCT price_type)) OVER (PARTITION BY card_id))::BIGINT AS history_rows
    FROM prices
    GROUP BY ingestion_date, card_id
)
SELECT price_date, card_id,
    (row_number() OVER (PARTITION BY price_date ORDER BY max_market_price DESC, card_id))::INT AS rank,
    max_market_price, card_name, set_name, card_number, history_rows
FROM dated JOIN cards USING (card_id)
WHERE price_date IN (SELECT ingestion_date FROM price_staging)
QUALIFY rank <= 200
