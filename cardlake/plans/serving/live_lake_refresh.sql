-- needs: card_master, card_master_upsert, price_staging, listing_restage, refreshed_listings
WITH stages (stage, step) AS (
    VALUES ('start', 0), ('catalog', 1), ('market', 2), ('rerun', 2)
), cards AS (
    SELECT stage, card_id, card_name, card_number FROM card_master JOIN stages ON step = 0
    UNION ALL
    SELECT stage, card_id, card_name, card_number FROM card_master_upsert JOIN stages ON step > 0
), history AS (
    SELECT stage, card_id, ingestion_date, count(DISTINCT price_type) AS variants, max(market) AS price
    FROM (SELECT *, 0 AS since FROM staged_prices UNION ALL BY NAME SELECT *, 1 AS since FROM price_staging)
    JOIN stages ON since <= step
    GROUP BY ALL
), priced AS (
    SELECT stage, card_id, sum(variants)::BIGINT AS history_rows, arg_max(price, ingestion_date) AS latest_market_price
    FROM history
    GROUP BY ALL
), ranks AS (
    SELECT stage, card_id, (row_number() OVER (PARTITION BY stage, ingestion_date ORDER BY price DESC, card_id))::INT AS rank
    FROM history SEMI JOIN cards USING (stage, card_id)
    QUALIFY rank <= 200 AND ingestion_date = max(ingestion_date) OVER (PARTITION BY stage)
), offered AS (
    SELECT stage, card_id, count(listing_id) FILTER (title_match_confidence IN ('high', 'medium')) AS snapshot_rows
    FROM (
        FROM (SELECT *, 0 AS since FROM listing_restage UNION ALL SELECT *, 2 FROM refreshed_listings)
        JOIN stages ON since <= step
        QUALIFY price_date = max(price_date) OVER (PARTITION BY stage ORDER BY ingestion_date)
    )
    GROUP BY ALL
)
SELECT stage, card_id, card_name, card_number, coalesce(history_rows, 0) AS history_rows,
    coalesce(snapshot_rows, 0) AS snapshot_rows, latest_market_price, rank
FROM cards LEFT JOIN priced USING (stage, card_id) LEFT JOIN offered USING (stage, card_id) LEFT JOIN ranks USING (stage, card_id)
