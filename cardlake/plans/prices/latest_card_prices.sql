-- needs: variant_master
SELECT card_id, ingestion_date AS price_date, market AS market_price, price_type, card_price_variant_id,
    ((SELECT max(ingestion_date) FROM staged_prices) - ingestion_date)::INT AS age_days
FROM staged_prices JOIN variant_master USING (card_id, price_type)
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY ingestion_date DESC, market DESC, card_price_variant_id) = 1
