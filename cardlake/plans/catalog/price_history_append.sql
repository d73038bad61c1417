-- needs: variant_master
SELECT card_id, card_price_variant_id, (SELECT max(ingestion_date) FROM staged_prices) AS price_date,
    tcg_update_date, market AS market_price, ingestion_date
FROM staged_prices JOIN variant_master USING (card_id, price_type)
QUALIFY row_number() OVER (
    PARTITION BY card_id, price_type ORDER BY ingestion_date, market DESC, tcg_update_date DESC
) = 1
