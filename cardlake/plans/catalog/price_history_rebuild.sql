-- needs: variant_master
SELECT card_id, card_price_variant_id, ingestion_date AS price_date, tcg_update_date, market AS market_price,
    ingestion_date
FROM staged_prices JOIN variant_master USING (card_id, price_type)
QUALIFY row_number() OVER (
    PARTITION BY card_id, price_type, ingestion_date ORDER BY market DESC, tcg_update_date DESC
) = 1
