-- needs: price_staging
SELECT card_id,
    list_reduce(
        list_transform(string_split(sha1(card_id || '|' || price_type), ''), lambda d: ('0x' || d)::INT::HUGEINT),
        lambda total, digit: (total * 16 + digit) % 1000000000000000000
    )::BIGINT AS card_price_variant_id,
    ingestion_date AS price_date, tcg_update_date, market AS market_price, ingestion_date
FROM price_staging
QUALIFY row_number() OVER (
    PARTITION BY card_id, price_type, ingestion_date ORDER BY market DESC, tcg_update_date DESC
) = 1
