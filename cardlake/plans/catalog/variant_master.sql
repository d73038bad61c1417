SELECT list_reduce(
        list_transform(string_split(sha1(card_id || '|' || price_type), ''), lambda d: ('0x' || d)::INT::HUGEINT),
        lambda total, digit: (total * 16 + digit) % 1000000000000000000
    )::BIGINT AS card_price_variant_id, card_id, price_type
FROM (SELECT DISTINCT card_id, price_type FROM staged_prices)
