-- The raw listings with their price as a number.
SELECT *, price.currency AS currency, CASE
    WHEN regexp_full_match(price.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(price.value AS DOUBLE))
    THEN try_cast(price.value AS DOUBLE) END AS price_value
FROM raw_listings
