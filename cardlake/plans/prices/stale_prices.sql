WITH pulls AS (
    SELECT card_id, price_type, ingestion_date,
        max(try_strptime(regexp_extract(tcg_update_date, '^\d{4}/\d{1,2}/\d{1,2}$'), '%Y/%m/%d'))::DATE AS updated_on,
        (ingestion_date - updated_on)::INT AS age_days, max(market) AS market_price
    FROM staged_prices
    GROUP BY card_id, price_type, ingestion_date
)
SELECT *, CASE WHEN updated_on IS NULL THEN 'unreadable' WHEN age_days < 0 THEN 'future' ELSE 'stale' END AS problem
FROM pulls
WHERE updated_on IS NULL OR age_days NOT BETWEEN 0 AND 14
