-- needs: snapshot_history
SELECT card_id, ingestion_date, count(*) AS listing_count, count(usd) AS converted_count,
    min(usd) AS min_usd, median(usd) AS median_usd, max(usd) AS max_usd
FROM (
    SELECT s.card_id, s.ingestion_date, s.price_value * if(s.currency = 'USD', 1, r.usd_per_unit) AS usd
    FROM snapshot_history s ASOF LEFT JOIN fx_rates r ON s.currency = r.currency AND s.ingestion_date >= r.rate_date
)
GROUP BY card_id, ingestion_date
