-- needs: daily_asks, card_master
SELECT coalesce(rarity, 'unknown') AS rarity, condition_label, count(*) AS listing_count,
    count(DISTINCT card_id) AS card_count, quantile_cont(ratio, 0.25) AS lower_quartile,
    quantile_cont(ratio, 0.5) AS median_ratio, quantile_cont(ratio, 0.75) AS upper_quartile
FROM (
    SELECT *, ask / median(ask) OVER (PARTITION BY card_id) AS ratio
    FROM daily_asks
    WHERE is_latest AND grade_value IS NULL
)
JOIN card_master USING (card_id)
GROUP BY 1, 2
