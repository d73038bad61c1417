-- needs: card_master, price_history_rebuild, market_summary
WITH histories AS (
    SELECT card_id,
        list({'price_date': price_date, 'market_price': market_price} ORDER BY price_date, market_price) AS points
    FROM price_history_rebuild
    GROUP BY card_id
)
SELECT card_id, card_name, set_name, card_number, rarity,
    try_strptime(regexp_extract(release_date, '^\d{4}/\d{1,2}/\d{1,2}$'), '%Y/%m/%d')::DATE AS release_date,
    image_small_url, image_large_url,
    points[-1].price_date AS latest_price_date, points[-1].market_price AS latest_market_price,
    coalesce(points, []) AS price_history, price_date AS summary_price_date,
    listing_count, min_price, median_price, max_price, graded_listing_count, ungraded_listing_count
FROM card_master LEFT JOIN histories USING (card_id) LEFT JOIN market_summary USING (card_id)
