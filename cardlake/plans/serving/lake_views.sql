-- needs: card_master, price_history_rebuild, weekly_top_cards, snapshot_history
SELECT 'card_master' AS view_name, count(*) AS row_count, count(DISTINCT card_id) AS card_count,
    0::BIGINT AS date_count, NULL::DATE AS latest_date
FROM card_master
UNION ALL
SELECT 'price_history', count(*), count(DISTINCT card_id), count(DISTINCT price_date), max(price_date)
FROM price_history_rebuild
UNION ALL
SELECT 'weekly_top_cards', count(*), count(DISTINCT card_id), count(DISTINCT price_date), max(price_date)
FROM weekly_top_cards
UNION ALL
SELECT 'market_snapshot', count(*), count(DISTINCT card_id), count(DISTINCT ingestion_date), max(ingestion_date)
FROM snapshot_history
