-- needs: weekly_top_cards, card_master
SELECT card_id, price_date, rank, max_market_price,
    card_name || ' ' || card_number || ' ' || set_name AS search_text,
    50 AS page_size, 200 AS max_results, 10 AS max_pages
FROM weekly_top_cards JOIN card_master USING (card_id)
WHERE rank <= 10 AND price_date = (SELECT max(price_date) FROM weekly_top_cards)
