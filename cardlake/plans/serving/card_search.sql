-- needs: card_master
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY card_name, c.card_id))::INT AS result_no,
    c.card_id, card_name, set_name, card_number, image_small_url
FROM lookup_requests r JOIN card_master c ON lower(card_name) LIKE '%' || lower(term) || '%'
WHERE endpoint = 'search' AND length(term) >= 2 AND coalesce(row_limit, 20) BETWEEN 1 AND 50
QUALIFY result_no <= coalesce(row_limit, 20)
