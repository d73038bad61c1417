-- needs: title_parse, card_match_keys
SELECT card_id, title, contains(title_normalized, base_name) AS name_match,
    title_number = card_number AS number_match,
    set_key <> '' AND contains(title_normalized, set_key) AS set_match,
    CASE WHEN NOT name_match OR NOT number_match THEN 'reject' WHEN number_match THEN 'high'
        WHEN set_match THEN 'medium' ELSE 'low' END AS title_match_confidence
FROM (SELECT DISTINCT card_id, coalesce(title, '') AS title FROM raw_listings)
JOIN title_parse USING (title)
JOIN card_match_keys USING (card_id)
