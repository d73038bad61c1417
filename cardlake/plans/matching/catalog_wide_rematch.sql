-- needs: title_parse, title_match, non_card_screen, card_match_keys
SELECT title, card_id, card_number, count(*) OVER (PARTITION BY title) AS candidate_count
FROM title_parse JOIN card_match_keys ON title_number = card_number
WHERE title IN (SELECT title FROM title_match WHERE title_match_confidence = 'reject')
    AND title NOT IN (SELECT title FROM non_card_screen)
    AND base_name <> '' AND contains(' ' || title_normalized || ' ', ' ' || base_name || ' ')
    AND set_key <> '' AND contains(' ' || title_normalized || ' ', ' ' || set_key || ' ')
