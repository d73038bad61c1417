-- needs: flattened_cards
SELECT * EXCLUDE (file_path)
FROM flattened_cards
WHERE card_id IS NOT NULL AND card_name IS NOT NULL AND supertype IS NOT NULL AND number_in_set IS NOT NULL
    AND set_id IS NOT NULL AND set_name IS NOT NULL AND set_printed_total IS NOT NULL
