-- needs: flattened_prices
SELECT * EXCLUDE (file_path) FROM flattened_prices WHERE card_id IS NOT NULL AND tcg_update_date IS NOT NULL
