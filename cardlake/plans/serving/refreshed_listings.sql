-- like: listing_staging with merged_match_keys for card_match_keys
