-- like: card_match_keys with card_master_upsert for card_master
