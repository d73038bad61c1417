SELECT card_id, ingestion_date AS price_date,
    max(market) FILTER (price_type = 'normal') AS normal_price,
    max(market) FILTER (price_type = 'holofoil') AS holofoil_price,
    max(market) FILTER (price_type = 'reverseHolofoil') AS reverse_holofoil_price,
    max(market) FILTER (price_type = '1stEditionHolofoil') AS first_edition_holofoil_price,
    max(market) FILTER (price_type = '1stEditionNormal') AS first_edition_normal_price,
    max(market) FILTER (
        price_type NOT IN ('normal', 'holofoil', 'reverseHolofoil', '1stEditionHolofoil', '1stEditionNormal')
    ) AS other_price,
    first(price_type ORDER BY market DESC, price_type) AS best_price_type
FROM staged_prices
GROUP BY card_id, ingestion_date
