-- needs: variant_prices
SELECT card_id, price_type, pulls.price_date, arg_max(market_price, p.price_date) AS market_price,
    max(p.price_date) AS observed_date, observed_date <> pulls.price_date AS is_filled
FROM variant_prices p JOIN (SELECT DISTINCT price_date FROM variant_prices) pulls ON p.price_date <= pulls.price_date
WHERE p.market_price > 0
GROUP BY card_id, price_type, pulls.price_date
