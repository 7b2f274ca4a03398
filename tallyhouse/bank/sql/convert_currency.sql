SELECT DISTINCT ON (seq) seq, rate_id, if(currency = 'KZT', 1, quoted.rate) AS rate,
    round(amount::decimal(30, 2) * if(currency = 'KZT', 1, quoted.rate), 2)::decimal(38, 2) AS amount_kzt
FROM payment_requests
LEFT JOIN (FROM exchange_rates WHERE to_currency = 'KZT' AND from_currency <> 'KZT') quoted
    ON from_currency = currency AND requested_at BETWEEN valid_from AND valid_to
WHERE kind = 'transfer'
ORDER BY valid_from DESC, rate_id DESC
