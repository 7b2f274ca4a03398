WITH priced AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, exchange_rate, amount_kzt,
        if(currency = 'KZT', 1, rate) AS expected_rate,
        round(amount::decimal(30, 2) * expected_rate, 2)::decimal(38, 2) AS expected_kzt
    FROM bank_transactions
    LEFT JOIN (FROM exchange_rates WHERE to_currency = 'KZT')
        ON from_currency = currency AND created_at BETWEEN valid_from AND valid_to
    ORDER BY valid_from DESC, rate_id DESC
)
SELECT transaction_id, CASE
        WHEN expected_rate IS NULL THEN 'no_rate'
        WHEN exchange_rate IS DISTINCT FROM expected_rate THEN 'rate_differs'
        WHEN amount_kzt IS DISTINCT FROM expected_kzt THEN 'amount_differs' END AS finding,
    expected_rate, expected_kzt
FROM priced
WHERE finding IS NOT NULL
