WITH quotes AS (
    SELECT DISTINCT ON (from_currency) from_currency AS currency, rate
    FROM exchange_rates
    WHERE to_currency = 'KZT' AND timestamp '2025-06-30 18:00:00' BETWEEN valid_from AND valid_to
    ORDER BY valid_from DESC, rate_id DESC
),
totals AS (
    SELECT customer_id, sum(balance::decimal(30, 2) * if(currency = 'KZT', 1, rate)) AS total_kzt
    FROM bank_accounts LEFT JOIN quotes USING (currency) GROUP BY ALL
)
SELECT customer_id, full_name, total_kzt,
    if(daily_limit_kzt > 0, 100 * total_kzt::double / daily_limit_kzt, NULL) AS limit_util_pct,
    rank() OVER (ORDER BY total_kzt DESC NULLS FIRST) AS rank_by_balance
FROM bank_customers JOIN totals USING (customer_id)
