WITH salaries (pay_date, company_account_id, kzt) AS (
    SELECT created_at::date, from_account_id, amount_kzt
    FROM bank_transactions WHERE lower(description[:6]) = 'salary'
)
SELECT pay_date, company_account_id, count(*) AS payments_count, sum(kzt) AS total_amount_kzt
FROM salaries GROUP BY ALL
