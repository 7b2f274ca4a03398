SELECT created_at::date AS day, type, count(*) AS tx_count, sum(amount_kzt) AS total_volume,
    total_volume::double / count(amount_kzt) AS avg_amount
FROM bank_transactions GROUP BY 1, 2
