WITH days AS (
    SELECT created_at::date AS day, type, count(*) AS tx_count, sum(amount_kzt) AS total_volume,
        total_volume::double / count(amount_kzt) AS avg_amount
    FROM bank_transactions GROUP BY 1, 2
)
SELECT *, sum(total_volume) OVER (ORDER BY day NULLS LAST) AS running_total,
    lag(total_volume) OVER (ORDER BY day NULLS LAST, type NULLS LAST) AS prev_day_total,
    100 * (total_volume - prev_day_total)::double / nullif(prev_day_total, 0) AS growth_pct
FROM days
