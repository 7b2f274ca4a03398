WITH pay AS (
    SELECT dept_id, count(salary) AS paid_count, (sum(salary) * 100)::hugeint AS cents FROM employees GROUP BY ALL
)
SELECT dept_id, dept_name, paid_count,
    (((2 * cents + paid_count) // (2 * paid_count))::bigint * 0.01)::decimal(10, 2) AS avg_salary
FROM departments JOIN pay USING (dept_id)
WHERE cents > 5000000 * paid_count
