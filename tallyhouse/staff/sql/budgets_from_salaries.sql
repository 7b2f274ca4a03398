WITH pay AS (
    SELECT department, (sum(salary) * 1200)::hugeint AS scaled, 1000 * count(salary) AS divisor
    FROM employees GROUP BY ALL
)
SELECT dept_id, budget AS old_budget,
    ((2 * scaled + sign(scaled) * divisor) // (2 * divisor))::bigint AS new_budget
FROM departments LEFT JOIN pay ON department = dept_name
