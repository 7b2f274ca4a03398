WITH judged AS (
    SELECT emp_id, salary,
        if(count(dept_name) > 1, 'ambiguous', if(max(budget) > 100000, 'high', 'standard')) AS outcome
    FROM employees LEFT JOIN departments ON dept_name = department
    GROUP BY ALL
)
SELECT emp_id, outcome, salary AS old_salary,
    round(salary * map {'ambiguous': 1.00, 'high': 1.10, 'standard': 1.05}[outcome], 2)::decimal(12, 2)
        AS new_salary
FROM judged
