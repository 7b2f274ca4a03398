WITH staffed AS (
    SELECT dept_id, dept_name, count(emp_id) AS employee_count, nullif(count(salary), 0) AS paid,
        (sum(salary) * 100)::hugeint AS cents, max(salary) AS highest, min(salary) AS lowest
    FROM departments LEFT JOIN employees USING (dept_id) GROUP BY ALL
)
SELECT dept_id, dept_name, employee_count,
    (coalesce((2 * cents + sign(cents) * paid) // (2 * paid), 0)::bigint * 0.01)::decimal(10, 2) AS avg_salary,
    coalesce(highest, 0.0) AS max_salary, coalesce(lowest, 0.0) AS min_salary
FROM staffed
