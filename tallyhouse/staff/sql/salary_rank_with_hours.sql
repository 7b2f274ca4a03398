WITH hours AS (SELECT emp_id, avg(hours_worked) AS avg_hours FROM (SELECT DISTINCT * FROM assignments) GROUP BY 1)
SELECT emp_id, first_name || ' ' || last_name AS full_name, department, avg_hours,
    rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS salary_rank
FROM employees LEFT JOIN hours USING (emp_id)
