WITH leaders AS (
    SELECT DISTINCT ON (department) department, emp_id, first_name || ' ' || last_name AS name
    FROM employees ORDER BY salary DESC NULLS FIRST, emp_id
)
SELECT department, count(*) AS total_employees, avg(salary) AS avg_salary, leaders.emp_id AS top_emp_id,
    name AS highest_paid_employee, max(salary) AS greatest_value, min(salary) AS least_value
FROM employees LEFT JOIN leaders USING (department)
GROUP BY ALL
