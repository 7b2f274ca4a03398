WITH cells AS (SELECT dept_id, unnest(['High', 'Medium', 'Standard']) AS salary_grade, dept_name FROM departments),
graded AS (
    SELECT *, if(salary > 60000, 'High', if(salary > 50000, 'Medium', 'Standard')) AS salary_grade FROM employees
)
SELECT cells.*, count(emp_id) AS employee_count, coalesce(sum(salary), 0) AS salary_sum
FROM cells LEFT JOIN graded USING (dept_id, salary_grade)
GROUP BY ALL
