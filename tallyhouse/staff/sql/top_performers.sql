SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary, dept_name
FROM employees LEFT JOIN departments USING (dept_id)
WHERE salary > 55000
