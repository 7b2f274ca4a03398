SELECT emp_id, first_name || ' ' || last_name AS emp_name, dept_id, salary FROM employees WHERE salary > 52000
