SELECT dept_id, dept_name, count(emp_id) AS employee_count,
    row_number() OVER (ORDER BY count(emp_id) DESC, dept_name, dept_id) AS position
FROM employees RIGHT JOIN departments USING (dept_id)
GROUP BY dept_id, dept_name
