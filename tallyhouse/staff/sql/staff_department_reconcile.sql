SELECT if(emp_id IS NULL, 'Department without employees', 'Employee without department') AS record_status,
    emp_id, first_name || ' ' || last_name AS emp_name, dept_id, dept_name
FROM employees FULL JOIN departments USING (dept_id)
WHERE emp_id IS NULL OR departments.dept_id IS NULL
