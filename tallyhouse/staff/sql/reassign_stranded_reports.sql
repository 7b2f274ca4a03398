WITH present AS (FROM employees WHERE status IS DISTINCT FROM 'Terminated')
SELECT own.emp_id, own.manager_id AS old_manager_id, nullif(head.emp_id, own.emp_id) AS new_manager_id
FROM present own
LEFT JOIN departments USING (dept_id)
LEFT JOIN present head ON head.emp_id = departments.manager_id
WHERE own.manager_id NOT IN (SELECT emp_id FROM present)
