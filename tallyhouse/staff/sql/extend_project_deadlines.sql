WITH large AS (
    SELECT dept_id FROM departments WHERE (SELECT count(*) FROM employees WHERE department = dept_name) > 3
)
SELECT project_id, (budget > 50000 AND large.dept_id IS NOT NULL) IS TRUE AS extended,
    end_date + if(extended, 30, 0) AS end_date
FROM projects LEFT JOIN large USING (dept_id)
