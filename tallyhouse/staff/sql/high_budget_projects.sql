SELECT project_id, project_name, budget, dept_name, timestamp '2025-06-30 18:00:00' AS created_date,
    if(budget > 150000, 'Critical Review Required',
        if(budget > 100000, 'Management Approval Needed', 'Standard Process')) AS approval_status
FROM projects LEFT JOIN (SELECT dept_id, dept_name FROM departments) USING (dept_id)
WHERE budget > 75000
