WITH copies (column_name, key_id, copied_value, true_value, assignment_id) AS (
    SELECT 'emp_name', emp_id, emp_name, first_name || ' ' || last_name, assignment_id
    FROM assignments JOIN employees USING (emp_id)
    UNION
    SELECT 'emp_department', emp_id, emp_department, department, assignment_id
    FROM assignments JOIN employees USING (emp_id)
    UNION
    SELECT 'project_name', project_id, assignments.project_name, projects.project_name, assignment_id
    FROM assignments JOIN projects USING (project_id)
)
SELECT column_name, key_id, copied_value, count(*) AS row_count, true_value
FROM copies WHERE copied_value IS DISTINCT FROM true_value GROUP BY ALL
