WITH judged (table_name, row_id, rule_name) AS (
    SELECT 'employees', emp_id, unnest([
        CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'name_required' END,
        CASE WHEN email IS NULL THEN 'email_required' END,
        CASE WHEN age < 18 OR age > 65 THEN 'age_range' END,
        CASE WHEN age < -32768 OR age > 32767 THEN 'age_smallint' END,
        CASE WHEN salary <= 0 THEN 'salary_positive' END,
        CASE WHEN length(first_name) > 50 OR length(last_name) > 50 THEN 'name_length' END,
        CASE WHEN length(email) > 100 THEN 'email_length' END
    ]) FROM employees
    UNION
    SELECT 'projects', project_id, unnest([
        CASE WHEN end_date <= start_date THEN 'dates_ordered' END,
        CASE WHEN budget < 0 THEN 'budget_not_negative' END,
        CASE WHEN abs(budget) >= 100000000 THEN 'budget_precision' END
    ]) FROM projects
    UNION
    SELECT 'assignments', assignment_id, 'hours_positive' FROM assignments WHERE hours_worked <= 0
)
FROM judged WHERE rule_name IS NOT NULL
