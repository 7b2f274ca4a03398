WITH records (table_name, record) AS (
    SELECT 'employees', to_json(employees) FROM employees
    UNION ALL SELECT 'departments', to_json(departments) FROM departments
    UNION ALL SELECT 'projects', to_json(projects) FROM projects
    UNION ALL SELECT 'assignments', to_json(assignments) FROM assignments
)
SELECT table_name, column_name, ordinal_position AS ordinal, count(record) AS row_count,
    count(record) - count(record ->> column_name) AS null_count,
    count(DISTINCT record ->> column_name) AS distinct_count
FROM information_schema.columns LEFT JOIN records USING (table_name)
WHERE table_name IN ('employees', 'departments', 'projects', 'assignments')
GROUP BY ALL
