WITH staff AS (
    SELECT 'employees' AS table_name, count(*) AS row_count, [
        {parts: ['emp_id'], n: count(DISTINCT [emp_id])},
        {parts: ['email'], n: count(DISTINCT [email])},
        {parts: ['phone'], n: count(DISTINCT [phone])},
        {parts: ['emp_id', 'last_name'], n: count(DISTINCT (emp_id, last_name))},
        {parts: ['emp_id', 'department'], n: count(DISTINCT (emp_id, department))},
        {parts: ['phone', 'department'], n: count(DISTINCT (phone, department))}
    ] AS reported, [{parts: ['department'], n: count(DISTINCT [department])}] AS others
    FROM employees
),
sheet AS (
    SELECT 'assignments', count(*), [
        {parts: ['assignment_id'], n: count(DISTINCT [assignment_id])},
        {parts: ['emp_id', 'project_id'], n: count(DISTINCT (emp_id, project_id))},
        {parts: ['emp_id', 'project_id', 'assignment_date'], n: count(DISTINCT (emp_id, project_id, assignment_date))}
    ], [
        {parts: ['emp_id'], n: count(DISTINCT [emp_id])},
        {parts: ['project_id'], n: count(DISTINCT [project_id])},
        {parts: ['emp_id', 'assignment_date'], n: count(DISTINCT (emp_id, assignment_date))},
        {parts: ['project_id', 'assignment_date'], n: count(DISTINCT (project_id, assignment_date))}
    ]
    FROM (SELECT DISTINCT * FROM assignments)
),
tested AS (SELECT *, unnest(reported) AS own FROM (FROM staff UNION ALL FROM sheet))
SELECT table_name, array_to_string(own.parts, ',') AS column_set, row_count, own.n AS distinct_count,
    own.n = row_count AS is_superkey,
    is_superkey AND len([
        other FOR other IN reported || others
        IF other.n = row_count AND other.parts <> own.parts AND list_has_all(own.parts, other.parts)
    ]) = 0 AS is_candidate_key
FROM tested
