WITH shown AS (
    SELECT emp_id, first_name || ' ' || last_name AS emp_name, dept_name, salary, location
    FROM employees LEFT JOIN (FROM departments WHERE location = 'Building A') USING (dept_id)
)
SELECT 'all_staff' AS variant, * EXCLUDE (location) FROM shown
UNION ALL
SELECT 'located_only', * EXCLUDE (location) FROM shown WHERE location IS NOT NULL
